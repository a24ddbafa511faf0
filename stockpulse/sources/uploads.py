"""Parsing and validating uploaded CSV files stored as text in a table.

Each uploaded file is one row (``file_id, target, file_name, uploaded_at, content``).

1. Each file is read line by line in the task that holds it. A quote opens a field only where the field
   begins; elsewhere it is text, as in ``5" pipe``. Inside quotes, ``""`` is one quote and commas and line
   breaks are text. A leading byte-order mark and blank lines are skipped.
2. Header names are trimmed, lower-cased and spaces become underscores.
3. One aggregate over the lines gives each file's verdict: read error, missing columns, bad dates.
4. Lines of accepted files get their types: cells are trimmed, null tokens removed and cast by column name.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.sources.tables import stored

#: Required columns of an inventory upload, in the order errors list them.
INVENTORY_REQUIRED = [
    "product_id",
    "product_name",
    "category",
    "current_stock",
    "avg_daily_sales",
    "cost_price",
    "selling_price",
    "lead_time_days",
]
#: Required columns of a sales upload, in the order errors list them.
SALES_REQUIRED = ["date", "product_id", "product_name", "units_sold"]

#: Typed columns kept from each kind of upload.
INVENTORY_FIELDS = [
    ("product_id", "string"),
    ("product_name", "string"),
    ("category", "string"),
    ("current_stock", "bigint"),
    ("avg_daily_sales", "double"),
    ("cost_price", "decimal(18,2)"),
    ("selling_price", "decimal(18,2)"),
    ("lead_time_days", "int"),
    ("expiry_date", "date"),
    ("last_sold_date", "date"),
    ("reorder_point", "bigint"),
    ("max_stock", "bigint"),
]
SALES_FIELDS = [
    ("date", "date"),
    ("product_id", "string"),
    ("product_name", "string"),
    ("category", "string"),
    ("units_sold", "bigint"),
    ("cost_price", "decimal(18,2)"),
    ("selling_price", "decimal(18,2)"),
    ("revenue", "decimal(18,2)"),
    ("profit", "decimal(18,2)"),
]

KINDS = {
    "inventory": (INVENTORY_REQUIRED, INVENTORY_FIELDS),
    "sales": (SALES_REQUIRED, SALES_FIELDS),
}

#: Cell texts read as missing values.
NULL_TOKENS = ["N/A", "NA", "n/a", "NaN", "nan", "null", "NULL", ""]

_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


#: Lines handed on at a time while a file is read.
LINES_A_BATCH = 5_000
_LINES = "file_id long, line_no long, cells array<string>, fields int, names array<string>, error string"


def csv_records(text: str) -> Iterator[list[str]]:
    """The records of a CSV text, blank lines skipped; raises ValueError if it ends inside quotes."""
    # A comma outside quotes splits this last record, one inside doesn't: so it shows whether a quote is open.
    end = ["end", "of text"]
    lines = chain(io.StringIO(text.removeprefix("\ufeff"), newline=""), [",".join(end)])
    record: list[str] | None = None
    for following in csv.reader(lines):
        if record is not None and record != [] and not (len(record) == 1 and record[0].isspace()):
            yield record
        record = following
    if record != end:
        raise ValueError("EOF inside string")


def header_names(record: list[str]) -> list[str]:
    """Column names as the jobs know them. Two different headers that come out the same are an error."""
    names = [cell.strip().lower().replace(" ", "_") for cell in record]
    first: dict[str, str] = {}
    for cell, name in zip(record, names):
        if first.setdefault(name, cell) != cell:
            raise ValueError(f"two columns are named {name}")
    return names


def _file_lines(file_id: int, name: str, text: str, wanted: list[str]) -> Iterator[tuple]:
    """Rows of ``_LINES``: the cells of the ``wanted`` columns per data line, and as line 0 names and read error."""
    names, number, error = None, 0, None
    # Far longer than any field; the reader's own limit is 128 KB.
    csv.field_size_limit(1 << 30)
    try:
        if name.lower().endswith((".xlsx", ".xls")):
            raise ValueError("Excel workbooks are not read; upload CSV")
        for record in csv_records(text):
            if names is None:
                names = header_names(record)
                places = [names.index(c) if c in names else None for c in wanted]
                continue
            number += 1
            cells = [record[p] if p is not None and p < len(record) else None for p in places]
            yield file_id, number, cells, len(record), None, None
        if names is None:
            raise ValueError("No columns to parse from file")
    except (ValueError, csv.Error) as problem:
        error = f"File read error: {problem}"
    yield file_id, 0, None, None, names, error


def read_lines(files: DataFrame, wanted: list[str]) -> DataFrame:
    """All lines of all files, each with its cells of the ``wanted`` columns, as ``_LINES`` says."""
    columns = ["file_id", "line_no", "cells", "fields", "names", "error"]
    texts = pa.list_(pa.string())
    types = [pa.int64(), pa.int64(), texts, pa.int32(), texts, pa.string()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], columns)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for file_id, name, text in zip(*(batch[c].to_pylist() for c in ("file_id", "file_name", "content"))):
                for row in _file_lines(file_id, name or "", text or "", wanted):
                    rows.append(row)
                    if len(rows) == LINES_A_BATCH:
                        yield batch_of(rows)
                        rows = []
        if rows:
            yield batch_of(rows)

    return files.select("file_id", "file_name", "content").mapInArrow(read, _LINES)


def _clean(cell: Column) -> Column:
    """Trimmed cell text; null for missing-value tokens."""
    t = F.trim(cell)
    return F.when(~t.isin(*NULL_TOKENS), t)


def _typed(text: Column, kind: str, date_formats: tuple[str, ...] = ()) -> Column:
    """``text`` as a value of type ``kind``; null if it isn't one. ISO dates come before ``date_formats``."""
    if kind == "string":
        return text
    if kind == "date":
        iso = F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
        return F.coalesce(iso, *[F.try_to_date(text, f) for f in date_formats])
    text = F.when(text.rlike(_NUMBER), text)
    if kind == "double":
        return text.try_cast("double")
    exact = text.try_cast("decimal(38,10)")
    if kind in ("bigint", "int"):
        return F.when(exact == F.floor(exact), exact.try_cast(kind))
    return exact.try_cast(kind)


@dataclass(frozen=True)
class ParsedUploads:
    """Uploads of one kind: one row per data line, and one verdict per file."""

    kind: str
    lines: DataFrame
    verdicts: DataFrame
    date_formats: tuple[str, ...] = ()


def _cell(kind: str, name: str) -> Column:
    """A line's cell of column ``name``, cleaned; null if the file lacks the column."""
    place = [field for field, _ in KINDS[kind][1]].index(name)
    return _clean(F.get("cells", F.lit(place)))


def parse_files(
    files: DataFrame, kind: str, folder: str | None = None, date_formats: tuple[str, ...] = ()
) -> ParsedUploads:
    """Parse the uploaded files of ``kind`` into data lines and file verdicts.

    With ``folder`` the lines are written there first, so that files are read once however often the result
    is used. Dates are ISO, or else in one of ``date_formats`` (as Spark writes them, such as ``dd/MM/yyyy``).
    """
    required, fields = KINDS[kind]
    files = files.filter(F.col("target") == F.lit(kind))
    lines = read_lines(files, [name for name, _ in fields])
    if folder:
        lines = stored(lines, folder)
    is_data = F.col("line_no") > 0
    stats = [
        F.max("names").alias("names"),
        F.max("error").alias("read_error"),
        F.count(F.when(is_data, 1)).alias("data_lines"),
        F.max("fields").alias("most_fields"),
    ]
    if kind == "sales":
        text = _cell(kind, "date")
        bad = is_data & _typed(text, "date", date_formats).isNull()
        stats.append(F.min(F.when(bad, F.struct(F.col("line_no").alias("line"), text.alias("t")))).alias("bad_date"))
    meta = files.select("file_id", "target", "file_name", "uploaded_at").join(lines.groupBy("file_id").agg(*stats), "file_id")

    read_error = F.coalesce(
        "read_error",
        F.when(F.col("most_fields") > F.size("names"), "File read error: a data line has more fields than the header"),
    )
    missing = F.filter(F.array(*[F.lit(c) for c in required]), lambda c: ~F.array_contains(F.col("names"), c))
    errors = [
        read_error,
        F.when(F.size(missing) > 0, F.concat(F.lit("Missing columns: "), F.array_join(missing, ", "))),
    ]
    if kind == "sales":
        found = F.coalesce(F.concat(F.lit("'"), F.col("bad_date.t"), F.lit("'")), F.lit("missing"))
        where = F.concat(F.lit("Invalid date in line "), F.col("bad_date.line").cast("string"), F.lit(": "), found)
        errors.append(F.when(F.col("bad_date").isNotNull(), where))
    error = F.coalesce(*errors)
    verdicts = meta.select(
        "file_id",
        "target",
        "file_name",
        "uploaded_at",
        error.isNull().alias("accepted"),
        error.alias("error"),
        F.when(read_error.isNull(), F.col("data_lines")).alias("data_lines"),
    )
    return ParsedUploads(kind, lines.where(is_data), verdicts, date_formats)


def unknown_targets(files: DataFrame) -> DataFrame:
    """Verdicts of files that were uploaded as neither inventory nor sales."""
    target = F.coalesce("target", F.lit("nothing"))
    return files.where(~target.isin(*KINDS)).select(
        "file_id",
        "target",
        "file_name",
        F.lit(False).alias("accepted"),
        F.concat(F.lit("File read error: uploaded as "), target, F.lit(", not as inventory or sales")).alias("error"),
        F.lit(None).cast("long").alias("data_lines"),
    )


def validation_report(parsed: ParsedUploads) -> DataFrame:
    """One verdict per file: accepted, the error shown to the user, data line count."""
    return parsed.verdicts.select("file_id", "target", "file_name", "accepted", "error", "data_lines")


def file_rows(parsed: ParsedUploads, chosen: DataFrame | None = None) -> DataFrame:
    """Typed rows of the accepted files (or of ``chosen`` file ids), one per data line."""
    _, fields = KINDS[parsed.kind]
    keep = chosen if chosen is not None else parsed.verdicts.filter(F.col("accepted")).select("file_id")
    return parsed.lines.join(keep, "file_id", "left_semi").select(
        "file_id",
        "line_no",
        *[_typed(_cell(parsed.kind, name), type_, parsed.date_formats).alias(name) for name, type_ in fields],
    )
