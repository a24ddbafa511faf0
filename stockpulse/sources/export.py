"""CSV export that reads back to the same rows.

Fields are always quoted and quotes are escaped by doubling, so names with
commas, quotes, line breaks, outer spaces and non-Latin letters survive.  A
missing value is written as ``\\N`` and an empty text as nothing; a text that
looks like the mark of a missing value gets one more backslash.  The reader
uses the same options and the exported schema, so types come back exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": r"\N",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _texts_replaced(df: DataFrame, pattern: str, by: str) -> DataFrame:
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({name: F.regexp_replace(F.col(f"`{name}`"), pattern, by) for name in texts})


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headered CSV folder at ``path`` (replacing it)."""
    _texts_replaced(df, r"^(\\+N)\z", r"\\$1").write.mode("overwrite").options(**_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` back with its schema."""
    found = (
        spark.read.options(**_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .schema(schema)
        .csv(path)
    )
    return _texts_replaced(found, r"^\\(\\+N)\z", "$1")


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the exported file read back."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)
