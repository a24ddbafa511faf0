"""Upload jobs: load, validate, publish and merge uploaded inventory and sales files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.operators import restock as rs_ops
from stockpulse.operators.inventory import INVENTORY_COLUMNS
from stockpulse.operators.revisions import inventory_changes
from stockpulse.plans.common import as_of_value, inventory, sales_lines
from stockpulse.plans.learning import data_key, forecast_of_lines
from stockpulse.sources import uploads as up
from stockpulse.sources.published import PublishedTables
from stockpulse.sources.tables import read_stock_snapshot, read_upload_files
from stockpulse.workspace import job_folder


def parsed_uploads(spark: SparkSession, data_dir: str, kind: str) -> up.ParsedUploads:
    """The uploads of one kind, read once: their lines are kept in a folder of this run."""
    return up.parse_files(read_upload_files(spark, data_dir), kind, job_folder(spark, f"{kind}_uploads"))


def load_files(spark: SparkSession, data_dir: str, kind: str, out_dir: str | None = None) -> DataFrame:
    """Store the typed rows of every accepted upload of ``kind`` and return them.

    The tables ``rows`` and ``rejected`` (each rejected file with its error) go to ``out_dir``, by default a new folder.
    """
    folder, parsed = job_folder(spark, f"loaded_{kind}", out_dir), parsed_uploads(spark, data_dir, kind)
    up.validation_report(parsed).where("NOT accepted").write.mode("overwrite").parquet(f"{folder}/rejected")
    up.file_rows(parsed).write.mode("overwrite").parquet(f"{folder}/rows")
    return spark.read.parquet(f"{folder}/rows")


def load_inventory_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed inventory rows of every accepted inventory upload."""
    return load_files(spark, data_dir, "inventory", out_dir)


def load_sales_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed sales rows of every accepted sales upload."""
    return load_files(spark, data_dir, "sales", out_dir)


def upload_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict per uploaded file, inventory and sales alike."""
    files = read_upload_files(spark, data_dir)
    inv = up.validation_report(up.parse_files(files, "inventory"))
    sal = up.validation_report(up.parse_files(files, "sales"))
    return inv.unionByName(sal).unionByName(up.unknown_targets(files))


def latest_accepted(parsed: up.ParsedUploads) -> DataFrame:
    """The accepted file with the latest upload time (ties: larger file id), as a one-row frame."""
    best = parsed.verdicts.filter(F.col("accepted")).agg(
        F.max(F.struct("uploaded_at", "file_id")).alias("best")
    )
    return best.select(F.col("best.file_id").alias("file_id")).filter(F.col("file_id").isNotNull())


def published_rows(parsed: up.ParsedUploads) -> DataFrame:
    """Rows of the latest accepted upload only: a replacement, not a merge."""
    # ``latest_accepted`` is a global aggregate: at most one row, safe to broadcast.
    return up.file_rows(parsed, F.broadcast(latest_accepted(parsed)))


def publish_upload(tables: PublishedTables, parsed: up.ParsedUploads) -> bool:
    """Make the latest accepted upload the current table of its kind; tell whether that changed it.

    The table is replaced and the stored forecast dropped in one commit. Without an accepted upload, or if the
    latest is current already, everything stays as it is.
    """
    latest = latest_accepted(parsed).first()
    entry = tables.state().get(parsed.kind, {})
    if latest is None or entry.get("file_id") == latest["file_id"]:
        return False
    written = tables.write(parsed.kind, published_rows(parsed), file_id=latest["file_id"])
    tables.commit(written, drop=("forecast",))
    return True


def publish_latest(spark: SparkSession, data_dir: str, kind: str, out_dir: str | None) -> DataFrame:
    """Publish the latest accepted upload of ``kind`` and return its rows; none if no upload is accepted."""
    tables = PublishedTables(spark, job_folder(spark, "published", out_dir))
    parsed = parsed_uploads(spark, data_dir, kind)
    publish_upload(tables, parsed)
    accepted = latest_accepted(parsed).first() is not None
    return tables.read(kind) if accepted else up.file_rows(parsed).limit(0)


def publish_inventory(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the current inventory under ``out_dir`` by the latest accepted upload; its rows."""
    return publish_latest(spark, data_dir, "inventory", out_dir)


def publish_sales_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the current sales history under ``out_dir`` by the latest accepted upload; its rows."""
    return publish_latest(spark, data_dir, "sales", out_dir)


def last_lines(rows: DataFrame) -> DataFrame:
    """One row per product of a published inventory: its last line. Lines without a product id are left out."""
    rest = [c for c in INVENTORY_COLUMNS if c not in ("product_id", "updated_at")]
    last = rows.where("product_id IS NOT NULL").groupBy("product_id").agg(F.max_by(F.struct(*rest), "line_no").alias("r"))
    return last.select("product_id", *[F.col(f"r.{c}").alias(c) for c in rest])


def inventory_upload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the latest accepted inventory upload would add, remove or change; nothing if none is accepted."""
    parsed = parsed_uploads(spark, data_dir, "inventory")
    changes = inventory_changes(inventory(spark, data_dir), last_lines(published_rows(parsed)))
    return changes if latest_accepted(parsed).first() else changes.limit(0)


def seed_tables(spark: SparkSession, data_dir: str, tables: PublishedTables) -> None:
    """Start the published tables that no upload has filled with the stock snapshot and the sales feed."""
    written = {}
    if "inventory" not in tables.state():
        rows = inventory(spark, data_dir).drop("updated_at").withColumn("line_no", F.lit(1).cast("long"))
        written |= tables.write("inventory", rows)
    if "sales" not in tables.state():
        written |= tables.write("sales", sales_lines(spark, data_dir).withColumnRenamed("line_id", "line_no"))
    if written:
        tables.commit(written, drop=("forecast",))


def stored_forecast(tables: PublishedTables, method: str, as_of) -> DataFrame:
    """The forecast stored for the current tables; made by ``method`` and stored if there is none by it for that day."""
    state, day = tables.state(), as_of_value(as_of).day.isoformat()
    made = state.get("forecast", {})
    if (made.get("method"), made.get("day")) != (method, day):
        # Every data line counts: within a file, line numbers tell repeated lines apart.
        lines = tables.read("sales").withColumnRenamed("line_no", "line_id")
        found, name = forecast_of_lines(lines, method, as_of, data_key(tables.root, state["sales"]["folder"]))
        rows = found.withColumn("model_name", F.lit(name))
        tables.commit(tables.write("forecast", rows, method=method, day=day, model_name=name))
    return tables.read("forecast")


def refresh_after_upload(
    spark: SparkSession, data_dir: str, as_of=None, method: str = "moving_average", out_dir: str | None = None
) -> DataFrame:
    """Publish new uploads, bring the stored forecast up to date and plan orders from it.

    The published tables live under ``out_dir`` (by default a new folder) and start as the snapshot and the feed.
    The latest accepted upload of a kind replaces its table, which drops the forecast; rejected files change nothing
    and are listed with their errors in the table ``rejected``. The forecast is made by ``method``
    (see ``forecast_of_lines``) unless one by it is stored. Returns the restock plan with the forecast's model name.
    """
    as_of, tables = as_of_value(as_of), PublishedTables(spark, job_folder(spark, "published", out_dir))
    uploads = [parsed_uploads(spark, data_dir, kind) for kind in up.KINDS]
    for parsed in uploads:
        publish_upload(tables, parsed)
    reports = [up.validation_report(parsed) for parsed in uploads] + [up.unknown_targets(read_upload_files(spark, data_dir))]
    rejected = reduce(DataFrame.unionByName, reports).where("NOT accepted").select("file_id", "target", "file_name", "error")
    tables.commit(tables.write("rejected", rejected))
    seed_tables(spark, data_dir, tables)
    forecast = stored_forecast(tables, method, as_of)
    plan = rs_ops.order_plan(rs_ops.restock_plan(last_lines(tables.read("inventory")), forecast, as_of))
    return plan.withColumn("model_name", F.lit(tables.state()["forecast"]["model_name"]))


def merge_inventory(current: DataFrame, upload_rows: DataFrame) -> DataFrame:
    """Merge upload rows into an inventory table by product id, newest stamp winning.

    ``current`` has the inventory columns with ``updated_at`` and optionally
    ``source`` and ``file_id``; ``upload_rows`` are ``load_inventory_file``
    rows with the file's ``uploaded_at``.  Ties go to uploads over snapshot
    rows, then to the larger file id and line number.  The winner's columns
    are taken whole.  Merging the same uploads again changes nothing.
    """
    rest = [c for c in INVENTORY_COLUMNS if c not in ("product_id", "updated_at")]
    cur = current.select(
        "product_id",
        *rest,
        "updated_at",
        (F.col("source") if "source" in current.columns else F.lit("snapshot")).alias("source"),
        (F.col("file_id") if "file_id" in current.columns else F.lit(None).cast("long")).alias("file_id"),
        F.lit(None).cast("long").alias("line_no"),
    )
    new = upload_rows.select(
        "product_id",
        *rest,
        F.col("uploaded_at").alias("updated_at"),
        F.lit("upload").alias("source"),
        "file_id",
        "line_no",
    )
    cands = cur.unionByName(new)
    prio = F.when(F.col("source") == "upload", F.lit(1)).otherwise(F.lit(0))
    order = F.struct(F.col("updated_at"), prio, F.col("file_id"), F.col("line_no"))
    merged = cands.groupBy("product_id").agg(
        F.max_by(F.struct(*rest, "updated_at", "source", "file_id"), order).alias("w")
    )
    return merged.select("product_id", *[F.col(f"w.{c}").alias(c) for c in rest + ["updated_at", "source", "file_id"]])


def upsert_inventory_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock snapshot with every accepted inventory upload merged in by product."""
    parsed = parsed_uploads(spark, data_dir, "inventory")
    stamps = parsed.verdicts.filter(F.col("accepted")).select("file_id", "uploaded_at")
    rows = up.file_rows(parsed).join(stamps, "file_id")
    return merge_inventory(read_stock_snapshot(spark, data_dir), rows)
