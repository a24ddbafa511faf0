"""Readers for the input tables.

Each reader binds the columns by name and casts them to the declared type,
so a table written by another system with a slightly different physical type
(an ``int`` stock, a ``float`` price) still reads the same.  Reading goes
through ``spark.read.parquet`` so the scan prunes columns and takes pushed
filters from the plans built on top.
"""

from __future__ import annotations

import hashlib
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

STOCK_SNAPSHOT = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("current_stock", T.LongType()),
        T.StructField("avg_daily_sales", T.DoubleType()),
        T.StructField("cost_price", MONEY),
        T.StructField("selling_price", MONEY),
        T.StructField("lead_time_days", T.IntegerType()),
        T.StructField("expiry_date", T.DateType()),
        T.StructField("last_sold_date", T.DateType()),
        T.StructField("reorder_point", T.LongType()),
        T.StructField("max_stock", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

SALES_HISTORY = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("units_sold", T.LongType()),
        T.StructField("cost_price", MONEY),
        T.StructField("selling_price", MONEY),
        T.StructField("revenue", MONEY),
        T.StructField("profit", MONEY),
        T.StructField("is_weekend", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

UPLOAD_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("target", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

UPLOAD_ARCHIVE = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("lead_time_days", T.IntegerType()),
        T.StructField("uploaded_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "stock_snapshot": STOCK_SNAPSHOT,
    "sales_history": SALES_HISTORY,
    "upload_files": UPLOAD_FILES,
    "upload_archive": UPLOAD_ARCHIVE,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``: a Parquet file or folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to their declared types.

    Columns the frame lacks become typed nulls, extra columns are dropped.
    """
    have = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in have:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table by name with its declared schema."""
    return conform(spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name])


def read_stock_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_snapshot")


def read_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_history")


def read_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_files")


def read_upload_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_archive")


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to the new folder ``path`` and read back, so that later uses don't compute it again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _by_product_name(path: str) -> str:
    return "by_product_" + hashlib.sha256(path.encode()).hexdigest()[:32]


def write_by_product(df: DataFrame, path: str, buckets: int) -> None:
    """Write a table of product days at ``path``, in ``buckets`` by ``product_id``.

    The layout is kept in a file beside the table. ``df`` needs no exchange if it is dealt out by product already, over as
    many tasks.
    """
    spark = df.sparkSession
    layout = spark.range(1).select(F.lit(buckets).alias("buckets"), F.lit(df.schema.json()).alias("schema"))
    layout.coalesce(1).write.mode("overwrite").json(f"{path}.layout")
    writer = df.repartition(buckets, "product_id").write.bucketBy(buckets, "product_id")
    writer.format("parquet").option("path", path).mode("overwrite").saveAsTable(_by_product_name(path))


def read_by_product(spark: SparkSession, path: str) -> DataFrame:
    """A table written by ``write_by_product``, also by another application: jobs by product need no exchange."""
    name = _by_product_name(path)
    if not spark.catalog.tableExists(name):
        layout = spark.read.json(f"{path}.layout").first()
        columns = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in T.StructType.fromJson(json.loads(layout["schema"]))
        )
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{path}' "
            f"CLUSTERED BY (product_id) INTO {layout['buckets']} BUCKETS"
        )
    return spark.table(name)


def write_partition(df: DataFrame, path: str, by: str, value: str) -> None:
    """Make ``df`` the whole content of one partition of the table at ``path``, even if ``df`` is empty."""
    df.drop(by).write.mode("overwrite").parquet(f"{path}/{by}={value}")


def write_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    """Write ``df`` partitioned by ``by``, replacing only the partitions it contains.

    Re-running a job for the same partition values (a date, an as-of day)
    replaces that run's rows and leaves every other partition as it was.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)
