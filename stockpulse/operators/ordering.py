"""Numbering rows in a global order without a single-task window.

``row_number().over(Window.orderBy(...))`` moves every row into one
partition.  ``with_position`` instead range-sorts the rows, materializes the
sorted partitions with ``checkpoint()`` (so both passes below see exactly the
same partitions even after an executor loss), counts rows per partition,
turns the counts into offsets on a table with one row per partition, and adds
each row's index inside its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.workspace import checkpoint_root

_RECORD_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def with_position(df: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column numbering ``df`` in ``order`` (which must be total)."""
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumns(
        {"_part": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()}
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sorted data: bounded by the partition count.
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    index = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _RECORD_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + index + F.lit(1))
        .drop("_part", "_mono", "_offset")
    )


def with_running_total(df: DataFrame, order: list[Column | str], value: str, name: str) -> DataFrame:
    """Add ``position`` in ``order`` (which must be total) and, as ``name``, the sum of ``value`` over the rows before.

    Rows are summed within the partitions of the sorted data; only one row per partition meets in a single task, to
    tell each partition what came before it.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumns({"_part": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()})
    kind = df.schema[value].dataType
    parts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).cast(kind).alias("_sum"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast(kind)
    offsets = parts.select(
        "_part",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_sum").over(earlier).cast(kind), zero).alias("_sum_before"),
    )
    inside = Window.partitionBy("_part").orderBy("_mono")
    so_far = F.coalesce(F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, -1)).cast(kind), zero)
    return (
        tagged.withColumns({"_index": F.row_number().over(inside), "_so_far": so_far})
        .join(F.broadcast(offsets), "_part")
        .withColumns({"position": F.col("_rows_before") + F.col("_index"), name: (F.col("_sum_before") + F.col("_so_far")).cast(kind)})
        .select(*df.columns, "position", name)
    )
