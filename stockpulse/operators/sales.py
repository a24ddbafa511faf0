"""Sales feed operators.

The feed delivers some lines twice (same ``line_id``, identical values) and
sends corrections as extra lines for the same product and day, so a day's
sales are the sum of its distinct lines.

Scale notes: one product (the house water pack) carries a tenth of all lines.
Every aggregation here is a plain ``groupBy`` so Spark's partial aggregation
collapses the hot product map-side before the shuffle, or works on lines dealt
out by product and day, of which the hot product has many.  Windows only ever run over the
per-product daily series, whose length is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions import is_weekend

LINE_COLUMNS = [
    "line_id",
    "date",
    "product_id",
    "product_name",
    "category",
    "units_sold",
    "cost_price",
    "selling_price",
    "revenue",
    "profit",
    "is_weekend",
    "source",
    "batch_id",
    "recorded_at",
]

#: Columns most jobs need from a sales line.
CORE_COLUMNS = ["date", "product_id", "product_name", "category", "units_sold"]
#: Columns of the demand series alone.
UNIT_COLUMNS = ["date", "product_id", "units_sold"]
#: Columns that a line's units, revenue and profit are computed from.
AMOUNT_COLUMNS = ["units_sold", "cost_price", "selling_price", "revenue", "profit"]
#: Columns that a line's revenue is computed from.
REVENUE_COLUMNS = ["units_sold", "selling_price", "revenue"]
#: Stored bytes of the columns in use that one task takes: the fastest size, and the most.
BYTES_PER_TASK = 2 << 20
MOST_BYTES_PER_TASK = 8 << 20
#: To more tasks than this, Spark deals rows out only after it has gathered a whole split of the table in memory.
DIRECT_TASKS = 200
#: A size that only stands for an unknown one.
UNKNOWN_BYTES = 1 << 50
MONEY_COLUMNS = CORE_COLUMNS + ["cost_price", "selling_price", "revenue", "profit"]


def tasks_for(df: DataFrame) -> int | None:
    """The number of tasks that ``df`` asks for by its size; none if Spark can't tell the size, as of local rows."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if size >= UNKNOWN_BYTES:
        return None
    return max(min(1 + size // BYTES_PER_TASK, DIRECT_TASKS), 1 + size // MOST_BYTES_PER_TASK)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` over a number of tasks that grows with its size, so that none needs more memory.

    Frames whose size Spark can't tell stay as they are.
    """
    tasks = tasks_for(df)
    return df if tasks is None else df.repartition(tasks, *keys)


def distinct_lines(sales: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each ``line_id`` once, keeping ``line_id`` and ``columns`` (all by default).

    Redelivered copies are identical in every column, so a ``distinct`` over
    the line id and the wanted columns keeps one per line id.  Unlike
    ``dropDuplicates(["line_id"])``, whose ``first()`` buffers force a
    sort-based aggregate, this runs as a hash aggregate; and because only the
    wanted columns are selected first, the Parquet scan reads only those.

    Copies meet by product and date if both are wanted, so that sums per
    product and day need no further exchange, else by line id.
    """
    cols = [c for c in (columns or LINE_COLUMNS) if c != "line_id"]
    keys = ["product_id", "date"] if {"product_id", "date"} <= set(cols) else ["line_id"]
    return spread(sales.select("line_id", *cols), *keys).distinct()


def line_revenue(c_units: str = "units_sold") -> Column:
    """Revenue of a line: the sent value, else units × selling price (may stay null)."""
    return F.coalesce(
        F.col("revenue").cast("decimal(38,2)"),
        (F.col(c_units) * F.col("selling_price")).cast("decimal(38,2)"),
    )


def line_profit(c_units: str = "units_sold") -> Column:
    """Profit of a line: the sent value, else units × (selling − cost) (may stay null)."""
    return F.coalesce(
        F.col("profit").cast("decimal(38,2)"),
        (F.col(c_units) * (F.col("selling_price") - F.col("cost_price"))).cast("decimal(38,2)"),
    )


def enrich_sales(lines: DataFrame) -> DataFrame:
    """Fill missing revenue, profit and weekend flag from units, prices and date.

    Present values are kept even when they differ from the formula
    (discounts).
    """
    return lines.withColumns(
        {
            "revenue": line_revenue(),
            "profit": line_profit(),
            "is_weekend": F.coalesce(F.col("is_weekend"), is_weekend(F.col("date"))),
        }
    )


def revenue_lines(lines: DataFrame, key: str) -> DataFrame:
    """``key`` and revenue of each line, ready to sum: null revenue counts 0."""
    return lines.select(key, F.coalesce(line_revenue(), F.lit(0).cast("decimal(38,2)")).alias("revenue"))


def line_amounts() -> list[Column]:
    """Revenue, units and profit of a line, ready to sum: what is missing counts 0."""
    zero = F.lit(0).cast("decimal(38,2)")
    return [
        F.coalesce(line_revenue(), zero).alias("revenue"),
        F.coalesce(F.col("units_sold"), F.lit(0)).alias("units"),
        F.coalesce(line_profit(), zero).alias("profit"),
    ]


def money_lines(lines: DataFrame) -> DataFrame:
    """Lines with revenue, profit and units ready to sum: null terms count 0.

    Of the line id, date, product, name and category it keeps those that ``lines`` has.
    """
    zero = F.lit(0).cast("decimal(38,2)")
    kept = ["line_id", "date", "product_id", "product_name", "category"]
    return lines.select(
        *[c for c in kept if c in lines.columns],
        F.coalesce(F.col("units_sold"), F.lit(0)).alias("units_sold"),
        F.coalesce(line_revenue(), zero).alias("revenue"),
        F.coalesce(line_profit(), zero).alias("profit"),
    )


def daily_aggregate(lines: DataFrame) -> DataFrame:
    """Per product and date: units, revenue, profit, line count and that day's first line.

    ``first`` is the (name, category) of the day's smallest line id, used to
    find the product's earliest line without a second pass over the lines.
    """
    return money_lines(lines).groupBy("product_id", "date").agg(
        F.sum("units_sold").alias("units"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("profit").cast("decimal(38,2)").alias("profit"),
        F.count(F.lit(1)).alias("lines"),
        F.min_by(F.struct("product_name", "category"), F.col("line_id")).alias("first"),
    )


def daily_product_sales(lines: DataFrame) -> DataFrame:
    """One row per product and date with summed units, revenue, profit and lines.

    ``lines`` must already hold each line id once (``distinct_lines``).
    Name and category are the product's values on its earliest line
    (earliest date, then smallest line id), the same on all its rows.
    """
    daily = daily_aggregate(lines)
    by_product = Window.partitionBy("product_id")
    first = F.min_by(F.col("first"), F.col("date")).over(by_product)
    return daily.withColumn("first", first).select(
        "product_id",
        "date",
        F.col("first.product_name").alias("product_name"),
        F.col("first.category").alias("category"),
        "units",
        "revenue",
        "profit",
        "lines",
    )


def daily_units(lines: DataFrame, with_first: bool = True) -> DataFrame:
    """The demand series: units summed per product and date (null units count 0).

    With ``with_first`` it also keeps ``first``, the (name, category) of the
    day's smallest line id, so the product's earliest line can be found from
    the series alone (``min_by(first, date)``).  It holds those of the two
    columns that ``lines`` has.
    """
    aggs = [F.sum(F.coalesce(F.col("units_sold"), F.lit(0))).alias("units")]
    if with_first:
        names = [c for c in ("product_name", "category") if c in lines.columns]
        aggs.append(F.min_by(F.struct(*names), F.col("line_id")).alias("first"))
    return lines.groupBy("product_id", "date").agg(*aggs)


def daily_category_units(lines: DataFrame) -> DataFrame:
    """The demand series with the category of each product's earliest line."""
    first = F.min_by(F.col("first"), F.col("date")).over(Window.partitionBy("product_id"))
    return (
        spread(daily_units(lines), "product_id")
        .withColumn("first", first)
        .select("product_id", "date", F.col("first.category").alias("category"), "units")
    )


def line_names(lines: DataFrame) -> DataFrame:
    """Per product: name and category of its earliest line, from lines that may hold copies.

    Date and line id become one number, whose smallest value a hash aggregate finds. So the lines are neither sorted
    nor sent anywhere: only the few names of each product are.
    """
    days = F.unix_date("date").cast("decimal(10,0)") * F.lit(str(1 << 64)).cast("decimal(20,0)")
    place = days + F.col("line_id").cast("decimal(20,0)")
    names = lines.groupBy("product_id", "product_name", "category").agg(F.min(place).alias("place"))
    first = names.groupBy("product_id").agg(F.min_by(F.struct("product_name", "category"), F.col("place")).alias("f"))
    return first.select("product_id", "f.product_name", "f.category")


def recent_lines(lines: DataFrame, first_date) -> DataFrame:
    """Lines dated on or after ``first_date``, with no upper bound."""
    return lines.filter(F.col("date") >= F.lit(first_date))
