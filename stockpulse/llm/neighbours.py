"""Each document together with the next one in ``doc_id`` order, without a global sort in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_lookahead(docs: DataFrame, partitions: int) -> DataFrame:
    """Deal ``docs`` (doc_id, text) into sorted ranges that each end with the next range's first row.

    Adds ``part`` (ranges in ascending order) and ``ahead`` (true for the borrowed last row); the last
    range borrows the very first document. Rows of a part come together and in order, so a pass over a
    partition sees every document followed by its successor. Only one id per range visits the driver.
    """
    ids = docs.select("doc_id")
    shares = [k / partitions for k in range(1, partitions)]
    cuts = ids.agg(F.percentile_approx("doc_id", shares or [0.5], 100 * partitions).alias("cuts")).first()["cuts"]
    if cuts is None:
        return docs.withColumns({"part": F.lit(0), "ahead": F.lit(False)})
    cuts = sorted(set(cuts))
    part = F.size(F.filter(F.lit(cuts), lambda cut: cut <= F.col("doc_id")))
    firsts = ids.groupBy(part.alias("part")).agg(F.min("doc_id").alias("doc_id")).orderBy("part").collect()
    # The range before each one's first document; for the very first document that is the last range.
    before = {row["doc_id"]: firsts[k - 1]["part"] for k, row in enumerate(firsts)}
    borrowed = F.lit(None).cast("int")
    if len(before) == 1:
        borrowed = F.when(F.col("doc_id") == firsts[0]["doc_id"], firsts[0]["part"])
    else:
        table = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
        borrowed = F.when(F.col("doc_id").isin(list(before)), F.element_at(table, F.col("doc_id")))
    places = F.array(
        F.struct(part.alias("part"), F.lit(False).alias("ahead")),
        F.struct(borrowed.alias("part"), F.lit(True).alias("ahead")),
    )
    return (
        docs.select("*", F.inline(F.filter(places, lambda place: place["part"].isNotNull())))
        .repartition(partitions, "part")
        .sortWithinPartitions("part", "ahead", "doc_id", "text")
    )
