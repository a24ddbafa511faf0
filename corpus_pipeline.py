"""From a table of documents to packed training sequences.

Each stage is a function of (spark, docs, folder): it works on what the stage before kept and returns the
documents that stay, with their own columns; the last returns the pieces of the packed sequences. A null
or empty text passes the filters. Rows with the same doc_id and text are one document. ``run`` writes every stage as a Parquet
table in the session's shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.contamination import contamination
from stockpulse.llm.corpus import read_table, remainder, run_folder, stored
from stockpulse.llm.near_duplicates import near_duplicates
from stockpulse.llm.packing import pack_documents
from stockpulse.llm.quality import score_quality
from stockpulse.llm.queries import WORD_BPE
from stockpulse.llm.toxicity import score_toxicity
from stockpulse.llm.words import tokenizer_text


def document_key() -> Column:
    """What tells a document from others: its id and its text, either of which may be null or repeated."""
    return F.xxhash64(F.isnull("doc_id"), "doc_id", F.isnull("text"), "text")


def keyed(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` under their keys, for decisions that hold for one document each."""
    return docs.select(document_key().alias("doc_id"), "text")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the documents whose key is a doc_id of ``rejected``."""
    keys = rejected.select(F.col("doc_id").alias("document_key")).distinct()
    return docs.withColumn("document_key", document_key()).join(keys, "document_key", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    scores = score_toxicity(docs, read_table(spark, folder, "labels"), learn=remainder(5) != 0, judged=keyed(docs))
    return without(docs, scores.where("score >= 0.5"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely good text than junk. Texts without words are left to later stages."""
    worded = keyed(docs).where(F.col("text").rlike(r"\S"))
    scores = score_quality(docs, read_table(spark, folder, "labels"), learn=remainder(3) != 1, judged=worded)
    return without(docs, scores.where("score < 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest doc_id, of each group of near-duplicates."""
    groups = near_duplicates(keyed(docs)).select(F.col("doc_id").alias("document_key"), "component_id").distinct()
    rows = docs.withColumn("document_key", document_key()).dropDuplicates(["document_key"])
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "document_key")
    firsts = (
        rows.select("doc_id", "document_key").join(groups, "document_key")
        .groupBy("component_id").agg(F.min(order).alias("first")).select("first.document_key")
    )
    return rows.join(firsts, "document_key", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark items."""
    return without(docs, contamination(keyed(docs), read_table(spark, folder, "benchmark")).where("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 2048 tokens, related documents together."""
    return pack_documents(docs, tokenizer_text(WORD_BPE), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs, tables = read_table(spark, folder, "documents"), run_folder(spark, "pipeline")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), tables, name.replace(" ", "-"))
    return docs
