"""Jobs over the corpus tables in a folder, one function per result.

Each function takes ``(spark, folder)`` and returns one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.contamination import contamination
from stockpulse.llm.corpus import read_table, remainder, run_folder
from stockpulse.llm.fingerprints import fingerprints_with_edits
from stockpulse.llm.language_id import identify_languages
from stockpulse.llm.language_model import score_texts
from stockpulse.llm.near_duplicates import near_duplicates
from stockpulse.llm.packing import crc, pack_documents
from stockpulse.llm.page_text import extract_text
from stockpulse.llm.quality import score_quality
from stockpulse.llm.token_files import read_documents, write_token_files
from stockpulse.llm.ranked_search import best_documents
from stockpulse.llm.toxicity import score_toxicity
from stockpulse.llm.url_rules import judge_urls
from stockpulse.llm.words import tokenizer_text

WORD_BPE = "word_bpe_49k.json"

#: (host, path, verdict): which country and language sections of the web pages are wanted.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def token_stream_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and report, from the files, where each document lies."""
    shards = write_token_files(
        read_table(spark, folder, "documents"), run_folder(spark, "tokens"), tokenizer_text(WORD_BPE), end_id=2
    )
    return read_documents(shards, lambda ids: {"ids_crc32": crc(ids)}, "ids_crc32 long")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint all documents and show how well fingerprints tell an edited copy from another text."""
    return fingerprints_with_edits(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url."""
    return judge_urls(spark, read_table(spark, folder, "pages"), URL_RULES)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat benchmark items, and a digest of the items found."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 80 % of their four-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=4, percent=80)


def judged(scores: DataFrame, held_out: F.Column) -> DataFrame:
    """Scores with the fold of each document and a yes or no at 0.5."""
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents; every third fold of the labels is held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return judged(score_quality(docs, labels, learn=remainder(3) != 1), remainder(3) == 1)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents; every fifth fold of the labels is held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return judged(score_toxicity(docs, labels, learn=remainder(5) != 0), remainder(5) == 0)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents; every fifth fold is held out from learning."""
    found = identify_languages(read_table(spark, folder, "documents"), learn=remainder(5) != 0)
    return found.select(
        "doc_id", (remainder(5) == 0).alias("held_out"), F.col("language").alias("lang_pred"), "score", "refused"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all web pages and its length in code points."""
    return extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, related documents together."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_text(WORD_BPE), end_id=1)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of all documents, learned from four folds of five."""
    docs = read_table(spark, folder, "documents")
    scored = score_texts(docs, tokenizer_text(WORD_BPE), learn=remainder(5) != 1)
    return scored.withColumn("held_out", remainder(5) == 1).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
