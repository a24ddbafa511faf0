"""Passages of benchmark items in a corpus, found with a positional inverted index.

``build_index`` stores one posting (row, pos, term_id) for every corpus word that some item uses.
``find_matches`` takes each item's windows of consecutive words, reads the posting list of the rarest
word of each window, shifts it by the word's place in the item and so gets the few places where the item
could stand. Intersecting these with the shifted lists of the item's other words leaves the matches:
exact phrases, or with ``slop`` words that stand near their place.

All steps are joins and aggregates; the documents' texts are read and split once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.llm.corpus import run_folder, stored, texts

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: A table of at most so many short rows is sent to all executors; a larger one is shuffled.
BROADCAST_ROWS = 1_000_000


@dataclass
class PositionalIndex:
    """``terms`` (term, term_id), ``postings`` (row, pos, term_id) and ``rows`` (row, doc_id, n_words)."""

    terms: DataFrame
    postings: DataFrame
    rows: DataFrame


def lower_ascii(word: Column) -> Column:
    """A-Z in lower case; other letters keep theirs."""
    lowered = F.lower(word)
    return F.when((F.octet_length(word) == F.length(word)) | (lowered == word), lowered).otherwise(
        F.translate(word, UPPER, UPPER.lower())
    )


def split_text(text: Column) -> Column:
    """Runs of digits, ASCII letters and all characters beyond ASCII."""
    return F.array_remove(F.split(text, SEPARATORS), "")


def small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcasting if its counted rows are few."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def item_words(items: DataFrame) -> DataFrame:
    """(item_id, place, term, n_words): the words of every item; repeated items count once."""
    words = split_text(F.coalesce("text", F.lit("")))
    return (
        items.where(F.col("item_id").isNotNull())
        .select(F.col("item_id").cast("string").alias("item_id"), words.alias("words"))
        .distinct()
        # An item id that stands with several texts gives several items with that id.
        .select("item_id", F.xxhash64("words").alias("version"), F.size("words").alias("n_words"), F.posexplode("words"))
        .select("item_id", "version", "n_words", F.col("pos").alias("place"), lower_ascii(F.col("col")).alias("term"))
    )


def build_index(docs: DataFrame, items: DataFrame, folder: str) -> PositionalIndex:
    """Index the words of ``docs`` that occur in ``items``; the tables lie in ``folder``."""
    distinct = item_words(items).select("term").distinct()
    terms = stored(distinct.withColumn("term_id", F.monotonically_increasing_id() + 1), folder, "terms")
    # An empty word closes each document: its position is the number of words.
    words = F.array_append(split_text(F.col("text")), F.lit(""))
    places = (
        texts(docs)
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", words.alias("words"))
        .select("row", "doc_id", F.posexplode("words").alias("pos", "word"))
        .select("row", "doc_id", "pos", lower_ascii(F.col("word")).alias("term"))
    )
    ends = terms.sparkSession.createDataFrame([("", 0)], terms.schema)
    found = places.join(small(terms.union(ends)), "term").select(
        "row", "pos", "term_id", F.when(F.col("term_id") == 0, F.col("doc_id")).alias("doc_id")
    )
    table = stored(found, folder, "postings")
    return PositionalIndex(
        terms,
        table.where("term_id > 0").drop("doc_id"),
        table.where("term_id = 0").select("row", "doc_id", F.col("pos").cast("long").alias("n_words")),
    )


def find_matches(index: PositionalIndex, items: DataFrame, folder: str, window: int = 13, slop: int = 0) -> DataFrame:
    """(row, item_id, first, last): runs of corpus words that match ``window`` or more words of an item.

    An item with fewer words must occur whole. With ``slop`` above 0 each word may stand up to so many
    places before or after its own, so passages with a word added or two swapped match too.
    """
    item = ["item_id", "version"]
    counts = index.postings.groupBy("term_id").count()
    words = stored(
        item_words(items).join(index.terms, "term").join(counts, "term_id", "left").fillna(0, ["count"]), folder, "items"
    )
    # Each word is the rarest of the windows in which no other word is rarer; those need its list.
    whole = F.least(F.lit(window), F.col("n_words"))
    starts = F.sequence(F.greatest(F.lit(0), F.col("place") - whole + 1), F.least("place", F.col("n_words") - whole))
    rarest = (
        words.select(*item, "term_id", "place", "count", F.explode(starts).alias("start"))
        .groupBy(*item, "start")
        .agg(F.min(F.struct("count", "place", "term_id")).alias("word"))
        .where("word.count > 0")
        .select(*item, "word.place", "word.term_id")
        .distinct()
    )
    candidates = stored(
        index.postings.join(small(rarest), "term_id")
        .select("row", *item, (F.col("pos") - F.col("place")).alias("shift"))
        .distinct(),
        folder,
        "candidates",
    )
    # Lists of common words are long: before the shuffle, keep what lies in documents with candidates.
    # The documents are told apart by 20 bits of a hash, so this table has a fixed bound.
    bits = F.pmod(F.xxhash64("row"), F.lit(1 << 20)).cast("int")
    near = index.postings.join(F.broadcast(candidates.select(bits.alias("bits")).distinct()), bits == F.col("bits"), "left_semi")
    expected = candidates.join(small(words.select(*item, "place", "term_id", "n_words")), item)
    at = F.col("shift") + F.col("place")
    if slop:
        expected = expected.withColumn("off", F.explode(F.sequence(F.lit(-slop), F.lit(slop))))
        at = at + F.col("off")
    hits = expected.withColumn("pos", at).where("pos >= 0").join(near, ["row", "pos", "term_id"])
    run = Window.partitionBy("row", *item, "shift").orderBy("place")
    return (
        hits.groupBy("row", *item, "shift", "place", "n_words").agg(F.min("pos").alias("pos"))
        .withColumn("run", F.col("place") - F.row_number().over(run))
        .groupBy("row", *item, "shift", "run", "n_words")
        .agg(F.min("pos").alias("first"), F.max("pos").alias("last"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= whole)
        .select("row", "item_id", "first", "last")
        .distinct()
    )


def contamination(
    docs: DataFrame, items: DataFrame, window: int = 13, slop: int = 0, one_in: int = 20
) -> DataFrame:
    """How much of each document repeats benchmark items.

    Returns doc_id, n_words, n_hit (words inside any match), items (sorted ids as text) and contaminated
    (at least one word in ``one_in`` is hit). One row per row of ``docs``: a null or empty
    text has no words and is clean; repeated documents are judged each. Without items all are clean.
    """
    folder = run_folder(docs.sparkSession, "contamination")
    index = build_index(docs, items, folder)
    spans = find_matches(index, items, folder, window, slop)
    before = Window.partitionBy("row").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("last").over(before), F.lit(-1))
    found = (
        spans.withColumn("new", F.greatest(F.lit(0), F.col("last") - F.greatest(F.col("first") - 1, reached)))
        .groupBy("row")
        .agg(F.sum("new").alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return index.rows.join(found, "row", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated"),
    )
