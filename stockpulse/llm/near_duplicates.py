"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its word shingles. Two small collections of eight hash pairs each are taken
from 32 minhashes, and every pair of one collection joins every pair of the other: 64 table keys of four
minhashes, for which independent bands would need 256. Documents with a similarity of 0.8 share a key
with probability (1 - 0.36 ** 8) ** 2 = 0.9994, more similar ones more often.

Keys only propose. A link counts when the full shingle sets confirm it:

1. Documents with equal sets are one node of the graph, so copies cost nothing further.
2. A node of whose shingles too few occur in any other candidate can have no link and leaves.
3. Within each table key, all nodes are compared with the smallest and the largest one.
4. Nodes of a key that are still apart are compared with each other, unless their counts of shared
   shingles or their parity bits rule a link out. Nodes that are already connected need no comparison,
   so the number of pairs doesn't grow with the square of a group of copies, and no group is capped.

The parity bits of a set tell for each of 1,024 slots whether an odd number of its shingles falls there. A
shingle that only one of two sets has flips one bit, so two sets differ in at least as many shingles as bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.components import components
from stockpulse.llm.corpus import run_folder, steps, stored, texts
from stockpulse.llm.words import split_words

#: Hash pairs in each of the two collections.
COLLECTION = 8
#: Odd multipliers for the minhashes and for mixing.
MULTIPLIERS = np.random.default_rng(17).integers(0, 1 << 63, size=(4 * COLLECTION, 1), dtype=np.uint64) * 2 + 1
#: Slots of a set's parity bits, 64 to a long.
SLOTS = 1024
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``size``-word shingles.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    words = split_words(column)
    hashes = mixed(words.hashes().view(np.uint64))[words.codes]
    rolled = np.zeros(max(0, len(hashes) - size + 1), dtype=np.uint64)
    for k in range(size):
        rolled = mixed(rolled * GOLDEN + hashes[k : k + len(rolled)])
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if end - start >= size:
            yield np.unique(rolled[start : end - size + 1])
        else:
            whole = np.zeros(min(1, end - start), dtype=np.uint64)
            for word in hashes[start:end]:
                whole = mixed(whole * GOLDEN + word)
            yield whole


def signatures(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the set (null if empty) and the two collections of hash pairs."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            rows = []
            for items in shingle_sets(batch["text"], shingle):
                if len(items):
                    least = mixed((items * MULTIPLIERS).min(axis=1))
                    pairs = mixed(least[::2] * GOLDEN + least[1::2]).view(np.int64).tolist()
                    rows.append((len(items), xxhash.xxh3_128_hexdigest(items), pairs[:COLLECTION], pairs[COLLECTION:]))
                else:
                    rows.append((0, None, None, None))
            columns = list(zip(*rows))
            kinds = [pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            arrays = [batch["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_shingles", "digest", "one", "other"])

    schema = "doc_id long, n_shingles long, digest string, one array<long>, other array<long>"
    return texts(docs).mapInArrow(sign, schema)


def full_sets(docs: DataFrame, shingle: int) -> DataFrame:
    """(node, items, parity): the full shingle set of each document and its parity bits."""

    def odd_slots(items: np.ndarray) -> np.ndarray:
        odd = np.bincount((items % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS) & 1
        return np.packbits(odd.astype(np.uint8)).view(np.int64)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            sets = list(shingle_sets(batch["text"], shingle))
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            items = pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))
            bits = pa.array([odd_slots(s) for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], items, bits], ["node", "items", "parity"])

    return texts(docs).mapInArrow(collect, "node long, items array<long>, parity array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose full sets are similar enough."""
    common = F.size(F.array_intersect("items_a", "items_b"))
    union = F.size("items_a") + F.size("items_b") - common
    return (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("items").alias("items_a")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("items").alias("items_b")), "b")
        .where(100 * common >= percent * union)
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates of every document.

    Two documents are linked if their shingle sets have a Jaccard similarity of ``percent`` / 100 or more;
    the tables are made for 80 and above. Returns doc_id, n_shingles, component_id (the smallest doc_id
    that can be reached over links, itself included) and kept (true for that document), one row per row of
    ``docs``. Null and empty texts have no shingles and no links. Rows that repeat a doc_id count as one
    document: each is linked with whatever any of them is linked with.
    """
    folder = run_folder(docs.sparkSession, "near-duplicates")
    signed = stored(signatures(docs, shingle), folder, "signatures")
    classes = signed.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("node"))

    # Table keys of one document per class; only keys that several nodes have matter.
    keys = (
        signed.withColumnRenamed("doc_id", "node").join(classes, ["digest", "node"])
        .select("node", "other", F.posexplode("one").alias("i", "x"))
        .select("node", "i", "x", F.posexplode("other").alias("j", "y"))
        .select("node", F.xxhash64("i", "x", "j", "y").alias("key"))
    )
    met = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    buckets = stored(keys.join(met.select("key"), "key"), folder, "buckets")

    # Full sets of the candidates. A first look at 20 bits of each id, a table with a fixed bound, spares
    # most other texts the shuffle.
    nodes = stored(buckets.select("node").distinct(), folder, "nodes")
    bits = F.pmod(F.xxhash64("node"), F.lit(1 << 20)).cast("int")
    likely = texts(docs).withColumn("node", F.col("doc_id")).join(
        F.broadcast(nodes.select(bits.alias("bits")).distinct()), bits == F.col("bits"), "left_semi"
    )
    sets = stored(full_sets(likely.join(nodes, "node", "left_semi"), shingle), folder, "sets")

    # A shingle that no other candidate has cannot be common to two sets.
    lone = (
        sets.select("node", F.explode("items").alias("item"))
        .groupBy("item").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("node"))
        .where("n = 1").groupBy("node").agg(F.count(F.lit(1)).alias("lone"))
    )
    size = F.size("items").cast("long")
    able = sets.join(lone, "node", "left").select(
        "node", size.alias("size"), (size - F.coalesce("lone", F.lit(0))).alias("shared")
    ).where(100 * F.col("shared") >= percent * F.col("size"))
    members = stored(buckets.join(able, "node"), folder, "members")

    ends = members.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    ends = stored(ends, folder, "ends")
    first = (
        members.join(ends, "key")
        .select("node", F.explode(F.array("low", "high")).alias("end"))
        .where("node <> end")
        .select(F.least("node", "end").alias("a"), F.greatest("node", "end").alias("b"))
        .distinct()
    )
    links = stored(confirmed(first, sets, percent), folder, "first-links")
    groups = components(links, f"{folder}/first-groups").select(F.col("a").alias("node"), F.col("b").alias("group"))

    # Nodes that share a key but no group yet: at least one of two such nodes is apart from the key's lowest.
    own = F.coalesce("group", "node")
    placed = members.join(ends, "key").join(groups, "node", "left").select("key", "node", "low", "size", "shared", own.alias("group"))
    low = groups.select(F.col("node").alias("low"), F.col("group").alias("low_group"))
    apart = placed.join(low, "low", "left").where("group <> coalesce(low_group, low)")
    open_keys = placed.join(apart.select("key").distinct(), "key", "left_semi")
    own_keys = open_keys.groupBy("node").agg(F.collect_set("key").alias("keys"))
    told = stored(sets.select("node", "parity").join(own_keys, "node"), folder, "apart")
    x, y = apart.join(told, "node").alias("x"), open_keys.join(told, "node").alias("y")
    most, both = F.least("x.shared", "y.shared"), F.col("x.size") + F.col("y.size")
    flipped = sum(F.bit_count(F.col("x.parity")[k].bitwiseXOR(F.col("y.parity")[k])) for k in range(SLOTS // 64))
    second = (
        x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.group") != F.col("y.group"))
               & (100 * most >= percent * (both - most))
               & ((100 + percent) * flipped <= (100 - percent) * both)
               # Similar nodes share most of their keys. They meet at the first of them only.
               & (F.array_min(F.array_intersect("x.keys", "y.keys")) == F.col("x.key")))
        .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
        .distinct()
        .join(first, ["a", "b"], "left_anti")
    )
    links = links.union(stored(confirmed(second, sets, percent), folder, "second-links"))
    groups = components(links, f"{folder}/groups").select(F.col("a").alias("node"), F.col("b").alias("group"))

    component = F.coalesce("group", "node", "doc_id")
    return signed.join(classes.join(groups, "node", "left"), "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )
