"""Ranked search of a set of query texts against all documents, by a search over two trees at once.

Terms are runs of digits, letters and all characters outside ASCII. Documents are read once, into a table of
the terms they share with the queries. Each task then orders a batch of them by subject and builds a tree
whose nodes hold, for every term, the largest value below them; the queries have such a tree of their own.
The product of two nodes' maxima is at least every score between their leaves, so a pair of nodes that stays
below the weakest score a query there still keeps is left out with all that lies under it, and nothing is lost.

Scores are whole numbers: see ``term_weight`` and ``term_values``.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.llm.corpus import run_folder, steps, stored, texts

#: What each byte becomes before the text is split: A-Z in lower case, what is no part of a term a space.
FOLDED = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)
#: Bytes of query texts that are searched for at once; more of them take another pass over the documents.
QUERY_BYTES = 4 << 20
#: Children of a node in either tree, and documents of a leaf.
WIDTH, LEAF = 8, 32


def split_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(bounds, codes, distinct): text i has the terms ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""
    column = column.fill_null("").cast(pa.large_string())
    offsets, data = np.frombuffer(column.buffers()[1], dtype=np.int64), column.buffers()[2] or pa.py_buffer(b"")
    folded = pa.LargeStringArray.from_buffers(
        len(column), pa.py_buffer(offsets), pa.py_buffer(data.to_pybytes().translate(FOLDED)), offset=column.offset
    )
    lists = pc.ascii_split_whitespace(folded)
    coded = lists.flatten().dictionary_encode()
    bounds = lists.offsets.to_numpy().astype(np.int64)
    bounds -= bounds[0]
    codes, distinct = coded.indices.to_numpy(), coded.dictionary
    full = np.asarray(pc.not_equal(distinct, ""), dtype=bool)[codes] if len(codes) else np.zeros(0, dtype=bool)
    return np.concatenate([[0], np.cumsum(full)])[bounds], codes[full], distinct


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of ``documents`` documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def term_values(times: np.ndarray, lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What a term adds per weight to a document of ``lengths`` terms that has it ``times`` times."""
    distinct, place = np.unique(lengths, return_inverse=True)
    long = np.array([25 + 75 * int(n) * documents // max(terms, 1) for n in distinct], dtype=np.int64)
    return 1_000_000_000 * times // (1000 * times + 8 * long[place])


@dataclass
class Queries:
    """Query texts as rows of a matrix of term weights, similar ones next to each other."""

    weights: np.ndarray
    numbers: np.ndarray
    levels: list[np.ndarray]

    @staticmethod
    def of(bounds: np.ndarray, codes: np.ndarray, weights: np.ndarray) -> Queries:
        """Queries with the terms ``codes``, each term counted as often as it stands there."""
        n = len(bounds) - 1
        matrix = np.zeros((n, len(weights)))
        np.add.at(matrix, (np.repeat(np.arange(n), np.diff(bounds)), codes), weights[codes])
        order = np.argsort(matrix.argmax(axis=1) if len(weights) else np.zeros(n), kind="stable")
        return Queries(matrix[order], order, maxima(matrix[order], WIDTH))


def maxima(rows: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Largest value per column over ``leaf`` rows at a time, then over WIDTH of those at a time, up to the root."""
    levels, width = [], leaf
    while len(rows):
        rows = np.maximum.reduceat(rows, np.arange(0, len(rows), width), axis=0)
        levels.append(rows)
        if len(rows) == 1:
            break
        width = WIDTH
    return levels


class BestDocuments:
    """The best ``most`` documents seen so far for each query; equal scores rank by smaller id."""

    def __init__(self, queries: Queries, most: int):
        self.queries, self.most = queries, most
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in queries.numbers]
        self.weakest = np.ones(len(queries.numbers))

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores[i, j]`` is the score of document ``ids[j]`` for query row ``rows[i]``."""
        for i, j in zip(*np.nonzero(scores >= self.weakest[rows][:, None])):
            heap, found = self.heaps[rows[i]], (int(scores[i, j]), -int(ids[j]))
            if len(heap) < self.most:
                heapq.heappush(heap, found)
            else:
                heapq.heappushpop(heap, found)
            if len(heap) == self.most:
                self.weakest[rows[i]] = heap[0][0]

    def search(self, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, values: np.ndarray) -> None:
        """Add a batch of documents: document ``rows[k]`` has ``values[k]`` for the term ``terms[k]``."""
        if not len(ids) or not len(terms) or not len(self.heaps):
            return
        # Documents whose heaviest term is the same stand together, so that their maxima stay low.
        share = values * self.queries.weights.max(axis=0)[terms]
        by_share = np.lexsort((share, rows))
        last = np.append(np.flatnonzero(np.diff(rows[by_share])), len(rows) - 1)
        subject = np.full(len(ids), -1)
        subject[rows[by_share][last]] = terms[by_share][last]
        place = np.empty(len(ids), dtype=np.int64)
        order = np.argsort(subject, kind="stable")
        place[order] = np.arange(len(ids))
        ids, rows = ids[order], place[rows]
        by_row = np.argsort(rows, kind="stable")
        rows, terms, values = rows[by_row], terms[by_row], values[by_row]
        leaves = np.zeros((-(-len(ids) // LEAF), self.queries.weights.shape[1]))
        np.maximum.at(leaves, (rows // LEAF, terms), values)
        self.tree, self.bounds = [leaves, *maxima(leaves, WIDTH)], np.searchsorted(rows, np.arange(0, len(ids) + LEAF, LEAF))
        self.batch = ids, rows, terms, values
        self.visit(len(self.tree) - 1, 0, [(len(self.queries.levels) - 1, 0)])

    def visit(self, level: int, node: int, partners: list[tuple[int, int]]) -> None:
        """Go below a node of the documents' tree with the query nodes that may still gain from it."""
        partners = self.promising(self.tree[level][node], partners)
        if not partners:
            return
        if level == 0:
            self.score_leaf(node, np.concatenate([self.members(at) for _, at in partners]))
            return
        below = range(node * WIDTH, min((node + 1) * WIDTH, len(self.tree[level - 1])))
        for child in sorted(below, key=lambda c: -self.tree[level - 1][c].sum()):
            self.visit(level - 1, child, partners)

    def members(self, leaf: int) -> np.ndarray:
        return np.arange(leaf * WIDTH, min((leaf + 1) * WIDTH, len(self.heaps)))

    def promising(self, most: np.ndarray, partners: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The lowest query nodes under ``partners`` whose bound with ``most`` reaches the weakest score kept there."""
        terms = np.flatnonzero(most)
        kept, open_ = [], list(partners)
        while open_:
            level, at = open_.pop()
            span = WIDTH ** (level + 1)
            if self.queries.levels[level][at, terms] @ most[terms] >= self.weakest[at * span : (at + 1) * span].min():
                if level == 0:
                    kept.append((0, at))
                else:
                    lower = len(self.queries.levels[level - 1])
                    open_ += [(level - 1, c) for c in range(at * WIDTH, min((at + 1) * WIDTH, lower))]
        return kept

    def score_leaf(self, leaf: int, rows: np.ndarray) -> None:
        """Exact scores of a leaf's documents for the queries ``rows``."""
        ids, places, terms, values = self.batch
        part = slice(self.bounds[leaf], self.bounds[leaf + 1])
        used, column = np.unique(terms[part], return_inverse=True)
        block = np.zeros((len(used), min(LEAF, len(ids) - leaf * LEAF)))
        block[column, places[part] - leaf * LEAF] = values[part]
        # All products and sums are whole numbers below 2**53, so that floating point keeps them exact.
        self.offer(rows, ids[leaf * LEAF : (leaf + 1) * LEAF], self.queries.weights[np.ix_(rows, used)] @ block)


def shared_terms(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """(doc_id, length, terms, times) of each document: how many terms it has, and which of ``vocabulary`` how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            bounds, codes, distinct = split_terms(batch["text"])
            known = pc.fill_null(pc.index_in(distinct, shared.value), -1).to_numpy(zero_copy_only=False)
            terms = known[codes].astype(np.int64) if len(codes) else np.zeros(0, dtype=np.int64)
            rows = np.repeat(np.arange(batch.num_rows), np.diff(bounds))[terms >= 0]
            pairs, times = np.unique(rows * len(shared.value) + terms[terms >= 0], return_counts=True)
            rows = pairs // max(len(shared.value), 1)
            offsets = pa.array(np.searchsorted(rows, np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(np.diff(bounds)),
                    pa.ListArray.from_arrays(offsets, pa.array(pairs % max(len(shared.value), 1))),
                    pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int64))),
                ],
                ["doc_id", "length", "terms", "times"],
            )

    return docs.mapInArrow(count, "doc_id long, length long, terms array<long>, times array<long>")


def _search_part(docs: DataFrame, items: pa.Table, most: int, folder: str) -> DataFrame:
    """(query, doc_id, score) with every task's best documents for the queries ``items``, told by their row there."""
    bounds, codes, distinct = split_terms(items["text"].combine_chunks())
    found = stored(shared_terms(docs, distinct), folder, "shared-terms")
    filled = found.where("length > 0").agg(F.count(F.lit(1)), F.sum("length")).first()
    documents, total = filled[0], filled[1] or 0
    holding = np.zeros(len(distinct), dtype=np.int64)
    for row in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row["term"]] = row["count"]
    weights = np.array([term_weight(documents, int(n)) for n in holding], dtype=np.float64)
    queries = docs.sparkSession.sparkContext.broadcast(Queries.of(bounds, codes, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(queries.value, most)
        for batch in batches:
            lists, ids = batch["terms"], batch["doc_id"].to_numpy(zero_copy_only=False)
            rows = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
            times, lengths = batch["times"].flatten().to_numpy(), batch["length"].to_numpy()[rows]
            best.search(ids, rows, lists.flatten().to_numpy(), term_values(times, lengths, documents, total))
        rows = [(int(q), -i, s) for q, heap in zip(queries.value.numbers, best.heaps) for s, i in heap]
        columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ([], [], []))]
        yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return found.mapInArrow(search, "query long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """Rank all documents for each query text: (item_id, rank, doc_id, score), ranks 1 to ``most``.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored. A query gets fewer rows if
    fewer documents share a term of weight with it, and none if its text is null or has no term. Equal scores rank
    by ascending doc_id. Each row of ``docs`` is a document, also if its text repeats another's; those without an id
    are left out. Equal rows of ``items`` count once. Empty tables give no rows.

    Queries are searched for in parts of about 4 MB of text, each in a pass over the documents, so that what the
    tasks receive stays bounded. The terms that documents share with them are written to the session's shared folder.
    """
    docs, folder = texts(docs).where("doc_id IS NOT NULL"), run_folder(docs.sparkSession, "search")
    items = items.select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, found = 1 + size // QUERY_BYTES, []
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        names = items.sparkSession.createDataFrame(
            chosen.select(["item_id"]).append_column("query", pa.array(range(chosen.num_rows), pa.int64()))
        )
        rows = _search_part(docs, chosen, most, f"{folder}/part-{part}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        found.append(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result
