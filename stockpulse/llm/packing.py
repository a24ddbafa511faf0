"""Documents packed into training sequences next to documents on the same subject.

Each document is cut into whole sequences and a rest. The rests are dealt by the subject of their documents
over shards of a few thousand (``subjects.py``), and every shard builds a BM25 inverted index of its own,
with document frequencies counted over the whole corpus. The longest rest that is still unused opens a sequence; its nearest unused neighbours
fill it, best match first. The gap that remains takes the beginning of the next neighbour, whose remainder
stays available, so only the last sequence of a shard is padded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.corpus import run_folder, steps, stored, texts
from stockpulse.llm.subjects import SAMPLED, SubjectShards, placed, projection
from stockpulse.llm.words import word_bpe

#: Tokens of the documents that share a shard, on average.
SHARD_TOKENS = 4_000_000
#: BM25's saturation and length weights.
K1, B = 1.2, 0.75
#: Terms of a document that search for its neighbours, and neighbours asked for.
QUERY_TERMS, NEIGHBOURS = 24, 32

PIECES = {
    "doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(),
    "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64(),
}


def crc(ids: np.ndarray) -> int:
    """Unsigned crc32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def encoded(docs: DataFrame, vocabulary: str, end_id: int, length: int) -> DataFrame:
    """Per document its token count, the checksums of its whole sequences and the ids of its rest.

    A document with whole sequences also has ``terms``, its distinct ids; others have all in the rest.
    The last row of each task has no document but ``frequencies``: how many of the task's documents have
    each id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = pa.schema([
        ("doc_id", pa.int64()), ("doc_tokens", pa.int64()), ("whole", pa.list_(pa.int64())), ("rest", pa.binary()),
        ("terms", pa.binary()), ("frequencies", pa.list_(pa.struct([("id", pa.int32()), ("n", pa.int64())]))),
    ])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_bpe(shared.value)
        size = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        kind = "<u2" if size <= 1 << 16 else "<u4"
        frequencies = np.zeros(size, dtype=np.int64)
        for batch in steps(batches):
            bounds, ids = encoder.encode(batch["text"], end_id)
            rows = []
            for doc_id, start, end in zip(batch["doc_id"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                own = ids[start:end]
                distinct = np.unique(own)
                frequencies[distinct] += 1
                cut = len(own) // length * length
                whole = [crc(own[k : k + length]) for k in range(0, cut, length)]
                terms = distinct.astype("<u4").tobytes() if cut else None
                rows.append((doc_id, len(own), whole, own[cut:].astype(kind).tobytes(), terms, None))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        used = np.flatnonzero(frequencies)
        counts = [{"id": int(k), "n": int(frequencies[k])} for k in used]
        yield pa.RecordBatch.from_pylist([{"frequencies": counts}], schema=schema)

    return texts(docs).mapInArrow(
        encode,
        "doc_id long, doc_tokens long, whole array<long>, rest binary, terms binary, frequencies array<struct<id: int, n: long>>",
    )


def rest_ids(data: bytes, tokens: int, length: int) -> np.ndarray:
    """The ids of a rest, which take two or four bytes each."""
    return np.frombuffer(data, dtype=f"<u{len(data) // (tokens % length)}")


def with_shards(table: DataFrame, idf: Broadcast, length: int, n_docs: int, shards: int) -> DataFrame:
    """The documents of an ``encoded`` table, each with the ``shard`` of its subject."""
    docs = table.where("doc_tokens > 0").select("doc_id", "doc_tokens", "whole", "rest", "terms")
    if shards == 1:
        return docs.drop("terms").withColumn("shard", F.lit(0).cast("long"))

    def places(batch: pa.RecordBatch, weights: np.ndarray) -> np.ndarray:
        columns = (batch[name].to_pylist() for name in ("terms", "rest", "doc_tokens"))
        return placed([np.frombuffer(t, "<u4") if t else np.unique(rest_ids(r, n, length)) for t, r, n in zip(*columns)], weights)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = projection(idf.value)
        for batch in batches:
            rows = [place.tobytes() for place in places(batch, weights)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch["doc_tokens"]], ["place", "doc_tokens"])

    share = min(1.0, shards * SAMPLED / n_docs)
    sample = docs.where(F.pmod(F.xxhash64("doc_id", "rest"), F.lit(1 << 30)) < int(share * (1 << 30)))
    found = sample.mapInArrow(sampled, "place binary, doc_tokens long").orderBy("place").toArrow()
    points = np.frombuffer(b"".join(found["place"].to_pylist()), dtype=np.float32).reshape(found.num_rows, -1)
    weights = found["doc_tokens"].to_numpy() % length + 1.0
    tree = docs.sparkSession.sparkContext.broadcast(SubjectShards(points, weights, weights.sum() / shards))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = projection(idf.value)
        for batch in batches:
            shard = tree.value.of(places(batch, weights), batch["hash"].to_numpy())
            columns = ["doc_id", "doc_tokens", "whole", "rest"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, columns), pa.array(shard, pa.int64())], [*columns, "shard"])

    hashed = docs.withColumn("hash", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)))
    return hashed.mapInArrow(deal, "doc_id long, doc_tokens long, whole array<long>, rest binary, shard long")


class Neighbours:
    """The BM25 inverted index of one shard."""

    def __init__(self, rests: list[np.ndarray], idf: np.ndarray, mean_length: float):
        self.idf, self.free = idf, np.ones(len(rests), dtype=bool)
        pairs = [np.unique(ids, return_counts=True) for ids in rests]
        terms = np.concatenate([t for t, _ in pairs])
        counts = np.concatenate([n for _, n in pairs]).astype(np.float32)
        owners = np.repeat(np.arange(len(rests)), [len(t) for t, _ in pairs])
        lengths = np.array([len(ids) for ids in rests], dtype=np.float32)[owners]
        weights = idf[terms] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths / mean_length))
        order = np.argsort(terms, kind="stable")
        self.owners, self.weights = owners[order], weights[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(idf) + 1))

    def nearest(self, ids: np.ndarray) -> np.ndarray:
        """Unused documents that match the rarest terms of ``ids``, best first."""
        terms = np.unique(ids)
        scores = np.zeros(len(self.free), dtype=np.float32)
        for term in terms[np.argsort(-self.idf[terms], kind="stable")[:QUERY_TERMS]].tolist():
            own = slice(self.starts[term], self.starts[term + 1])
            scores[self.owners[own]] += self.weights[own]
        found = np.flatnonzero((scores > 0) & self.free)
        if len(found) > NEIGHBOURS:
            found = found[np.argpartition(-scores[found], NEIGHBOURS)[:NEIGHBOURS]]
        return found[np.lexsort((found, -scores[found]))]


def packed(rests: list[np.ndarray], idf: np.ndarray, mean_length: float, length: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of (document, first id, end id) that together take every id of ``rests`` once."""
    if not rests:
        return
    index = Neighbours(rests, idf, mean_length)
    used = np.zeros(len(rests), dtype=np.int64)
    waiting = iter(np.argsort([-len(ids) for ids in rests], kind="stable").tolist())
    total = sum(map(len, rests))
    while total:
        seed = next(d for d in waiting if index.free[d])
        sequence, room = [], length

        def take(doc: int) -> None:
            nonlocal room, total
            n = min(room, len(rests[doc]) - int(used[doc]))
            sequence.append((doc, int(used[doc]), int(used[doc]) + n))
            used[doc] += n
            index.free[doc] = used[doc] < len(rests[doc])
            room, total = room - n, total - n

        take(seed)
        while room and total:
            found = index.nearest(rests[seed]).tolist()
            for doc in found:
                if len(rests[doc]) - used[doc] <= room:
                    take(doc)
            left = [doc for doc in found if index.free[doc]]
            if room and left:
                take(left[0])
            elif room and not found:
                # Nothing left on this subject: go on with the longest unused document.
                following = next((d for d in waiting if index.free[d]), None)
                if following is None:
                    following = int(np.flatnonzero(index.free)[0])
                seed = following
                take(seed)
        yield sequence
        if total:
            # A document that was cut waits again, ahead of the others.
            cut = [doc for doc, _, end in sequence if end < len(rests[doc])]
            waiting = iter([*cut, *waiting])


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, length: int = 2048) -> DataFrame:
    """Pack every whole text of ``docs`` into sequences of at most ``length`` tokens.

    Returns one row per piece: doc_id, start (the document's ids before the piece), length, ids_crc32,
    doc_tokens, sequence_id and offset (the piece's place in its sequence). Null and empty texts consist of
    the end id alone. Repeated rows are packed each. An empty table gives no piece.
    """
    spark = docs.sparkSession
    table = stored(encoded(docs, vocabulary, end_id, length), run_folder(spark, "packing"), "encoded")
    # At most one row per entry of the vocabulary.
    counts = table.select(F.inline("frequencies")).groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    total = table.agg(F.count("doc_id"), F.coalesce(F.sum("doc_tokens"), F.lit(0)), F.avg(F.col("doc_tokens") % length)).first()
    n_docs, n_tokens, mean_length = total
    n = np.zeros(1 + max(counts["id"].to_pylist(), default=0))
    n[counts["id"].to_numpy()] = counts["n"].to_numpy()
    idf = spark.sparkContext.broadcast(np.log1p((n_docs - n + 0.5) / (n + 0.5)).astype(np.float32))
    shards = -(-n_tokens // SHARD_TOKENS) or 1

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending")])
        doc_ids, tokens = group["doc_id"].to_pylist(), group["doc_tokens"].to_pylist()
        first = group["shard"][0].as_py() << 32
        rows, at = [], 0
        for doc_id, n_own, whole in zip(doc_ids, tokens, group["whole"].to_pylist()):
            for k, value in enumerate(whole):
                rows.append((doc_id, k * length, length, value, n_own, first + at, 0))
                at += 1
        places = [k for k, rest in enumerate(group["rest"].to_pylist()) if rest]
        rests = [rest_ids(group["rest"][k].as_py(), tokens[k], length) for k in places]
        for sequence in packed(rests, idf.value, mean_length, length):
            offset = 0
            for doc, start, end in sequence:
                k = places[doc]
                before = tokens[k] - len(rests[doc])
                rows.append((doc_ids[k], before + start, end - start, crc(rests[doc][start:end]), tokens[k], first + at, offset))
                offset += end - start
            at += 1
        return pa.table([pa.array(c, kind) for c, kind in zip(zip(*rows), PIECES.values())], names=list(PIECES))

    return with_shards(table, idf, length, n_docs, shards).groupBy("shard").applyInArrow(pack, ", ".join(f"{name} long" for name in PIECES))
