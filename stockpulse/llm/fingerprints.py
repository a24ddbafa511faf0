"""Document fingerprints from prefix polynomial hashes.

For a text of code points c, ``H[i] = sum(c[j] * B**j for j < i) mod P`` for two bases B. The array of
H answers whether two spans are equal in constant time, and a binary search over it finds how far two
texts run alike. A fingerprint keeps H at up to 64 evenly spaced places, which is enough to place the
end of the common beginning of two texts to within a few hundredths of their length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockpulse.llm.corpus import steps, texts
from stockpulse.llm.neighbours import with_lookahead

PRIME = (1 << 31) - 1
BASES = (1_000_003, 1_403_641_259)
#: Most marks in a fingerprint.
MARKS = 64


def _mod(x: np.ndarray) -> np.ndarray:
    """x modulo 2**31 - 1 for 0 <= x < 2**62, by folding the high bits onto the low ones."""
    x = (x & PRIME) + (x >> 31)
    x = (x & PRIME) + (x >> 31)
    return np.where(x == PRIME, 0, x)


class Powers:
    """Powers of each base, grown by doubling to the longest text seen."""

    def __init__(self):
        self.table = np.ones((len(BASES), 1), dtype=np.int64)

    def upto(self, n: int) -> np.ndarray:
        while self.table.shape[1] < n:
            size = self.table.shape[1]
            step = np.array([[pow(b, size, PRIME)] for b in BASES], dtype=np.int64)
            self.table = np.concatenate([self.table, _mod(self.table * step)], axis=1)
        return self.table[:, :n]


POWERS = Powers()


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)


def prefix_hashes(points: np.ndarray) -> np.ndarray:
    """Two rows of n + 1 values: the hash of every beginning of a text, for each base."""
    out = np.zeros((len(BASES), len(points) + 1), dtype=np.int64)
    np.cumsum(_mod((points + 1) * POWERS.upto(len(points))), axis=1, out=out[:, 1:])
    return _mod(out)


def spans_equal(a: np.ndarray, i: int, b: np.ndarray, j: int, length: int) -> bool:
    """Whether text a from i and text b from j agree for ``length`` code points."""
    if i + length >= a.shape[1] or j + length >= b.shape[1]:
        return False
    shift = POWERS.upto(max(i, j) + 1)
    left = _mod(_mod(a[:, i + length] - a[:, i] + PRIME) * shift[:, j])
    right = _mod(_mod(b[:, j + length] - b[:, j] + PRIME) * shift[:, i])
    return bool((left == right).all())


def common_extension(a: np.ndarray, i: int, b: np.ndarray, j: int) -> int:
    """Length of the longest common run of text a from i and text b from j, by binary search."""
    low, high = 0, min(a.shape[1] - 1 - i, b.shape[1] - 1 - j)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if spans_equal(a, i, b, j, middle) else (low, middle - 1)
    return low


def _step(n: int) -> int:
    """The smallest power of two that needs at most MARKS steps for n code points."""
    return 1 << max(0, (max(n, 1) - 1) // MARKS).bit_length()


def fingerprint(hashes: np.ndarray) -> str:
    """``length:whole hash:marks`` in hex. A mark is the first base's hash at a multiple of the step."""
    n = hashes.shape[1] - 1
    marks = hashes[0, _step(n) :: _step(n)].astype(">u4").tobytes().hex()
    return f"{n:x}:{hashes[0, n]:08x}{hashes[1, n]:08x}:{marks}"


def likeness(one: str, other: str) -> float:
    """Share of the longer text up to which two fingerprints agree: 1 for equal texts, 0 for none.

    The steps are powers of two, so marks of the finer fingerprint stand at all places of the coarser
    one. A binary search finds the last place where both beginnings have the same hash.
    """
    if one == other:
        return 1.0
    (n, _, a), (m, _, b) = one.split(":"), other.split(":")
    n, m = int(n, 16), int(m, 16)
    step = max(_step(n), _step(m))
    skip_a, skip_b = step // _step(n), step // _step(m)
    low, high = 0, min(n, m) // step
    while low < high:
        middle = (low + high + 1) // 2
        i, j = 8 * (middle * skip_a - 1), 8 * (middle * skip_b - 1)
        low, high = (middle, high) if a[i : i + 8] == b[j : j + 8] else (low, middle - 1)
    return low * step / max(n, m, 1)


def fingerprints_with_edits(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Fingerprint each whole text, an edited copy of it, and compare both with the next document.

    The edited copy ends in code points of the next document (ascending ``doc_id``; the last is followed
    by the first) in place of its own last quarter. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next. Null and empty texts have 0 characters and equal
    fingerprints. A single document is its own successor. Further columns are ignored.
    """
    spark = docs.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        last = None
        for batch in steps(batches):
            out = []
            for doc_id, text, part, ahead in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "part", "ahead"))):
                points = code_points(text)
                hashes = prefix_hashes(points)
                mark = fingerprint(hashes)
                if last is not None and last[0] == part:
                    out.append(compared(*last[1:], text, points, mark))
                last = None if ahead else (part, doc_id, text, hashes, mark)
            yield out

    def compared(doc_id, text, hashes, mark, following, points, next_mark) -> dict:
        n = len(text)
        kept, new = n - n // 4, points[: n // 4]
        # The edited text shares its beginning, so only the new end is hashed.
        powers = POWERS.upto(kept + len(new))[:, kept:]
        end = np.cumsum(_mod((new + 1) * powers), axis=1) + hashes[:, kept : kept + 1]
        edited_mark = fingerprint(np.concatenate([hashes[:, : kept + 1], _mod(end)], axis=1))
        edited = text[:kept] + following[: n // 4]
        return {
            "doc_id": doc_id,
            "n_chars": n,
            "edited_sha256": hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
            "fingerprint": mark,
            "edited_fingerprint": edited_mark,
            "near_edited": likeness(mark, edited_mark),
            "near_next": likeness(mark, next_mark),
        }

    kinds = {"doc_id": "long", "n_chars": "long", "edited_sha256": "string", "fingerprint": "string"}
    kinds |= {"edited_fingerprint": "string", "near_edited": "double", "near_next": "double"}
    arrow = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
    schema = pa.schema([(name, arrow[kind]) for name, kind in kinds.items()])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in rows(batches):
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    return with_lookahead(texts(docs), partitions).mapInArrow(measure, ", ".join(f"{n} {k}" for n, k in kinds.items()))
