"""Allow and block rules for urls, looked up in a sorted array of 64-bit digests.

The rules are written once to an Arrow file: xxhash digests in ascending order and, beside them, the
rules' full texts. Spark copies the file to every executor, whose tasks map it into memory and share
its pages. All rules that could fit a batch of urls are probed with one vectorised binary search, and
a hit counts only if the stored text is equal, so digests that collide do no harm.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.corpus import run_folder, storage


def write_rules(rules: Iterable[tuple[str, str, str]], path: str) -> None:
    """Write (host, path, verdict) rules to an index file; of equal rules the last one counts."""
    texts = {host.lower() + start: (start, verdict) for host, start, verdict in rules}
    digests = np.array([xxhash.xxh64_intdigest(t) for t in texts], dtype=np.uint64)
    order = np.argsort(digests, kind="stable")
    table = pa.table(
        {
            "digest": digests[order],
            "rule": pa.array(list(texts), pa.string()).take(pa.array(order)),
            "verdict": pa.array([v for _, v in texts.values()], pa.string()).take(pa.array(order)),
        }
    )
    lengths = sorted({len(start) for start, _ in texts.values()})
    table = table.replace_schema_metadata({"path_lengths": ",".join(map(str, lengths))})
    system, name = storage(path)
    with system.open_output_stream(name) as out, pa.ipc.new_file(out, table.schema) as file:
        file.write_table(table, max_chunksize=max(1, len(table)))


class RuleIndex:
    """A mapped index file."""

    def __init__(self, path: str):
        table = pa.ipc.open_file(pa.memory_map(path)).read_all()
        lengths = table.schema.metadata[b"path_lengths"].decode()
        self.path_lengths = [int(x) for x in lengths.split(",") if x]
        columns = [c.chunk(0) if c.num_chunks else pa.array([], c.type) for c in table.columns]
        self.digests, self.rules, self.verdicts = columns[0].to_numpy(), columns[1], columns[2]

    def probe(self, keys: list[str]) -> np.ndarray:
        """The place of each key among the rules, or -1."""
        found = np.full(len(keys), -1)
        if not len(self.digests) or not keys:
            return found
        wanted = np.array([xxhash.xxh64_intdigest(k.encode("utf-8", "surrogatepass")) for k in keys], dtype=np.uint64)
        at = np.searchsorted(self.digests, wanted)
        open_keys = np.flatnonzero(at < len(self.digests))
        while len(open_keys):  # a digest may stand several times, once for each text that has it
            open_keys = open_keys[self.digests[at[open_keys]] == wanted[open_keys]]
            stored = self.rules.take(pa.array(at[open_keys])).to_pylist()
            same = np.array([keys[k] == text for k, text in zip(open_keys, stored)], dtype=bool)
            found[open_keys[same]] = at[open_keys[same]]
            open_keys = open_keys[~same]
            at[open_keys] += 1
            open_keys = open_keys[at[open_keys] < len(self.digests)]
        return found

    def longest(self, hosts: list[str], paths: list[str]) -> np.ndarray:
        """The place of the longest rule that fits each url, or -1; of equally long ones the longer host wins."""
        keys: dict[str, int] = {}
        fits: list[list[int]] = []
        for host, path in zip(hosts, paths):
            labels = host.split(".") if host else []
            own = {".".join(labels[k:]) + path[:n] for k in range(len(labels)) for n in self.path_lengths if n <= len(path)}
            fits.append([keys.setdefault(k, len(keys)) for k in sorted(own, key=lambda k: (len(k), len(k.split("/")[0])), reverse=True)])
        found = self.probe(list(keys))
        return np.array([next((found[k] for k in own if found[k] >= 0), -1) for own in fits], dtype=np.int64)


def url_parts(url: str = "url") -> dict[str, F.Column]:
    """``host`` (A-Z in lower case) and ``path`` of a url column; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return {"host": F.translate(host, upper, upper.lower()), "path": path}


def judge_urls(
    spark: SparkSession, pages: DataFrame, rules: Iterable[tuple[str, str, str]], otherwise: str = "allow"
) -> DataFrame:
    """Judge each row of ``pages`` (page_id, url) by the longest rule that fits.

    A rule fits its host and all subdomains if the url's path starts with the rule's. Returns page_id,
    host, path, rule (host and path, null if none fits) and verdict (``otherwise`` if none fits). A null
    url, or one without ``://``, has an empty host and fits no rule. Repeated rows stay.
    """
    path = run_folder(spark, "url-rules") + ".arrow"
    name = path.rpartition("/")[2]
    write_rules(rules, path)
    spark.sparkContext.addFile(path)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(SparkFiles.get(name))
        for batch in batches:
            at = index.longest(batch["host"].to_pylist(), batch["path"].to_pylist())
            places = pa.array(at, mask=at < 0)
            verdicts = index.verdicts.take(places).fill_null(otherwise)
            columns = [batch[c] for c in ("page_id", "host", "path")]
            yield pa.RecordBatch.from_arrays(
                [*columns, index.rules.take(places), verdicts], ["page_id", "host", "path", "rule", "verdict"]
            )

    parts = pages.select(F.col("page_id").cast("long"), *[c.alias(n) for n, c in url_parts().items()])
    return parts.mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")
