"""Token ids in Arrow files of equal-length sequences.

The id stream runs through all documents in ascending ``doc_id`` order. Each Spark partition of that
order writes one shard: an Arrow IPC file whose record batches hold fixed-size lists, ``ids`` and a
``mask`` that is false where the shard's last sequence is padded. All sequences have the same length,
so sequence k lies at a known place and a reader maps the file and takes it without copying. Beside
each shard stands a small index file with the place of every document.

A shard is written under a name of its own attempt and then renamed, so a task that runs twice, or
again after an executor was lost, leaves one whole file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from stockpulse.llm.corpus import steps, storage, texts
from stockpulse.llm.words import word_bpe

#: Sequences in one record batch.
BATCH_ROWS = 512
SHARD_SCHEMA = "shard int, path string, n_docs long, n_tokens long"


def _mapped(path: str) -> pa.RecordBatchFileReader:
    """A reader that maps a local file into memory and opens any other by its file system."""
    system, name = storage(path)
    local = isinstance(system, fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(name) if local else system.open_input_file(name))


class _ShardWriter:
    """Cuts a stream of ids into sequences and writes them batch by batch."""

    def __init__(self, sink: pa.NativeFile, length: int, kind: np.dtype):
        self.length, self.kind, self.rest = length, kind, np.empty(0, dtype=kind)
        self.schema = pa.schema(
            [("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))]
        )
        self.file = pa.ipc.new_file(sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.rest = np.concatenate([self.rest, ids.astype(self.kind)])
        block = BATCH_ROWS * self.length
        whole = len(self.rest) // block * block
        for start in range(0, whole, block):
            self._write(self.rest[start : start + block], block)
        self.rest = self.rest[whole:]

    def _write(self, ids: np.ndarray, real: int) -> None:
        columns = [pa.array(ids), pa.array(np.arange(len(ids)) < real)]
        lists = [pa.FixedSizeListArray.from_arrays(c, self.length) for c in columns]
        self.file.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if len(self.rest):
            self._write(np.pad(self.rest, (0, -len(self.rest) % self.length)), len(self.rest))
        self.file.close()


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: str, end_id: int, length: int = 2048, partitions: int | None = None
) -> DataFrame:
    """Encode every whole text and write the shards to ``folder``; returns one row per shard.

    ``vocabulary`` is the JSON text of a word-level BPE tokenizer and ``end_id`` closes each document.
    A null or empty text is a document of that one id. Shards are numbered in ``doc_id`` order. Rows
    that repeat a ``doc_id`` are documents of their own. An empty table gives no shard.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = word_bpe(shared.value), TaskContext.get().partitionId()
        kind = np.dtype("<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        system, root = storage(folder)
        final, attempt = f"{root}/shard-{shard:06d}", uuid.uuid4().hex
        writer, doc_ids, counts = None, [], []
        for batch in steps(batches):
            if writer is None:
                system.create_dir(root, recursive=True)
                sink = system.open_output_stream(f"{final}.{attempt}")
                writer = _ShardWriter(sink, length, kind)
            bounds, ids = encoder.encode(batch["text"], end_id)
            writer.add(ids)
            doc_ids.append(batch["doc_id"].to_numpy())
            counts.append(np.diff(bounds))
        if writer is None:
            return
        writer.close()
        sink.close()
        n_tokens = np.concatenate(counts)
        index = pa.table(
            {"doc_id": np.concatenate(doc_ids), "start": np.cumsum(n_tokens) - n_tokens, "n_tokens": n_tokens}
        )
        with system.open_output_stream(f"{final}.index.{attempt}") as out, pa.ipc.new_file(out, index.schema) as file:
            file.write_table(index, max_chunksize=1 << 16)
        system.move(f"{final}.index.{attempt}", f"{final}.index.arrow")
        system.move(f"{final}.{attempt}", f"{final}.arrow")
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard, "path": f"{folder}/shard-{shard:06d}", "n_docs": len(index), "n_tokens": int(n_tokens.sum())}],
            schema=pa.schema([("shard", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]),
        )

    ordered = texts(docs).repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id", "text")
    # One row per shard comes to this process, so that the files are written once, whatever reads them.
    rows = ordered.mapInArrow(write, SHARD_SCHEMA).collect()
    return spark.createDataFrame(sorted(rows), SHARD_SCHEMA)


class TokenFile:
    """Random access to one shard."""

    def __init__(self, path: str):
        self.reader = _mapped(f"{path}.arrow")
        self.length = self.reader.schema.field("ids").type.list_size

    def sequence(self, k: int) -> tuple[np.ndarray, pa.Array]:
        """Ids and mask of sequence ``k``; the ids are a view of the mapped file."""
        batch = self.reader.get_batch(k // BATCH_ROWS)
        row = slice(k % BATCH_ROWS * self.length, (k % BATCH_ROWS + 1) * self.length)
        return batch["ids"].flatten().to_numpy()[row], batch["mask"].flatten()[row]

    def spans(self, starts: np.ndarray, counts: np.ndarray) -> Iterator[np.ndarray]:
        """The ids of each span of the shard's stream; spans must come in stream order."""
        block = BATCH_ROWS * self.length
        at, ids = -1, None
        for start, count in zip(starts.tolist(), counts.tolist()):
            pieces = []
            while count:
                if start // block != at:
                    at = start // block
                    ids = self.reader.get_batch(at)["ids"].flatten().to_numpy()
                piece = ids[start % block : start % block + count]
                pieces.append(piece)
                start, count = start + len(piece), count - len(piece)
            yield pieces[0] if len(pieces) == 1 else np.concatenate(pieces)


def read_documents(shards: DataFrame, measure, schema: str) -> DataFrame:
    """One row per document of ``shards``: doc_id, its start in the whole stream, n_tokens and more.

    ``measure`` maps a document's ids to a dict with the further columns, which ``schema`` names.
    """
    spark = shards.sparkSession
    rows = shards.orderBy("shard").collect()
    firsts = np.cumsum([0, *(r.n_tokens for r in rows)])
    placed = spark.createDataFrame(
        [(r.path, int(first)) for r, first in zip(rows, firsts)], "path string, first long"
    ).repartition(max(1, len(rows)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file, index = TokenFile(row["path"]), _mapped(f"{row['path']}.index.arrow")
                for k in range(index.num_record_batches):
                    part = index.get_batch(k)
                    more = [measure(ids) for ids in file.spans(part["start"].to_numpy(), part["n_tokens"].to_numpy())]
                    columns = {"doc_id": part["doc_id"], "start": pc.add(part["start"], row["first"]), "n_tokens": part["n_tokens"]}
                    columns |= {name: pa.array([m[name] for m in more]) for name in more[0]}
                    yield pa.RecordBatch.from_pydict(columns)

    return placed.mapInArrow(read, f"doc_id long, start long, n_tokens long, {schema}")
