"""Reading the corpus tables, run folders, labelled samples and batches of bounded size."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.workspace import checkpoint_root

#: Text bytes that one step of an Arrow function works on at a time.
STEP_BYTES = 16 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text`` of ``docs``; a null text becomes an empty one."""
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's tables, in the storage that all executors share."""
    return os.path.join(checkpoint_root(spark), "corpus", f"{name}-{uuid.uuid4().hex}")


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the name it has there; the folder above it is made if missing."""
    system, name = fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)
    system.create_dir(os.path.dirname(name), recursive=True)
    return system, name


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` written as a table of this run and read back: later steps don't compute it again."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remainder(modulus: int, doc_id: str = "doc_id") -> Column:
    """crc32 of the id's text modulo ``modulus``: the fold a document belongs to."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, fold: Column, most: int
) -> tuple[list[str], np.ndarray]:
    """Whole texts and 0/1 labels of at most ``most`` labelled documents for which ``fold`` is true.

    The sample takes the ids with the smallest hashes, so it is the same in every run. A text that
    occurs several times counts once, with the larger label. Null labels are left out.
    """
    ids = (
        labels.where(fold & F.col(label).isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(F.col(label).cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    found = texts(docs).join(F.broadcast(ids), "doc_id").select("doc_id", "text", "label").toArrow()
    best: dict[str, int] = {}
    for text, y in sorted(zip(found["text"].to_pylist(), found["label"].to_pylist())):
        best[text] = max(y, best.get(text, 0))
    return list(best), np.array(list(best.values()), dtype=np.int64)


def steps(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece take about ``most`` bytes; one row stays whole."""
    for batch in batches:
        sizes = np.cumsum(np.asarray(pc.binary_length(batch[column]).fill_null(0), dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + most, side="right")))
            yield batch.slice(start, end - start)
            start = end
