"""Log probabilities of whole texts under a language model learned from the corpus.

Counts of words, of subwords and of what follows them cover all training documents. The attention model
(``attention.py``) starts from a fixed number of them, then goes on with all of them, in every task
for itself, and the tasks' models are averaged. A word is predicted in two ways, which are mixed: by its
subwords one after the other, and as a whole, by the class that the attention expects next and the word's
share of that class in the corpus. Every subword of every text is scored once.

The counts of common words travel to all executors, in a table of bounded size. Rarer words find theirs by
a join, with the same outcome.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.attention import BESIDE, AttentionModel, followed, most_common
from stockpulse.llm.corpus import run_folder, steps, stored, texts
from stockpulse.llm.words import WordBpe, Words, split_words, spread, word_bpe

#: Common words whose counts every executor gets, about.
COMMON_WORDS = 300_000
#: Text bytes that are worked on at a time: each takes about 60 bytes of arrays.
STEP = 2 << 20


def stream_of(column: pa.Array, encoder: WordBpe, end: int) -> tuple[Words, np.ndarray]:
    """The words of some texts, and their units end to end with ``end`` after each text."""
    words = split_words(column)
    lengths, units = word_units(words.distinct.to_pylist(), encoder, end)
    codes = np.insert(words.codes, words.bounds[1:], len(words.distinct))
    return words, spread(codes, np.cumsum(lengths) - lengths, lengths, units)


def corpus_counts(docs: DataFrame, vocabulary: Broadcast, end: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """(word, n) and (first, second, n): how often words, and units after units, stand in ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_bpe(vocabulary.value)
        for batch in steps(batches, most=STEP):
            words, stream = stream_of(batch["text"], encoder, end)
            n = np.bincount(words.codes, minlength=len(words.distinct))
            pairs, times = np.unique(np.append(end, stream[:-1]) * (end + 1) + stream, return_counts=True)
            none = pa.nulls(len(n), pa.int64())
            found = pa.RecordBatch.from_arrays([words.distinct, none, pa.array(n)], ["word", "pair", "n"])
            yield found.filter(pa.array(n > 0))
            yield pa.RecordBatch.from_arrays([pa.nulls(len(pairs), pa.string()), pa.array(pairs), pa.array(times)], ["word", "pair", "n"])

    seen = stored(docs.mapInArrow(count, "word string, pair long, n long"), folder, "seen")
    words = seen.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n"))
    pairs = seen.where("pair IS NOT NULL").groupBy("pair").agg(F.sum("n").alias("n"))
    first, second = F.floor(F.col("pair") / (end + 1)).cast("int"), (F.col("pair") % (end + 1)).cast("int")
    return stored(words, folder, "counts"), stored(pairs.select(first.alias("first"), second.alias("second"), "n"), folder, "pairs")


@dataclass
class TextModel:
    """What a task needs to score texts: the common words, the attention model and their mixture."""

    words: pa.Array
    counts: np.ndarray
    #: Words of the corpus that begin with each unit's class.
    starting: np.ndarray
    n_texts: int
    n_tokens: int
    n_distinct: int
    model: AttentionModel
    share: float = 0.5

    def base(self, counts: np.ndarray) -> np.ndarray:
        """log10 of smoothed relative frequencies."""
        return np.log10((counts + 0.5) / (self.n_tokens + 0.5 * (self.n_distinct + 1)))

    def parts(self, column: pa.Array, encoder: WordBpe):
        """Per word: its text's bounds, count (-1 if not common) and probabilities by either part.

        The probability as a whole is that of one occurrence in the corpus: it is yet to be taken times the count.
        """
        words = split_words(column)
        places = pc.index_in(words.distinct, self.words).fill_null(-1).to_numpy()
        known = np.append(np.where(places >= 0, self.counts[places] if len(self.counts) else 0, -1), self.n_texts)
        codes = np.insert(words.codes, words.bounds[1:], len(words.distinct))
        lengths, units = word_units(words.distinct.to_pylist(), encoder, self.model.end)
        stream = spread(codes, np.cumsum(lengths) - lengths, lengths, units)
        logs = self.model.log_probabilities(stream).astype(np.float64)
        ends = np.cumsum(lengths[codes])
        firsts = ends - lengths[codes]
        spelled = np.exp(np.add.reduceat(logs, firsts)) if len(ends) else logs
        # The class of a word is that of its first unit.
        whole = np.exp(logs[firsts] - self.model.share[stream[firsts]]) / self.starting[stream[firsts]]
        return words, codes, words.bounds + np.arange(len(words.bounds)), known[codes], whole, spelled

    def mixed(self, whole: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        return np.log10(self.share * whole + (1 - self.share) * spelled + 1e-300)


def word_units(words: list[str], encoder: WordBpe, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and units of words, then of the end: twice the subword id, plus 1 where a word ends."""
    lengths, ids = encoder.ids_of(words)
    units = 2 * ids.astype(np.int64)
    units[np.cumsum(lengths)[lengths > 0] - 1] += 1
    if (lengths == 0).any():  # a word the tokenizer drops counts as one unit of id 0
        units = np.insert(units, np.cumsum(lengths)[lengths == 0], 1)
        lengths = np.maximum(lengths, 1)
    return np.append(lengths, 1), np.append(units, end)


def successor_counts(pairs: DataFrame, slots: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """How often each slot is followed by each class, over all ``pairs``."""
    shared = pairs.sparkSession.sparkContext.broadcast((slots, classes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + followed(tuple(c.to_numpy() for c in batch.columns), *shared.value).ravel()
        cells = np.flatnonzero(total)
        if len(cells):
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    found = pairs.mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = followed((np.zeros(0, int), np.zeros(0, int), np.zeros(0)), slots, classes)
    table.ravel()[found["cell"].to_numpy()] = found["n"].to_numpy()
    return table


def trained_on(train: DataFrame, model: AttentionModel, vocabulary: Broadcast) -> None:
    """Train ``model`` further, on all of ``train``."""
    shared = train.sparkSession.sparkContext.broadcast(model)
    names, schema = list(model.tables), "weight double, tables binary"

    def rows(total: np.ndarray, weight: float) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([weight]), pa.array([total.astype("<f4").tobytes()], pa.binary())], ["weight", "tables"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, n = copy.copy(shared.value), 0
        own.tables = {name: table.copy() for name, table in own.tables.items()}
        for batch in steps(batches, most=STEP):
            stream = stream_of(batch["text"], word_bpe(vocabulary.value), own.end)[1]
            own.train(stream, rate=0.001)
            n += len(stream)
        if n:
            yield rows(np.concatenate([own.tables[name].ravel() for name in names]), float(n))

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, weight = 0, 0.0
        for batch in batches:
            for n, tables in zip(batch["weight"].to_pylist(), batch["tables"].to_pylist()):
                total, weight = total + n * np.frombuffer(tables, "<f4").astype(np.float64), weight + n
        if weight:
            yield rows(total / weight, weight)

    found = train.mapInArrow(fit, schema).repartition(16).mapInArrow(average, schema).toArrow()
    for batch in average(iter(found.combine_chunks().to_batches())):
        flat, at = np.frombuffer(batch["tables"][0].as_py(), "<f4"), 0
        for name in names:
            size = model.tables[name].size
            model.tables[name] = flat[at : at + size].reshape(model.tables[name].shape).copy()
            at += size


def learned(train: DataFrame, vocabulary: Broadcast, folder: str, sample: int) -> tuple[TextModel, DataFrame]:
    """The fitted model and the counts of all words. The attention starts from ``sample`` documents."""
    encoder = WordBpe(vocabulary.value)
    size = 2 * encoder.tokenizer.get_vocab_size() + 1
    end = size - 1
    counts, pairs = corpus_counts(train, vocabulary, end, folder)
    n_words, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    n_texts = train.select("doc_id").count()
    rare = counts.agg(F.percentile_approx("n", max(0.0, 1 - COMMON_WORDS / max(n_distinct, 1)), 100_000)).first()[0]
    common = counts.where(F.col("n") > (rare if n_distinct > COMMON_WORDS else 0)).toArrow()
    words = pa.array(common["word"].to_pylist(), pa.string())

    # At most one row per unit. A unit begins a word if the one before it ends a word or a text.
    begins = F.when((F.col("first") % 2 == 1) | (F.col("first") == end), F.col("n")).otherwise(0)
    by_unit = pairs.groupBy("second").agg(F.sum("n").alias("n"), F.sum(begins).alias("begins")).toArrow()
    unit_counts, firsts = np.zeros(size), np.zeros(size)
    unit_counts[by_unit["second"].to_numpy()] = by_unit["n"].to_numpy()
    firsts[by_unit["second"].to_numpy()] = by_unit["begins"].to_numpy()
    beside = most_common(unit_counts, BESIDE).tolist()
    near = pairs.where(F.col("first").isin(beside) | F.col("second").isin(beside)).orderBy("first", "second").toArrow()

    ids = train.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    examples = train.join(F.broadcast(ids), "doc_id").orderBy("doc_id", "text").toArrow()["text"]
    column = pa.array(examples.to_pylist(), pa.string())
    own, stream = stream_of(column, encoder, end)
    model = AttentionModel(size, end).fit(
        stream, unit_counts, pairs=tuple(near[name].to_numpy() for name in ("first", "second", "n")),
        successors=lambda slots, classes: successor_counts(pairs, slots, classes),
    )
    trained_on(train, model, vocabulary)
    starting = np.maximum(np.bincount(model.classes, firsts), 1)[model.classes]
    found = TextModel(
        words, common["n"].to_numpy(), starting, n_texts, n_words + n_texts, n_distinct + (n_texts > 0), model
    )
    _, codes, _, _, whole, spelled = found.parts(column, encoder)
    asked = train.sparkSession.createDataFrame(pa.table({"word": own.distinct}))
    known = counts.join(asked, "word").toArrow()
    places = pc.index_in(own.distinct, known["word"].combine_chunks().cast(own.distinct.type)).fill_null(-1).to_numpy()
    whole = whole * np.append(np.where(places >= 0, np.append(known["n"].to_numpy(), 0)[places], 0), n_texts)[codes]
    for _ in range(10):  # expectation maximisation of the mixture's one weight
        if len(whole):
            by_word = found.share * whole
            found.share = float(np.clip((by_word / (by_word + (1 - found.share) * spelled + 1e-300)).mean(), 0.05, 0.95))
    return found, counts


def score_texts(docs: DataFrame, vocabulary: str, learn: Column, sample: int = 1500) -> DataFrame:
    """Score every whole text of ``docs`` with a model of the documents for which ``learn`` holds.

    Words stand between ASCII white space, A-Z in lower case, and an end follows each text. Returns doc_id,
    n_tokens (words and end), n_known (those that the training documents have), train_tokens, base_score
    (log10 probability by smoothed word frequencies) and score (by the model), one row per row of ``docs``.
    Null and empty texts consist of the end. Equal texts get equal scores. Other columns of ``docs`` are ignored.
    Without training documents nothing is known and all words get
    the probability that the untrained model gives them.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "language-model")
    train = texts(docs.where(learn))
    text = spark.sparkContext.broadcast(vocabulary)
    fitted, counts = learned(train, text, folder, sample)
    shared = spark.sparkContext.broadcast(fitted)
    rare = pa.list_(pa.struct([("word", pa.string()), ("whole", pa.float64()), ("spelled", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, encoder = shared.value, word_bpe(text.value)
        for batch in steps(batches, most=STEP):
            words, codes, bounds, counts_, whole, spelled = model.parts(batch["text"], encoder)
            common, n = counts_ >= 0, np.maximum(counts_, 0)
            sums = [np.where(common, model.base(n), 0), counts_ > 0, np.where(common, model.mixed(n * whole, spelled), 0)]
            base, n_known, total = (np.add.reduceat(x.astype(np.float64), bounds[:-1]) for x in sums)
            places = np.flatnonzero(~common)
            offsets = np.searchsorted(places, bounds).astype(np.int32)
            parts = [words.distinct.take(pa.array(codes[places], pa.int64())), pa.array(whole[places]), pa.array(spelled[places])]
            items = pa.StructArray.from_arrays(parts, ["word", "whole", "spelled"])
            columns = [batch["doc_id"], np.diff(bounds), n_known.astype(np.int64), base, total]
            arrays = [pa.array(c) for c in columns] + [pa.ListArray.from_arrays(offsets, items).cast(rare)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_tokens", "n_known", "base", "score", "rare"])

    schema = "doc_id long, n_tokens long, n_known long, base double, score double, rare array<struct<word: string, whole: double, spelled: double>>"
    rows = texts(docs).mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows, folder, "scored")
    smoothed = F.log10((F.coalesce("c", F.lit(0)) + 0.5) / F.lit(fitted.n_tokens + 0.5 * (fitted.n_distinct + 1)))
    mixed = F.log10(F.coalesce("c", F.lit(0)) * F.col("whole") * fitted.share + F.col("spelled") * (1 - fitted.share) + 1e-300)
    others = (
        rows.select("row", F.inline("rare"))
        .join(counts.select("word", F.col("n").alias("c")), "word", "left")
        .groupBy("row")
        .agg(F.sum(smoothed).alias("more"), F.count("c").alias("more_known"), F.sum(mixed).alias("more_score"))
    )
    return rows.drop("rare").join(others, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(fitted.n_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )
