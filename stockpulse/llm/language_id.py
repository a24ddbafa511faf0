"""Language of whole texts by character models with interpolated Kneser-Ney smoothing, one per language.

A model tells how likely each character of a word is after up to four before it; words begin and end with a
space. Its n-grams are 64-bit hashes in sorted arrays, looked up by binary search. A text gets the language
whose model needs the fewest bits per character.

How the bits per character relate to the chance of being right, and from how many on a text is in none of the
languages, is read off sampled texts that the models were not built from.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.llm.corpus import run_folder, steps, stored, texts
from stockpulse.llm.words import split_words

#: Longest n-gram: a character and the four before it.
ORDER = 5
#: Characters that a model allows for, known or not.
ALPHABET = 1 << 12
#: Text bytes scored at once.
BATCH_BYTES = 4 << 20
#: Every so many sampled texts one is kept from the models, to calibrate them.
KEPT_BACK = 4
UNDETERMINED = "und"


def character_grams(words: list[str]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Hashed n-grams of words: the word of each character, and per length the hashes of gram and context.

    Row i of a length belongs to character i; near the start of a word, where a gram would reach beyond it, both are 0.
    """
    joined = np.frombuffer("".join(f" {w} " for w in words).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 2
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(joined)) - np.repeat(starts, lengths)
    predicted = place > 0
    grams, hashes = [], np.ones(len(joined), dtype=np.uint64)
    context = np.ones(len(joined), dtype=np.uint64)
    for n in range(ORDER):
        shifted = np.zeros(len(joined), dtype=np.uint64)
        shifted[n:] = joined[: max(0, len(joined) - n)]
        # The context of n characters is the gram of n characters that ends one place before.
        context[1:], context[:1] = hashes[:-1] if n else 1, 1
        hashes = (hashes ^ (shifted + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        whole = place >= n
        grams.append((np.where(whole, hashes, 0)[predicted], np.where(whole, context, 0)[predicted]))
    return np.repeat(np.arange(len(words)), lengths)[predicted], grams


@dataclass
class CharacterModel:
    """Per n-gram length: sorted hashes with the discounted share of each gram, and of each context the share left over."""

    grams: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    contexts: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)

    @staticmethod
    def of(words: list[str], counts: np.ndarray) -> CharacterModel:
        """The model of words that stand ``counts`` times each."""
        model = CharacterModel()
        owner, grams = character_grams(words)
        times = counts[owner].astype(np.float64)
        for n, (hashes, contexts) in enumerate(grams):
            if n + 1 < ORDER:
                # Below the longest grams, what counts is how many different characters precede a gram, not how often
                # it stands; at the start of a word nothing can precede it, so there its occurrences count.
                longer, at = np.unique(grams[n + 1][0], return_index=True)
                first = np.zeros(len(hashes))
                first[at[longer != 0]] = 1
                weights = np.where(grams[n + 1][0] == 0, times, first)
            else:
                weights = times
            used = (hashes != 0) & (weights > 0)
            keys, at, place = np.unique(hashes[used], return_index=True, return_inverse=True)
            sums = np.bincount(place, weights[used], minlength=len(keys))
            held, group = np.unique(contexts[used][at], return_inverse=True)
            totals = np.bincount(group, sums, minlength=len(held))
            once, twice = (sums == 1).sum(), (sums == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            kept = np.maximum(sums - discount, 0)
            model.grams.append((keys, (kept / totals[group]).astype(np.float32)))
            rest = 1 - np.bincount(group, kept, minlength=len(held)) / totals
            model.contexts.append((held, rest.astype(np.float32)))
        return model

    def bits(self, grams: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Bits that each character takes after those before it."""
        likely = np.full(len(grams[0][0]), 1 / ALPHABET)
        for (hashes, contexts), known, held in zip(grams, self.grams, self.contexts):
            likely = looked_up(held, contexts, 1) * likely + looked_up(known, hashes, 0)
        return -np.log2(likely)


def looked_up(table: tuple[np.ndarray, np.ndarray], hashes: np.ndarray, missing: float) -> np.ndarray:
    """Values of ``hashes`` in a pair of sorted keys and values."""
    keys, values = table
    if not len(keys):
        return np.full(len(hashes), missing)
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return np.where(keys[at] == hashes, values[at], missing)


@dataclass
class LanguageModels:
    """Character models of several languages, with what calibrates them."""

    languages: list[str]
    models: list[CharacterModel]
    sharpness: float = 10.0
    limits: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def __post_init__(self) -> None:
        self.limits = np.full(len(self.languages), np.inf)

    def bits_per_character(self, column: pa.Array) -> np.ndarray:
        """One row per text, one column per language. A text without words gets zeros."""
        words = split_words(column)
        distinct = words.distinct.to_pylist()
        owner, grams = character_grams(distinct)
        lengths = np.fromiter(map(len, distinct), dtype=np.int64, count=len(distinct)) + 1
        text = np.repeat(np.arange(len(column)), np.diff(words.bounds))
        characters = np.bincount(text, lengths[words.codes], minlength=len(column))
        # A character's bits depend on the longest gram that ends with it; each such gram is looked up once.
        longest = np.zeros(len(owner), dtype=np.uint64)
        for hashes, _ in grams:
            longest = np.where(hashes == 0, longest, hashes)
        _, at, place = np.unique(longest, return_index=True, return_inverse=True)
        grams = [(hashes[at], contexts[at]) for hashes, contexts in grams]
        sums = np.zeros((len(column), len(self.models)))
        for k, model in enumerate(self.models):
            per_word = np.bincount(owner, model.bits(grams)[place], minlength=len(distinct))
            sums[:, k] = np.bincount(text, per_word[words.codes], minlength=len(column))
        return sums / np.maximum(characters, 1)[:, None]

    def chances(self, bits: np.ndarray, sharpness: float | None = None) -> np.ndarray:
        """The chance of each language, given the bits per character of each."""
        scores = np.exp(-(sharpness or self.sharpness) * (bits - bits.min(axis=1, keepdims=True)))
        return scores / scores.sum(axis=1, keepdims=True)

    def calibrate(self, bits: np.ndarray, right: np.ndarray, refused: float) -> None:
        """Fit chances and limits to the ``bits`` of texts whose languages ``right`` are known.

        A share ``refused`` of a language's texts takes more bits than its limit.
        """
        rows = np.arange(len(right))
        choices = 2.0 ** np.arange(-1, 8)
        loss = [-np.log(self.chances(bits, s)[rows, right] + 1e-9).sum() for s in choices]
        self.sharpness = float(choices[int(np.argmin(loss))])
        own = [bits[right == k, k] for k in range(len(self.languages))]
        self.limits = np.array([np.quantile(b, 1 - refused) if len(b) else np.inf for b in own])


def sampled_texts(docs: DataFrame, learn: Column, most: int) -> DataFrame:
    """(lang, text, kept_back): at most ``most`` texts of each language for which ``learn`` holds.

    They are the texts with the smallest hashes, each once, so the sample is the same in every run.
    """
    usable = docs.where(learn & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    told = usable.select("lang", F.xxhash64("text").alias("digest")).distinct()
    place = F.row_number().over(Window.partitionBy("lang").orderBy("digest"))
    chosen = told.withColumn("place", place).where(F.col("place") <= most)
    return (
        usable.select("lang", "text", F.xxhash64("text").alias("digest"))
        .join(F.broadcast(chosen), ["lang", "digest"])
        .groupBy("lang", "digest", "place").agg(F.min("text").alias("text"))
        .select("lang", "text", (F.col("place") % KEPT_BACK == 0).alias("kept_back"))
    )


def _model_of_language(table: pa.Table) -> pa.Table:
    words = split_words(table["text"].combine_chunks())
    counts = np.bincount(words.codes, minlength=len(words.distinct))
    model = CharacterModel.of(words.distinct.to_pylist(), counts)
    return pa.table({"lang": table["lang"].slice(0, 1), "model": pa.array([pickle.dumps(model)], pa.binary())})


def language_models(docs: DataFrame, learn: Column, most: int, refused: float) -> LanguageModels:
    """Calibrated models of the languages in ``lang``, each built in a task of its own from its sampled texts."""
    sample = stored(sampled_texts(docs, learn, most), run_folder(docs.sparkSession, "languages"), "sample")
    built = sample.where("NOT kept_back").groupBy("lang").applyInArrow(_model_of_language, "lang string, model binary")
    rows = sorted(built.collect())
    found = LanguageModels([row["lang"] for row in rows], [pickle.loads(row["model"]) for row in rows])
    if not rows:
        return found
    shared = docs.sparkSession.sparkContext.broadcast(found)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, most=BATCH_BYTES):
            bits = shared.value.bits_per_character(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(list(bits))], ["lang", "bits"])

    kept = sample.where("kept_back").select("lang", "text").mapInArrow(measure, "lang string, bits array<double>")
    known = [row for row in kept.collect() if row["lang"] in found.languages]
    if known:
        right = np.array([found.languages.index(row["lang"]) for row in known])
        found.calibrate(np.array([row["bits"] for row in known]), right, refused)
    return found


def identify_languages(docs: DataFrame, learn: Column, most: int = 400, refused: float = 0.005) -> DataFrame:
    """Tell the language of every whole text of ``docs``: (doc_id, language, score, refused), one row per row.

    ``docs`` has doc_id, text and lang; other columns are ignored. The models learn from at most ``most`` texts per
    language among the rows for which ``learn`` holds; rows without a language or a letter are no examples.
    ``language`` is the likeliest learned one and ``score`` the chance that it is right, among those learned.
    ``refused`` marks texts that take more bits per character than all but a share ``refused`` of the known texts
    in that language, such as texts in another language or none. A null text or one without a letter is "und" with
    score 0 and refused, as is every text if there is nothing to learn from. Of equally likely languages the
    first in order of name counts.
    """
    models = language_models(docs, learn, most, refused)
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNDETERMINED], dtype=object)
        for batch in steps(batches, most=BATCH_BYTES):
            usable = np.asarray(batch["worded"], dtype=bool) & bool(len(names) - 1)
            nearest, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            outside = np.ones(batch.num_rows, dtype=bool)
            if usable.any():
                bits = shared.value.bits_per_character(batch["text"].filter(pa.array(usable)))
                nearest[usable] = bits.argmin(axis=1)
                score[usable] = shared.value.chances(bits).max(axis=1)
                outside[usable] = bits.min(axis=1) > shared.value.limits[nearest[usable]]
            columns = [batch["doc_id"], pa.array(names[nearest], pa.string()), pa.array(score), pa.array(outside)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "language", "score", "refused"])

    judged = texts(docs).withColumn("worded", F.col("text").rlike(r"\p{L}"))
    return judged.mapInArrow(judge, "doc_id long, language string, score double, refused boolean")
