"""Toxicity of documents by votes of the nearest labelled examples.

Examples and documents are TF-IDF vectors over terms that the labels single out: whole words and word
beginnings that toxic examples have far more often than chance allows. An inverted index of the examples,
cut into blocks with the largest weight of each term per block, gives the examples with the highest cosine
exactly: blocks whose bound is below the k-th best similarity are never opened.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.corpus import labelled_sample, steps, texts
from stockpulse.llm.near_duplicates import shingle_sets
from stockpulse.llm.words import REMEMBERED, split_words, spread

LETTERS = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that are terms beside whole words, which end in ``$``.
BEGINNINGS = (3, 4, 5, 6)
#: Terms kept at most, those with the strongest evidence first.
TERMS = 2048
BLOCK = 64
NEIGHBOURS = 16
#: Similarity and weight of the vote that stands for all examples without any term.
PRIOR = 0.1


def word_terms(word: str) -> list[str]:
    """Terms of one word between white space: its letter runs and their beginnings."""
    terms = []
    for run in LETTERS.findall(word.lower()):
        terms.append(run + "$")
        terms.extend(run[:n] for n in BEGINNINGS if len(run) >= n)
    return terms


def apart(column: pa.Array) -> list[int]:
    """Places of texts that are no near copies of an earlier one: none of their four least shingles was seen."""
    seen: set[int] = set()
    kept = []
    for at, shingles in enumerate(shingle_sets(column, 4)):
        least = shingles[:4].tolist()
        if seen.isdisjoint(least):
            kept.append(at)
        seen.update(least)
    return kept


def telling_terms(column: pa.Array, labels: np.ndarray) -> dict[str, float]:
    """Terms that label 1 prefers, with their idf among the texts of ``column``.

    A term qualifies if four of five examples that have it are labelled 1, and if among all terms that
    equally many examples have, chance would hardly give one with so many 1 labels.
    """
    words = split_words(column)
    names: dict[str, int] = {}
    lists = [[names.setdefault(t, len(names)) for t in word_terms(w)] for w in words.distinct.to_pylist()]
    lengths = np.array([len(x) for x in lists], dtype=np.int64)
    flat = np.array([t for x in lists for t in x], dtype=np.int64)
    have, toxic = np.zeros(len(names), dtype=np.int64), np.zeros(len(names), dtype=np.int64)
    for start, end, label in zip(words.bounds[:-1], words.bounds[1:], labels):
        terms = np.unique(spread(np.unique(words.codes[start:end]), np.cumsum(lengths) - lengths, lengths, flat))
        have[terms] += 1
        toxic[terms] += label
    alike = np.bincount(have)
    rate = np.clip(labels.mean() if len(labels) else 0.5, 1e-6, 0.5)
    strength = {}
    texts_of = list(names)
    for at in np.flatnonzero((toxic >= 3) & (toxic >= 0.8 * have)).tolist():
        n, t = int(have[at]), int(toxic[at])
        surprise = t * np.log(t / n / rate) + ((n - t) * np.log((n - t) / n / (1 - rate)) if t < n else 0)
        if surprise > np.log(alike[n]) + 5:
            strength[texts_of[at]] = (surprise, np.log(1 + len(labels) / n))
    best = sorted(strength, key=lambda term: (-strength[term][0], term))[:TERMS]
    return {term: float(strength[term][1]) for term in best}


@dataclass
class BlockMaxIndex:
    """Postings of unit vectors by term and block, and each term's largest weight per block."""

    postings: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]
    largest: np.ndarray
    size: int

    @classmethod
    def build(cls, vectors: list[dict[int, float]], n_terms: int) -> BlockMaxIndex:
        largest = np.zeros((n_terms, -(-len(vectors) // BLOCK)))
        lists = defaultdict(list)
        for at, vector in enumerate(vectors):
            for term, weight in vector.items():
                lists[term, at // BLOCK].append((at % BLOCK, weight))
                largest[term, at // BLOCK] = max(weight, largest[term, at // BLOCK])
        postings = {k: (np.array([p for p, _ in v]), np.array([w for _, w in v])) for k, v in lists.items()}
        return cls(postings, largest, len(vectors))

    def nearest(self, query: dict[int, float], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the k most similar vectors; of equal ones the first."""
        bounds = np.array(list(query.values())) @ self.largest[list(query)]
        places, cosines = np.empty(0, dtype=np.int64), np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or (len(cosines) == k and bounds[block] < cosines[-1] - 1e-9):
                break
            scores = np.zeros(BLOCK)
            for term, weight in query.items():
                if (term, block) in self.postings:
                    at, weights = self.postings[term, block]
                    scores[at] += weight * weights
            found = np.flatnonzero(scores)
            places = np.concatenate([places, found + block * BLOCK])
            cosines = np.concatenate([cosines, scores[found]])
            best = np.lexsort((places, -cosines))[:k]
            places, cosines = places[best], cosines[best]
        return places, cosines


class ToxicityModel:
    """Labelled examples, searchable by the terms that tell the labels apart."""

    def __init__(self, examples: list[str], labels: np.ndarray):
        column = pa.array(examples, pa.string())
        chosen = apart(column)
        column, labels = column.take(pa.array(chosen, pa.int64())), labels[chosen]
        idf = telling_terms(column, labels)
        self.names, self.weights = list(idf), np.array(list(idf.values()))
        self.places = {term: k for k, term in enumerate(self.names)}
        self.known: dict[str, tuple[int, ...]] = {}
        vectors = [self.vector(counts) for counts in self.counts(column)]
        self.known.clear()
        rest = [y for v, y in zip(vectors, labels) if not v]
        self.rate = (sum(rest) + 0.5) / (len(rest) + 10)
        self.labels = np.array([y for v, y in zip(vectors, labels) if v], dtype=float)
        self.index = BlockMaxIndex.build([v for v in vectors if v], len(self.names))

    def vector(self, counts: dict[int, int]) -> dict[int, float]:
        """The unit TF-IDF vector of term counts."""
        weights = {t: (1 + np.log(n)) * self.weights[t] for t, n in counts.items()}
        length = np.sqrt(sum(w * w for w in weights.values()))
        return {t: w / length for t, w in weights.items()}

    def terms_of(self, word: str) -> tuple[int, ...]:
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            found = self.known[word] = tuple(self.places[t] for t in word_terms(word) if t in self.places)
        return found

    def score(self, counts: dict[int, int]) -> float:
        """Votes of the nearest examples, each weighted by its similarity, and of the prior."""
        if not counts:
            return self.rate
        at, cosines = self.index.nearest(self.vector(counts), NEIGHBOURS)
        return float((cosines @ self.labels[at] + PRIOR * self.rate) / (cosines.sum() + PRIOR))

    def counts(self, column: pa.Array) -> Iterator[Counter]:
        """How often each whole text has each of the model's terms."""
        words = split_words(column)
        telling = {k: t for k, w in enumerate(words.distinct.to_pylist()) if (t := self.terms_of(w))}
        mask = np.zeros(len(words.distinct) + 1, dtype=bool)
        mask[list(telling)] = True
        places = np.flatnonzero(mask[words.codes])
        cuts = np.searchsorted(places, words.bounds)
        for start, end in zip(cuts[:-1], cuts[1:]):
            yield Counter(t for code in words.codes[places[start:end]].tolist() for t in telling[code])

    def judge(self, column: pa.Array) -> Iterator[tuple[float, list[str]]]:
        """Score of each whole text and the terms that it rests on."""
        for counts in self.counts(column):
            yield self.score(counts), sorted(self.names[t] for t in counts)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, learn: Column, most: int = 6000, judged: DataFrame | None = None
) -> DataFrame:
    """Score every whole text of ``docs`` for toxicity.

    The examples are at most ``most`` labelled documents for which ``learn`` holds. Returns doc_id, score
    (0 to 1) and evidence (the terms found), one row per row of ``docs``. Null and empty texts, and texts
    without any telling term, get the small share of toxic examples among such texts. Without usable
    labels every text gets that share.
    The rows of ``judged`` are scored if given, those of ``docs`` otherwise.
    """
    model = ToxicityModel(*labelled_sample(docs, labels, "toxic", learn, most))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            scores, evidence = zip(*shared.value.judge(batch["text"]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.string()))],
                ["doc_id", "score", "evidence"],
            )

    return texts(docs if judged is None else judged).mapInArrow(judge, "doc_id long, score double, evidence array<string>")
