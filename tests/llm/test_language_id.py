"""Character models against a plain count, and languages of held-out texts. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockpulse.llm.language_id import ALPHABET, ORDER, CharacterModel, character_grams, identify_languages


def plain_probabilities(train: Counter, word: str) -> list[float]:
    """Interpolated Kneser-Ney by definition, with dictionaries."""
    counts = [Counter() for _ in range(ORDER + 1)]
    for w, times in train.items():
        padded = f" {w} "
        for end in range(1, len(padded)):
            for n in range(1, ORDER + 1):
                if end - n + 1 >= 0:
                    counts[n][padded[end - n + 1 : end + 1]] += times
    weights = {ORDER: counts[ORDER]}
    for n in range(1, ORDER):
        before = defaultdict(set)
        for gram in counts[n + 1]:
            before[gram[1:]].add(gram[0])
        weights[n] = {g: len(before[g]) if g in before else counts[n][g] for g in counts[n]}
    padded, found = f" {word} ", []
    for end in range(1, len(padded)):
        p = 1 / ALPHABET
        for n in range(1, ORDER + 1):
            gram = padded[max(0, end - n + 1) : end + 1]
            if len(gram) < n:
                break
            ones, twos = (sum(c == k for c in weights[n].values()) for k in (1, 2))
            discount = ones / (ones + 2 * twos) if ones and twos else 0.5
            after = {g: c for g, c in weights[n].items() if g[:-1] == gram[:-1]}
            if after:
                total = sum(after.values())
                left = 1 - sum(max(c - discount, 0) for c in after.values()) / total
                p = max(after.get(gram, 0) - discount, 0) / total + left * p
        found.append(p)
    return found


def test_model_equals_the_definition():
    rng = random.Random(2)
    train = Counter("".join(rng.choice("abcé") for _ in range(rng.randint(1, 7))) for _ in range(300))
    model = CharacterModel.of(list(train), np.array(list(train.values())))
    for word in [*list(train)[:20], "abz", "日本", "a", "cabcabcab"]:
        _, grams = character_grams([word])
        assert 2 ** -model.bits(grams) == pytest.approx(plain_probabilities(train, word), rel=1e-5)


SYLLABLES = {"aa": ["ka", "lo", "mi", "ne"], "bb": ["sch", "ung", "en", "er"], "cc": ["ção", "os", "lh", "am"]}


def text_in(lang: str, rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(3)
    rows = [(k, text_in(lang, rng, rng.choice([3, 30, 300])), lang) for k in range(300) for lang in [rng.choice(list(SYLLABLES))]]
    rows += [(900 + k, rows[0][1], rows[0][2]) for k in range(60)]
    odd = {500: None, 501: "", 502: " \n", 503: "12 34 -- !", 504: "q", 505: text_in("bb", rng, 60_000), 506: "жыщ " * 50}
    rows += [(k, text, None) for k, text in odd.items()]
    docs = spark.createDataFrame([(*r, "en", 0.5) for r in rows], "doc_id long, text string, lang string, language string, score double")
    found = {r["doc_id"]: r for r in identify_languages(docs.repartition(3), F.col("doc_id") % 3 != 0).collect()}
    assert len(found) == len(rows)
    held_out = [(found[k]["language"], lang) for k, _, lang in rows if lang and k % 3 == 0]
    assert sum(a == b for a, b in held_out) >= 0.99 * len(held_out)
    assert all(0 <= r["score"] <= 1 for r in found.values())
    for k in (500, 501, 502, 503):
        assert (found[k]["language"], found[k]["score"], found[k]["refused"]) == ("und", 0, True)
    assert found[504]["language"] in SYLLABLES
    assert (found[505]["language"], found[505]["refused"]) == ("bb", False)
    assert found[506]["refused"]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in identify_languages(docs, F.lit(True)).collect()] == [(1, "und", 0.0, True)]
    assert identify_languages(docs.limit(0), F.lit(True)).count() == 0
