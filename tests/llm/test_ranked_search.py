"""Ranked search against scoring every document for every query. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stockpulse.llm import ranked_search
from stockpulse.llm.ranked_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(lower)


def ranked_by_scoring_all(docs: list[tuple], items: list[tuple], most: int) -> set[tuple]:
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    n_docs, total = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    rows = set()
    for item_id, text in set(items):
        scores = []
        for doc_id, c in counts:
            m = 25 + 75 * c.total() * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms_of(text)
                if t in c
            )
            if score > 0:
                scores.append((-score, doc_id))
        rows |= {(item_id, k + 1, doc_id, -s) for k, (s, doc_id) in enumerate(sorted(scores)[:most])}
    return rows


def found(spark, docs, items, most=10):
    left = spark.createDataFrame([(*d, 1.5, "x") for d in docs], "doc_id long, text string, score double, query string")
    right = spark.createDataFrame([(*i, 3) for i in items], "item_id long, text string, doc_id int")
    rows = best_documents(left.repartition(3), right, most).collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


def made_up_text(rng: random.Random, words: int) -> str:
    return " ".join(f"{rng.choice('aAéßx日')}{int(rng.paretovariate(0.6)) % 400}" for _ in range(words))


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(4)
    docs = [(k, made_up_text(rng, rng.choice([1, 5, 40, 300]))) for k in range(700)]
    docs += [(700 + k, docs[3][1]) for k in range(30)]
    docs += [(800, None), (801, ""), (802, " .,-_ "), (803, made_up_text(rng, 20_000)), (804, "A1-a1_A1\x7fé1")]
    items = [(k, made_up_text(rng, rng.choice([1, 3, 30]))) for k in range(70)]
    return docs, items + [(70, None), (71, "?!"), (72, docs[3][1]), (3, items[3][1]), (73, "unheard"), (74, "a1 A1 a1 a2")]


def test_equals_scoring_all_documents(spark, tables):
    docs, items = tables
    assert found(spark, docs, items) == ranked_by_scoring_all(docs, items, 10)


def test_queries_in_several_parts(spark, tables, monkeypatch):
    docs, items = tables
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 4000)
    assert found(spark, docs[:200], items, most=3) == ranked_by_scoring_all(docs[:200], items, 3)


def test_most_pairs_are_left_out_once_good_documents_are_known():
    docs = [(k, f"common subject{k // 50} word{k}") for k in range(3000)]
    queries = [f"common subject{k} word{50 * k}" for k in range(60)]
    bounds, codes, distinct = ranked_search.split_terms(pa.array(queries))
    weights = np.array([1.0 if term == "common" else 9.0 for term in distinct.to_pylist()])
    best = ranked_search.BestDocuments(ranked_search.Queries.of(bounds, codes, weights), 1)
    scored = []
    best.offer, kept = lambda rows, ids, scores: (scored.append(scores.size), kept(rows, ids, scores)), best.offer
    places = {t: k for k, t in enumerate(distinct.to_pylist())}
    pairs = [(d, places[t]) for d, text in docs for t in text.split() if t in places]
    rows, terms = np.array(pairs).T
    best.search(np.arange(3000), rows, terms, np.full(len(rows), 1000))
    scored.clear()
    best.search(np.arange(3000, 6000), rows, terms, np.full(len(rows), 1000))
    assert sum(scored) < 0.1 * 3000 * 60
    assert [-heap[0][1] for _, heap in sorted(zip(best.queries.numbers, best.heaps))] == [50 * k for k in range(60)]


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a")]) == set()
    assert found(spark, [(1, "a")], []) == set()
