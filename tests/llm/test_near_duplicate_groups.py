"""Groups of near-duplicates against comparing all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random

from stockpulse.llm import near_duplicates as module
from stockpulse.llm.near_duplicates import near_duplicates


def groups_by_comparing_all(texts: list[str], shingle: int, percent: int) -> dict[int, int]:
    sets = [{tuple(t.split()[k : k + shingle]) for k in range(len(t.split()) - shingle + 1)} for t in texts]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return dict(enumerate(group))


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    """Edited copies of copies, many of them just about similar enough, so that some links need the last comparisons."""
    rng = random.Random(8)
    texts = []
    for _ in range(25):
        family = [[f"w{rng.randrange(10**6)}" for _ in range(80)]]
        for _ in range(24):
            words = list(rng.choice(family))
            for place in rng.sample(range(80), rng.choice([1, 1, 2])):
                words[place] = f"w{rng.randrange(10**6)}"
            family.append(words)
        texts += [" ".join(words) for words in family]
    rng.shuffle(texts)
    rounds, confirmed = [], module.confirmed

    def counted(pairs, sets, percent):
        rounds.append(pairs.count())
        return confirmed(pairs, sets, percent)

    monkeypatch.setattr(module, "confirmed", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()}
    want = groups_by_comparing_all(texts, 5, 80)
    assert len(rounds) == 2 and rounds[1] > 0
    wrong = sum(found[k] != want[k] for k in want)
    assert wrong <= 0.01 * len(texts), wrong
