"""Conversation repair against all edit scripts. The chat turns are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from stockpulse.llm import conversation_repair
from stockpulse.llm.conversation_repair import cheapest_edits, repair_conversations


def cheapest_by_trying(turns: str) -> tuple[int, str]:
    """The least (cost, audit) over all scripts with at most two insertions more than deletions could need."""
    pairs = [turns[k : k + 2] for k in range(0, len(turns), 2)]
    best = (3 * len(pairs), "D" * len(pairs))
    open_ = [(0, "", 0, "")]
    while open_:
        taken, roles, cost, audit = open_.pop()
        if cost > best[0] or not re.fullmatch("s?[ua]*", roles) or re.search("uu|aa|sa|^a", roles):
            continue
        if taken == len(pairs) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, audit))
        open_ += [(taken, roles + r, cost + 2, audit + "I") for r in "ua"]
        if taken < len(pairs):
            role, fault = pairs[taken]
            open_.append((taken + 1, roles, cost + 3, audit + "D"))
            if fault != "x":
                more = cost + (fault == "t")
                open_.append((taken + 1, roles + role, more, audit + "K"))
                open_ += [(taken + 1, roles + r, more + 2, audit + "R") for r in "ua"]
    return best


@pytest.mark.parametrize("block", [1, 2, 16])
def test_cheapest_edits_equal_the_best_of_all_scripts(monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    rng = random.Random(block)
    for _ in range(150):
        turns = "".join(rng.choice("uas ua") + rng.choice("..tx.") for _ in range(rng.randint(0, 5)))
        assert cheapest_edits(turns) == cheapest_by_trying(turns), turns


def test_long_conversation_is_aligned_in_blocks():
    cost, audit = cheapest_edits("u.a." * 3000 + "u.")
    assert (cost, audit) == (2, "K" * 6001 + "I")


def test_repair_finds_faults_and_keeps_the_rest(spark):
    rows = [
        (1, 0, "user", "Where is it?"), (1, 1, "assistant", "In the box."), (1, 1, "assistant", "In the box."),
        (1, 4, "assistant", "Or under"), (2, None, "system", "Be kind."), (2, 3, None, "Hello."), (2, 5, "user", " \n"),
        (3, 2, "assistant", None), (None, 1, "user", "Who?"), (None, 2, "assistant", "You."),
    ]
    table = spark.createDataFrame([(*r, 7, "x") for r in rows], "conv_id int, turn int, role string, text string, cost int, fault string")
    found = {r["conv_id"]: r for r in repair_conversations(table).collect()}
    assert len(found) == 4
    first = found[1]
    assert (first["gaps"], first["blank"], first["duplicate"], first["truncated"], first["illegal"]) == (2, 0, 1, 1, 2)
    assert (first["cost"], first["audit"]) == (6, "KKDD")
    assert [tuple(t) for t in first["repaired"]] == [("user", "Where is it?"), ("assistant", "In the box.")]
    second = found[2]
    assert (second["gaps"], second["blank"], second["illegal"], second["cost"], second["audit"]) == (1, 1, 2, 7, "KIRD")
    assert [tuple(t) for t in second["repaired"]] == [("system", "Be kind."), ("user", ""), ("assistant", "Hello.")]
    assert (found[3]["cost"], found[3]["audit"], found[3]["repaired"]) == (3, "D", [])
    assert (found[None]["cost"], found[None]["audit"]) == (0, "KK")


def test_no_turns_give_no_rows(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_conversations(table).count() == 0
