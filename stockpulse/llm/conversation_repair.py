"""Repair of chat conversations: the cheapest edits that make the turns alternate properly.

A proper conversation has no turns, or an optional system turn and then user and assistant turns in
alternation, the assistant last. By first letters of the roles: nothing, or ``s?(ua)+``.

Each turn becomes two letters, its role's initial and what is wrong with it, so that texts stay in Spark's
own functions. The short string is aligned with every feasible length of the alternating pattern: a
Wagner-Fischer table per length, in which Ukkonen's band leaves out what can't be as cheap as the best
alignment so far. Among equally cheap alignments the one whose audit sorts first wins.
"""

from __future__ import annotations

from functools import lru_cache
from math import inf

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Cost of each edit by its letter in the audit: delete, insert, keep, give another role.
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
#: Added for a turn that stays although its text breaks off.
TRUNCATED = 1
#: Turns aligned at once. Longer conversations are aligned block after block, so time grows with their length.
BLOCK = 16
#: What may follow each kind of turn; "" is the start.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def _patterns(entry: str, length: int) -> list[str]:
    """Alternating role initials of ``length`` that may follow a turn of kind ``entry``."""
    if not length:
        return [""]
    starts = NEXT[entry]
    tails = {"u": "ua", "a": "au", "s": "ua"}
    return [
        (first if first == "s" else "") + (tails[first] * length)[: length - (first == "s")] for first in starts
    ]


def _least_cost(turns: int, broken: int, length: int) -> int:
    """What aligning ``turns`` turns, ``broken`` of them to be deleted, with a pattern costs at least."""
    deleted = max(broken, turns - length)
    return COSTS["D"] * deleted + COSTS["I"] * (length - turns + deleted)


def _align(turns: tuple[str, ...], pattern: str, limit: float, last: bool) -> tuple[float, str]:
    """(cost, audit) of the cheapest alignment that costs at most ``limit``, or an infinite cost.

    Unless the block is the ``last``, its final edit takes a turn: later insertions belong to the next block.
    """
    n, m = len(turns), len(pattern)

    def bound(i: int, j: int) -> int:
        return _least_cost(i, 0, j) + _least_cost(n - i, 0, m - j)

    rest: list[dict[int, float]] = [{} for _ in range(n + 2)]
    for i in range(n, -1, -1):
        row, below = rest[i], rest[i + 1]
        low = high = min(i, m)
        while low > 0 and bound(i, low - 1) <= limit:
            low -= 1
        while high < m and bound(i, high + 1) <= limit:
            high += 1
        for j in range(high, low - 1, -1):
            row[j] = 0 if i == n and j == m else min(cost for _, cost, _, _ in _moves(turns, pattern, i, j, row, below, last))
    total = rest[0].get(0, inf)
    if total > limit:
        return inf, ""
    audit, i, j = [], 0, 0
    while i < n or j < m:
        # Letters come in ASCII order, so the first that keeps the total is the least.
        letter, _, i, j = next(
            move for move in _moves(turns, pattern, i, j, rest[i], rest[i + 1], last) if move[1] == rest[i][j]
        )
        audit.append(letter)
    return total, "".join(audit)


def _moves(turns: tuple[str, ...], pattern: str, i: int, j: int, row: dict, below: dict, last: bool) -> list[tuple]:
    """(letter, cost to the end, next i, next j) of each edit possible after i turns and j places."""
    n, m = len(turns), len(pattern)
    found = [("D", COSTS["D"] + below.get(j, inf), i + 1, j)]
    if j < m:
        if pattern[j] != "s" and (last or i < n):
            found.append(("I", COSTS["I"] + row.get(j + 1, inf), i, j + 1))
        if i < n and turns[i][1] != "x":
            kept = turns[i][0] == pattern[j]
            if kept or pattern[j] != "s":
                letter = "K" if kept else "R"
                cost = COSTS[letter] + (TRUNCATED if turns[i][1] == "t" else 0)
                found.append((letter, cost + below.get(j + 1, inf), i + 1, j + 1))
    return found


@lru_cache(maxsize=100_000)
def _align_block(turns: tuple[str, ...], entry: str, last: bool) -> dict[str, tuple[float, str]]:
    """The cheapest (cost, audit) of a block for each kind of turn that may stand at its end."""
    n, broken = len(turns), sum(t[1] == "x" for t in turns)
    best: dict[str, tuple[float, str]] = {}
    # Deleting all turns and inserting at most two reaches every end that doesn't need a turn kept.
    most = COSTS["D"] * n + 2 * COSTS["I"]
    lengths = sorted(range(n + most // COSTS["I"] + 1), key=lambda m: _least_cost(n, broken, m))
    for length in lengths:
        least = _least_cost(n, broken, length)
        if least > most:
            break
        for pattern in _patterns(entry, length):
            exit_ = pattern[-1] if pattern else entry
            if last and exit_ not in ("", "a"):
                continue
            limit = min(most, best.get(exit_, (inf, ""))[0])
            if least <= limit:
                found = _align(turns, pattern, limit, last)
                if found[0] <= limit:
                    best[exit_] = min(found, best.get(exit_, found))
    return best


def cheapest_edits(turns: str) -> tuple[int, str]:
    """(cost, audit) for a conversation of two letters a turn: its role's initial; x, t or . for its fault.

    An x turn must go, a t turn breaks off. The audit has one letter an edit: D, I, K or R.
    """
    pairs = tuple(turns[k : k + 2] for k in range(0, len(turns), 2))
    best: dict[str, tuple[float, str]] = {"": (0, "")}
    for start in range(0, max(1, len(pairs)), BLOCK):
        block, last = pairs[start : start + BLOCK], start + BLOCK >= len(pairs)
        reached: dict[str, tuple[float, str]] = {}
        for entry, (cost, audit) in best.items():
            for exit_, (more, letters) in _align_block(block, entry, last).items():
                # Two audits of the same turns, each ending with a turn, can't begin one another: the least stays least.
                reached[exit_] = min((cost + more, audit + letters), reached.get(exit_, (inf, "")))
        best = reached
    cost, audit = min(best.values())
    return int(cost), audit


def _places(turns: str) -> tuple[int, str, list[int], list[str | None]]:
    """(cost, audit, sources, roles): for each turn of the repaired conversation the place its text has in the
    damaged one, from 1, or 0 for an inserted turn; and its role where the edit gives it one.
    """
    cost, audit = cheapest_edits(turns)
    sources, roles, taken = [], [], 0
    system = sum(letter != "D" for letter in audit) % 2
    for letter in audit:
        taken += letter != "I"
        if letter != "D":
            role = "assistant" if (len(sources) - system) % 2 else "user"
            sources.append(0 if letter == "I" else taken)
            roles.append(None if letter == "K" else role)
    return cost, audit, sources, roles


def _edits(turns: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_places(t) for t in turns], columns=["cost", "audit", "sources", "roles"])


def _fault() -> Column:
    """The first fault of a turn: blank, duplicate or truncated; else null."""
    text = F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", "")
    return (
        F.when(text == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated")
    )


def _count(fault: str) -> Column:
    return F.size(F.filter("turns", lambda t: t["fault"] == fault)).cast("long").alias(fault)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find the faults of each conversation and repair it with the cheapest edits.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns stand by ``turn``, nulls first,
    equal ones by role and text; a null role or text counts as one space. The first fault of a turn is that
    its text is blank, that role and text stood before, or that the text doesn't end with ``.``, ``!`` or ``?``.
    Blank and repeated turns have to go.

    Returns one row per conv_id, null included: ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles don't follow each other),
    ``cost``, ``audit`` (one letter an edit: Delete, Insert, Keep, Rerole) and ``repaired``, the turns that
    remain as (role, text). An empty table gives no rows. A conversation is one row, so all its texts meet in one task.
    """
    told = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    ).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    judged = told.withColumn("copy", F.row_number().over(same)).withColumn("fault", _fault())
    grouped = judged.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "copy", "fault"))).alias("turns"),
        (F.max("turn") - F.min("turn") + 1).alias("span"),
    )
    initials = F.array_join(F.transform("turns", lambda t: F.rpad(F.left(t["role"], F.lit(1)), 1, " ")), "")
    marks = F.transform(
        "turns",
        lambda t: F.concat(
            F.rpad(F.left(t["role"], F.lit(1)), 1, " "),
            F.when(t["fault"].isin("blank", "duplicate"), "x").when(t["fault"] == "truncated", "t").otherwise("."),
        ),
    )
    pairs = F.transform(F.sequence(F.lit(1), F.size("turns")), lambda i: F.substring("initials", i, F.lit(2)))
    repaired = F.transform(
        F.arrays_zip("edits.sources", "edits.roles"),
        lambda e: F.struct(
            F.coalesce(e["roles"], F.get("turns", e["sources"] - 1)["role"]).alias("role"),
            F.coalesce(F.get("turns", e["sources"] - 1)["text"], F.lit("")).alias("text"),
        ),
    )
    edits = F.pandas_udf(_edits, "cost long, audit string, sources array<int>, roles array<string>")
    return (
        grouped.withColumn("initials", initials)
        .withColumn("edits", edits(F.array_join(marks, "")))
        .select(
            "conv_id",
            F.coalesce(F.col("span") - F.size(F.array_distinct(F.array_compact("turns.turn"))), F.lit(0)).cast("long").alias("gaps"),
            *[_count(fault) for fault in ("blank", "duplicate", "truncated")],
            F.size(F.filter(pairs, lambda p: (F.length(p) == 2) & ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
            "edits.cost",
            "edits.audit",
            repaired.alias("repaired"),
        )
    )
