"""A small causal self-attention model over subword ids, trained and run in numpy.

Units are subword ids that also say whether they end a word, so a sequence of units spells one sequence of
words. The model gives each next unit the probability of its class in this context times the unit's share
of its class. Context enters twice: by the unit just before, and by attention over the units before that.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

CLASSES = 48
#: Units with an own entry in the tables; the others share one per class.
OWN = 2048
SIZE = 16
#: Units of a text scored at a time, and units before them that they can also see. A unit sees from CONTEXT
#: to CONTEXT + STRIDE - 1 units back, by its place in its text.
STRIDE, CONTEXT = 32, 16
#: Blocks of STRIDE units in one training step.
BATCH = 64
#: Units beside which the others are seen when their classes are made.
BESIDE = 128

#: Units, the units that follow them, and how often they do.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass
class Blocks:
    """A stream laid out in blocks of STRIDE, so that every text begins a block of its own.

    The rest of a text's last block is filled up. Units never see what comes later, so they don't see the filling.
    """

    slots: np.ndarray
    classes: np.ndarray
    texts: np.ndarray
    #: Where the stream's units lie in the blocks.
    places: np.ndarray
    real: np.ndarray

    def part(self, start: int, end: int) -> tuple[np.ndarray, ...]:
        return tuple(x[start:end] for x in (self.slots, self.classes, self.texts, self.real))


def added_up(rows: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """A table of ``size`` rows that holds the sums of the ``rows`` with the same place."""
    total = np.zeros((size, rows.shape[1]), dtype=np.float32)
    if len(places):
        order = np.argsort(places.astype(np.int16), kind="stable")
        ordered = places[order]
        firsts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        total[ordered[firsts]] = np.add.reduceat(rows[order], firsts, axis=0)
    return total


def most_common(counts: np.ndarray, n: int) -> np.ndarray:
    return np.argsort(-counts, kind="stable")[:n]


def unit_classes(pairs: Pairs, counts: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Class of each unit: k-means over the common units it stands beside, by ``counts`` of all units."""
    size, common = len(counts), most_common(counts, BESIDE)
    column = np.full(size, -1)
    column[common] = np.arange(len(common))
    seen = np.flatnonzero(counts)
    if not len(seen):
        return rng.integers(0, CLASSES, size)
    row = np.zeros(size, dtype=np.int64)
    row[seen] = np.arange(len(seen))
    profile = np.zeros((len(seen), 2 * len(common)), dtype=np.float32)
    first, second, n = pairs
    for one, other, shift in ((first, second, 0), (second, first, len(common))):
        beside = column[other] >= 0
        np.add.at(profile, (row[one[beside]], column[other[beside]] + shift), n[beside].astype(np.float32))
    np.sqrt(profile, out=profile)
    profile /= np.linalg.norm(profile, axis=1, keepdims=True) + 1e-6
    weight = np.sqrt(counts[seen])[:, None]
    centres = profile[np.argsort(-counts[seen], kind="stable")[:CLASSES]]
    for _ in range(12):
        nearest = (profile @ centres.T).argmax(axis=1)
        for k in range(len(centres)):
            if (nearest == k).any():
                centres[k] = (profile[nearest == k] * weight[nearest == k]).sum(axis=0)
                centres[k] /= np.linalg.norm(centres[k]) + 1e-6
    classes = rng.integers(0, CLASSES, size)
    classes[seen] = nearest
    return classes


def followed(pairs: Pairs, slots: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """How often each slot is followed by each class."""
    first, second, n = pairs
    cells = np.bincount(slots[first] * CLASSES + classes[second], n, (OWN + CLASSES) * CLASSES)
    return cells.reshape(-1, CLASSES)


class AttentionModel:
    """``end`` is the unit that closes a text and also stands before its first unit."""

    def __init__(self, size: int, end: int):
        self.size, self.end = size, end

    def fit(
        self,
        units: np.ndarray,
        weights: np.ndarray,
        updates: int = 1200,
        pairs: Pairs | None = None,
        successors: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
    ) -> AttentionModel:
        """Train on a stream of texts that each close with ``end``; ``weights`` are counts of all units.

        Classes come from ``pairs``, of which those with a common unit matter, and the table of successive
        units from ``successors``, which counts them by slot and class. Both default to the stream's own.
        """
        rng = np.random.default_rng(3)
        own = self.before(units), units, np.ones(len(units))
        self.classes = unit_classes(pairs or own, weights, rng)
        counts = weights + 0.1
        self.share = np.log(counts / np.bincount(self.classes, counts, CLASSES)[self.classes]).astype(np.float32)
        self.slots = OWN + self.classes
        common = most_common(weights, OWN)
        self.slots[common] = np.arange(len(common))
        following = successors(self.slots, self.classes) if successors else followed(own, self.slots, self.classes)
        overall = following.sum(axis=0) + 0.5
        following = following + 5 * overall / overall.sum()
        self.tables = {"next": np.log(following / following.sum(axis=1, keepdims=True)), "out": np.zeros((SIZE, CLASSES))}
        self.tables |= {name: rng.normal(0, 0.3, (OWN + CLASSES, SIZE)) for name in ("query", "key", "value")}
        self.tables["place"] = np.zeros((STRIDE, STRIDE + CONTEXT))
        self.tables = {name: table.astype(np.float32) for name, table in self.tables.items()}
        return self.train(units, updates)

    def train(self, units: np.ndarray, updates: int | None = None, rate: float = 0.01) -> AttentionModel:
        """Improve the tables by steps of falling size over a stream, of which each step takes BATCH blocks.

        The steps go through the whole stream in random order: once, or as often as ``updates`` steps do.
        """
        rng = np.random.default_rng(3)
        blocks = self.blocks(units)
        starts = np.arange(0, len(blocks.slots), BATCH * STRIDE)
        updates = len(starts) if updates is None else updates
        first = {name: np.zeros_like(t) for name, t in self.tables.items()}
        second = {name: np.zeros_like(t) for name, t in self.tables.items()}
        for step in range(1, updates + 1 if len(starts) else 1):
            if (step - 1) % len(starts) == 0:
                order = rng.permutation(starts)
            start = order[(step - 1) % len(starts)]
            for name, g in self.gradients(*blocks.part(start, start + BATCH * STRIDE)).items():
                first[name] += 0.1 * (g - first[name])
                second[name] += 0.01 * (g * g - second[name])
                size = rate * (1 - step / (updates + 1)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
                self.tables[name] -= size * first[name] / (np.sqrt(second[name]) + 1e-6)
        return self

    def before(self, units: np.ndarray) -> np.ndarray:
        """The unit before each unit."""
        return np.concatenate([[self.end], units[:-1]]) if len(units) else units

    def blocks(self, units: np.ndarray) -> Blocks:
        inputs = self.before(units)
        starts = np.flatnonzero(inputs == self.end)
        lengths = np.diff(np.append(starts, len(units)))
        room = -(-lengths // STRIDE) * STRIDE
        places = np.arange(len(units)) + np.repeat(np.cumsum(room) - room - starts, lengths)
        slots, classes = np.zeros(room.sum(), dtype=np.int64), np.zeros(room.sum(), dtype=np.int64)
        slots[places], classes[places] = self.slots[inputs], self.classes[units]
        real = np.zeros(len(slots), dtype=bool)
        real[places] = True
        return Blocks(slots, classes, np.repeat(np.arange(len(room), dtype=np.int32), room), places, real)

    def attend(self, slots: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Masked attention of blocks of STRIDE inputs over themselves and the CONTEXT inputs before."""
        n = -(-len(slots) // STRIDE)
        padded = np.zeros(CONTEXT + n * STRIDE, dtype=np.int64)
        padded[CONTEXT : CONTEXT + len(slots)] = slots
        owner = np.full(len(padded), -1, dtype=np.int32)
        owner[CONTEXT : CONTEXT + len(slots)] = texts
        window = np.arange(n)[:, None] * STRIDE + np.arange(STRIDE + CONTEXT)
        seen, mine = padded[window], padded[CONTEXT:].reshape(n, STRIDE)
        query, key, value = self.tables["query"][mine], self.tables["key"][seen], self.tables["value"][seen]
        later = np.arange(STRIDE + CONTEXT)[None, :] > np.arange(STRIDE)[:, None] + CONTEXT
        scores = query @ key.transpose(0, 2, 1)
        scores += np.where(later, np.float32(-1e4), self.tables["place"])
        np.exp(np.minimum(scores, 60, out=scores), out=scores)
        # Only blocks in which a text begins or ends have inputs of other texts to hide.
        several = np.flatnonzero(owner[window[:, 0]] != owner[window[:, -1]])
        owners = owner[window[several]]
        scores[several] *= owners[:, None, :] == owners[:, CONTEXT:, None]
        scores /= scores.sum(axis=2, keepdims=True) + np.float32(1e-20)
        return mine, seen, query, key, value, scores

    def class_logs(self, slots: np.ndarray, attended: np.ndarray) -> np.ndarray:
        """Log probabilities of the next unit's class."""
        logits = self.tables["next"][slots]
        logits += attended @ self.tables["out"]
        logits -= np.log(np.exp(logits).sum(axis=1, keepdims=True))
        return logits

    def gradients(self, slots: np.ndarray, classes: np.ndarray, texts: np.ndarray, real: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss of some blocks."""
        mine, seen, query, key, value, share = self.attend(slots, texts)
        attended = (share @ value).reshape(-1, SIZE)
        error = np.exp(self.class_logs(slots, attended))
        error[np.arange(len(slots)), classes] -= 1
        error *= (real / np.float32(real.sum()))[:, None]
        back = (error @ self.tables["out"].T).reshape(*mine.shape, SIZE)
        to_share = back @ value.transpose(0, 2, 1)
        to_score = share * (to_share - (share * to_share).sum(axis=2, keepdims=True))
        to_seen = np.concatenate([share.transpose(0, 2, 1) @ back, to_score.transpose(0, 2, 1) @ query], axis=2)
        to_seen = added_up(to_seen.reshape(-1, 2 * SIZE), seen.ravel(), OWN + CLASSES)
        to_mine = added_up(np.concatenate([error, (to_score @ key).reshape(-1, SIZE)], axis=1), slots, OWN + CLASSES)
        return {
            "next": to_mine[:, :CLASSES],
            "query": to_mine[:, CLASSES:],
            "value": to_seen[:, :SIZE],
            "key": to_seen[:, SIZE:],
            "out": attended.T @ error,
            "place": to_score.sum(axis=0),
        }

    def log_probabilities(self, units: np.ndarray, step: int = 256 * STRIDE) -> np.ndarray:
        """Natural log of each unit's probability after those before it in its text; each counts once."""
        blocks = self.blocks(units)
        found = np.empty(len(blocks.slots), dtype=np.float32)
        for start in range(0, len(found), step):
            # The block before the first one is scored already and only gives context.
            before = min(start, STRIDE)
            slots, classes, texts, _ = blocks.part(start - before, start + step)
            share, value = self.attend(slots, texts)[:-3:-1]
            attended = (share[before // STRIDE :] @ value[before // STRIDE :]).reshape(-1, SIZE)
            logs = self.class_logs(slots[before:], attended)
            found[start : start + step] = logs[np.arange(len(logs)), classes[before:]]
        return found[blocks.places] + self.share[units]
