"""Documents dealt over shards by their subject, so that related documents meet in one shard.

A document's place is a random projection of its terms, weighted by how rare they are in the corpus. A tree
of two-means splits is grown over a sample that grows with the number of shards, until a leaf holds no more
than a shard. Small leaves share a shard with the leaves beside them; a leaf that can't be split, such as
one of equal copies, is dealt over several shards.
"""

from __future__ import annotations

import numpy as np

#: Numbers that place a document.
SIZE = 64
#: Documents sampled for each shard.
SAMPLED = 64
#: The smaller side of a split has at least this share of the sample, so that the tree stays shallow.
LEAST = 0.05


def projection(idf: np.ndarray) -> np.ndarray:
    """One row per term; the same in all processes."""
    return np.random.default_rng(5).standard_normal((len(idf), SIZE), dtype=np.float32) * idf[:, None]


def placed(terms: list[np.ndarray], table: np.ndarray) -> np.ndarray:
    """The places, of length 1, of documents with these distinct terms."""
    places = np.zeros((len(terms), SIZE), dtype=np.float32)
    for k, own in enumerate(terms):
        places[k] = table.take(own, axis=0).sum(axis=0)
    return places / (np.linalg.norm(places, axis=1, keepdims=True) + np.float32(1e-9))


def split(places: np.ndarray) -> tuple[np.ndarray, float] | None:
    """Direction and cut between two groups of ``places``, or None if all are equal."""
    centred = places - places.mean(axis=0)
    spread = centred.T @ centred
    if np.trace(spread) < 1e-6 * len(places):
        return None
    direction = np.linalg.eigh(spread)[1][:, -1]
    cut = float(places.mean(axis=0) @ direction)
    for _ in range(10):
        upper = places @ direction > cut
        if not LEAST <= upper.mean() <= 1 - LEAST:
            break
        low, high = places[~upper].mean(axis=0), places[upper].mean(axis=0)
        direction, cut = high - low, float(high @ high - low @ low) / 2
    along = places @ direction
    if not LEAST <= (along > cut).mean() <= 1 - LEAST:
        # Halfway between two neighbouring values, so that equal places stay together.
        values = np.unique(along)
        k = min(max(int(np.searchsorted(values, np.median(along))), 1), len(values) - 1)
        cut = float(values[k - 1] + values[k]) / 2
    return (direction, cut) if 0 < (along > cut).sum() < len(along) else None


class SubjectShards:
    """Shards of about ``share`` of the ``weights`` of the sampled ``places`` each."""

    def __init__(self, places: np.ndarray, weights: np.ndarray, share: float):
        directions, cuts, below = [], [], []
        self.first, self.parts = [], []
        shard, load = 0, 0.0
        waiting = [(np.arange(len(places)), None)]
        while waiting:
            rows, origin = waiting.pop()
            weight = weights[rows].sum() / share
            found = split(places[rows]) if weight > 1 and len(rows) > 1 else None
            if found:
                node = len(directions)
                directions.append(found[0])
                cuts.append(found[1])
                below.append([0, 0])
                upper = places[rows] @ found[0] > found[1]
                waiting += [(rows[upper], (node, 1)), (rows[~upper], (node, 0))]
            else:
                # Leaves come in order, each beside its nearest relatives.
                node = ~len(self.first)
                if load and load + weight > 1.25:
                    shard, load = shard + 1, 0.0
                parts = max(1, round(weight))
                self.first.append(shard)
                self.parts.append(parts)
                shard, load = (shard + parts, 0.0) if parts > 1 else (shard, load + weight)
            if origin:
                below[origin[0]][origin[1]] = node
        self.directions = np.array(directions, dtype=np.float32).reshape(-1, SIZE)
        self.cuts, self.below = np.array(cuts, dtype=np.float32), np.array(below, dtype=np.int64).reshape(-1, 2)
        self.first, self.parts = np.array(self.first), np.array(self.parts)

    def of(self, places: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The shard of each document; ``hashes`` deal those of an unsplit leaf."""
        node = np.full(len(places), 0 if len(self.cuts) else -1)
        while len(going := np.flatnonzero(node >= 0)):
            at = node[going]
            upper = np.einsum("ij,ij->i", places[going], self.directions[at]) > self.cuts[at]
            node[going] = self.below[at, upper.astype(np.int64)]
        return self.first[~node] + hashes % self.parts[~node]
