"""Text quality by a small convolutional network over bytes, trained and run in numpy.

Each filter looks at six successive bytes. The strongest response of every filter in a chunk of 512 bytes,
with a new chunk every 256 bytes up to the end of the text, says what the chunk contains. The largest and
the mean response over all chunks go through one logistic unit, so a long text is judged by all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from stockpulse.llm.corpus import labelled_sample, steps, texts

WIDTH = 6
FILTERS = 24
#: Half a chunk: a chunk is two neighbouring blocks.
BLOCK = 256


class ByteCnn:
    """Filters as one table per offset: a byte's row holds what it adds to each filter."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.weights = {
            "tables": rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
            "out": rng.normal(0, 0.1, 2 * FILTERS).astype(np.float32),
            "bias": np.zeros(1, dtype=np.float32),
        }

    def blocks(self, text: bytes) -> np.ndarray:
        """The text's bytes by block, each with the first bytes of the next; zeros fill the last one."""
        n = max(1, -(-len(text) // BLOCK))
        padded = np.zeros(n * BLOCK + WIDTH, dtype=np.uint8)
        padded[: len(text)] = np.frombuffer(text, dtype=np.uint8)
        return np.lib.stride_tricks.as_strided(padded, (n, BLOCK + WIDTH - 1), (BLOCK, 1))

    def responses(self, blocks: np.ndarray) -> np.ndarray:
        """Response of each filter at each place of each block."""
        total = np.take(self.weights["tables"][0], blocks[:, :BLOCK], axis=0)
        for k in range(1, WIDTH):
            total += np.take(self.weights["tables"][k], blocks[:, k : k + BLOCK], axis=0)
        return total

    def pooled(self, strongest: np.ndarray) -> np.ndarray:
        """Largest and mean response over the overlapping chunks of one text."""
        chunks = np.maximum(strongest[:-1], strongest[1:]) if len(strongest) > 1 else strongest
        chunks = np.tanh(chunks)
        return np.concatenate([chunks.max(axis=0), chunks.mean(axis=0)])

    def probability(self, text: str) -> float:
        blocks = self.blocks(text.encode("utf-8", "surrogatepass"))
        parts = np.array_split(blocks, 1 + len(blocks) // 16)
        strongest = np.concatenate([self.responses(part).max(axis=1) for part in parts])
        score = self.pooled(strongest) @ self.weights["out"] + self.weights["bias"][0]
        return float(1 / (1 + np.exp(-np.clip(score, -30, 30))))

    def gradients(self, data: list[bytes], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss, by hand: each pooled response leads back to one place."""
        blocks = [self.blocks(text) for text in data]
        every = np.concatenate(blocks)
        responses = self.responses(every)
        best = responses.argmax(axis=1)
        strongest = np.take_along_axis(responses, best[:, None], axis=1)[:, 0]
        back, out, bias = np.zeros_like(strongest), np.zeros(2 * FILTERS), 0.0
        columns, start = np.arange(FILTERS), 0
        for own, label in zip(blocks, labels):
            mine = strongest[start : start + len(own)]
            pairs = max(1, len(own) - 1)
            left = np.arange(pairs)
            right = np.minimum(left + 1, len(own) - 1)
            second = mine[right] > mine[left]
            source = np.where(second, right[:, None], left[:, None])
            chunks = np.tanh(mine[source, columns])
            top = chunks.argmax(axis=0)
            features = np.concatenate([chunks.max(axis=0), chunks.mean(axis=0)])
            score = features @ self.weights["out"] + self.weights["bias"][0]
            error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - label
            out += error * features
            bias += error
            to_chunks = np.repeat(error * self.weights["out"][None, FILTERS:] / pairs, pairs, axis=0)
            to_chunks[top, columns] += error * self.weights["out"][:FILTERS]
            np.add.at(back[start : start + len(own)], (source, columns), to_chunks * (1 - chunks**2))
            start += len(own)
        tables = np.zeros_like(self.weights["tables"])
        rows = np.arange(len(every))[:, None]
        for k in range(WIDTH):
            np.add.at(tables[k], (every[rows, best + k], columns), back)
        n = len(data)
        return {"tables": tables / n, "out": out / n, "bias": np.array([bias / n])}

    def fit(self, examples: list[str], labels: np.ndarray, updates: int = 500, batch: int = 32, rate: float = 0.01) -> ByteCnn:
        """Adam over random batches. A long example trains with a random stretch of 64 blocks each time."""
        rng = np.random.default_rng(11)
        data = [text.encode("utf-8", "surrogatepass") for text in examples]
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        span = 64 * BLOCK
        for step in range(1, updates + 1 if data else 1):
            chosen = rng.choice(len(data), min(batch, len(data)), replace=False)
            starts = [int(rng.integers(0, max(1, len(data[k]) - span + 1))) for k in chosen]
            found = self.gradients([data[k][s : s + span] for k, s in zip(chosen, starts)], labels[chosen])
            size = rate * (1 - step / (updates + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for name, g in found.items():
                first[name] += 0.1 * (g - first[name])
                second[name] += 0.01 * (g * g - second[name])
                self.weights[name] -= (size * first[name] / (np.sqrt(second[name]) + 1e-7)).astype(np.float32)
        return self


def score_quality(
    docs: DataFrame, labels: DataFrame, learn: Column, most: int = 3000, judged: DataFrame | None = None
) -> DataFrame:
    """Score every whole text of ``docs``: the probability that its quality label is 1.

    The network is trained on at most ``most`` labelled documents for which ``learn`` holds. Returns doc_id
    and score, one row per row of ``docs``; null and empty texts are scored as a block of zeros. Without
    usable labels all scores are those of the untrained network.
    The rows of ``judged`` are scored if given, those of ``docs`` otherwise.
    """
    model = ByteCnn().fit(*labelled_sample(docs, labels, "quality", learn, most))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            scores = [shared.value.probability(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return texts(docs if judged is None else judged).mapInArrow(judge, "doc_id long, score double")
