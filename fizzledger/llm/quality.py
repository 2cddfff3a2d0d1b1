"""Scores text quality with gradient-boosted trees over statistics of the text.

The statistics say how a text is made up (letters, capitals, digits, marks,
line lengths, how often words repeat), not what it says.  The trees are grown on
histograms of at most 64 bins per statistic and then flattened into arrays,
which numpy walks for a whole batch of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fizzledger.llm.shared import materialize
from fizzledger.llm.words import distinct, hash_spans, slices, text_buffer, word_spans

SLICE_BYTES = 4 << 20
BINS, DEPTH, TREES, RATE, LEAST_ROWS, SMOOTHING = 64, 5, 80, 0.15, 10, 2.0
#: Labelled rows that the trees are grown on, at most.
TRAINING_ROWS = 20_000

#: Kinds of bytes, by their ASCII ranges; the rest of ASCII are other marks.
LETTERS, CAPITALS, DIGITS, SPACES, LINE_ENDS, STOPS, MARKS, WIDE = range(8)
KIND = np.full(256, MARKS, dtype=np.int64)
KIND[ord("a"):ord("z") + 1] = LETTERS
KIND[ord("A"):ord("Z") + 1] = CAPITALS
KIND[ord("0"):ord("9") + 1] = DIGITS
KIND[[0x20, 0x09]] = SPACES
KIND[[0x0A, 0x0D]] = LINE_ENDS
KIND[[ord(c) for c in ".,;:?'\"-"]] = STOPS
KIND[0x80:] = WIDE

STATISTICS = 15


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics per text; a null or empty text has zeros."""
    data, offsets = text_buffer(column)
    texts = len(offsets) - 1
    owner = np.repeat(np.arange(texts), np.diff(offsets))
    kinds = np.bincount(owner * 8 + KIND[data], minlength=texts * 8).reshape(texts, 8)
    size = np.diff(offsets)
    starts, ends, words = word_spans(data, offsets)
    hashes, width = hash_spans(data, starts, ends), ends - starts
    different, most, spread = (np.zeros(texts) for _ in range(3))
    first = 0
    for i, n in enumerate(words.tolist()):
        if n:
            own = np.sort(hashes[first:first + n])
            edges = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1], [True]]))
            different[i], most[i] = len(edges) - 1, np.diff(edges).max()
            spread[i] = width[first:first + n].std()
        first += n
    share = kinds / np.maximum(size, 1)[:, None]
    per_word = 1 / np.maximum(words, 1)
    return np.column_stack([
        share, np.log1p(size), np.log1p(words), (size - kinds[:, SPACES] - kinds[:, LINE_ENDS]) * per_word,
        spread, different * per_word, most * per_word, np.log1p(size / (kinds[:, LINE_ENDS] + 1)),
    ]).astype(np.float32)


def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            values = text_statistics(part.column("text"))
            offsets = pa.array(np.arange(len(values) + 1, dtype=np.int32) * STATISTICS)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(values.reshape(-1)))], ["doc_id", "statistics"]
            )


@dataclass
class Trees:
    """All trees end to end.  A leaf has itself as both children."""

    statistic: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    start: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(DEPTH):
                low = rows[every, self.statistic[node]] <= self.threshold[node]
                node = np.where(low, self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def grow_trees(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Fit trees to labels of 0 and 1 by Newton steps on the logistic loss."""
    mean = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    start = float(np.log(mean / (1 - mean)))
    nodes: list[list[float]] = []  # statistic, threshold, left, right, value
    roots: list[int] = []
    if len(labels) and labels.min() < labels.max():
        cuts = [distinct(np.quantile(rows[:, k], np.linspace(0, 1, BINS + 1)[1:-1]).astype(np.float32)) for k in range(rows.shape[1])]
        binned = np.stack([np.searchsorted(c, rows[:, k]) for k, c in enumerate(cuts)])
        total = np.full(len(labels), start)
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-total))
            slope, bend = labels - p, p * (1 - p)
            roots.append(len(nodes))
            nodes.append([0, 0, 0, 0, 0])
            open_nodes = [(roots[-1], np.arange(len(labels)), 0)]
            while open_nodes:
                node, own, depth = open_nodes.pop()
                g, h = slope[own].sum(), bend[own].sum()
                gain, best = 1e-6, None
                for k in range(len(cuts)) if depth < DEPTH else ():
                    bins = binned[k, own]
                    low_g, low_h, low_n = (np.cumsum(np.bincount(bins, w, BINS))[:-1] for w in (slope[own], bend[own], None))
                    gains = low_g**2 / (low_h + SMOOTHING) + (g - low_g)**2 / (h - low_h + SMOOTHING) - g**2 / (h + SMOOTHING)
                    gains[(low_n < LEAST_ROWS) | (len(own) - low_n < LEAST_ROWS)] = 0
                    if gains.max() > gain:
                        gain, best = gains.max(), (k, int(gains.argmax()))
                if best is None:
                    value = RATE * g / (h + SMOOTHING)
                    nodes[node] = [0, 0, node, node, value]
                    total[own] += value
                    continue
                k, cut = best
                nodes[node] = [k, cuts[k][cut], len(nodes), len(nodes) + 1, 0]
                nodes += [[0] * 5, [0] * 5]
                low = binned[k, own] <= cut
                open_nodes += [(len(nodes) - 2, own[low], depth + 1), (len(nodes) - 1, own[~low], depth + 1)]
    flat = np.array(nodes, dtype=np.float64).reshape(-1, 5).T
    return Trees(flat[0].astype(int), flat[1].astype(np.float32), flat[2].astype(int), flat[3].astype(int), flat[4], np.array(roots, int), start)


def apply_trees(batches: Iterator[pa.RecordBatch], trees: Trees) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column("statistics").flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(trees.predict(rows))], ["doc_id", "score"])


def score_quality(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score texts by how likely their label is 1.

    ``documents`` needs ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``label`` (0 or 1; nulls are passed over) for the texts to learn from.  At
    most ``training_rows`` of them, picked by a hash of the id, are brought
    together to grow the trees.  Returns ``doc_id`` and ``score`` (0 to 1), one
    row per input row; null and empty texts are scored by their zeros.  Without
    labels, or with one kind only, every text gets the same score.
    """
    measured = materialize(documents.select("doc_id", "text").mapInArrow(measure, "doc_id long, statistics array<float>"))
    taught = labels.where("doc_id is not null and label is not null").select("doc_id", "label")
    sample = (
        measured.join(taught, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
        .select("statistics", F.col("label").cast("double").alias("label")).toPandas()
    )
    rows = np.array(sample["statistics"].tolist(), dtype=np.float32).reshape(-1, STATISTICS)
    trees = grow_trees(rows, sample["label"].to_numpy(dtype=float))
    return measured.mapInArrow(partial(apply_trees, trees=trees), "doc_id long, score double")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents, learning from two thirds of the labelled ones."""
    held_out = F.expr("crc32(cast(doc_id as string)) % 3 = 1")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
