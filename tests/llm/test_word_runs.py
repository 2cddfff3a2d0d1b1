"""Runs of repeated words against a search over all periods, on small made-up texts with odd rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from fizzledger.llm import word_runs as wr
from tests.llm.texts import ODD, SCHEMA, table, words


def all_runs(w):
    """Every period of every stretch, shortest period first, so that a longer one of the same stretch is no new run."""
    found = {}
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i) + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def collapse(w, runs):
    dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
    return " ".join(x for k, x in enumerate(w) if k not in dropped)


def random_texts():
    pick = random.Random(3)
    for letters in (1, 2, 2, 2, 3, 4):
        for _ in range(60):
            yield " ".join(pick.choice("abcd"[:letters]) for _ in range(pick.randint(1, 60)))
    for _ in range(120):
        seeds = [pick.choice("abc") for _ in range(pick.randint(1, 24))]
        body = (seeds * 9)[:pick.randint(1, 9 * len(seeds))]
        if pick.random() < 0.3:
            body[pick.randrange(len(body))] = "z"
        yield "x " * pick.randint(0, 5) + "\t".join(body) + " y" * pick.randint(0, 9)


def test_random_texts_match_a_search_over_all_periods():
    """Texts of few different words, many at once, so that runs overlap and touch other texts' runs."""
    texts = [*ODD, *random_texts()]
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": pa.array(texts, pa.string())})
    (found,) = wr.runs_and_rest([batch])
    for row, text in zip(found.to_pylist(), texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(w)
        assert [tuple(r.values()) for r in row["runs"]] == runs, text
        assert row["n_words"] == len(w) and row["collapsed"] == collapse(w, runs)


def test_wavelet_tree_answers_range_queries():
    values = np.random.default_rng(1).permutation(200)
    tree = wr.WaveletTree(values, 8)
    low, high = np.triu_indices(201, 1)
    rank = (high - low) // 2
    smallest = [np.sort(values[a:b])[r] for a, b, r in zip(low, high, rank)]
    assert (tree.smallest(low, high, rank) == smallest).all()
    assert (tree.count_below(low, high, np.array(smallest)) == rank).all()


def test_rows_of_a_table(spark):
    """The last text is longer than a slice: 6000 words over and over, which are 700 words over and over."""
    part = (words(1, 700) * 9)[:6000]
    copies = wr.SLICE_BYTES // len(" ".join(part)) + 2
    rows = table(spark, [None, "a b a b a b a b a c", "x " * 6, " ".join(part * copies)]).union(table(spark, ["q"]))
    found = sorted(tuple(r)[:6] for r in wr.run_digests(rows).na.fill(-1).collect())
    assert found == [
        (1, 0, -1, -1, -1, -1), (1, 0, -1, -1, -1, -1), (2, 1, 0, 9, 2, 4500), (3, 1, 0, 6, 1, 6000),
        (4, copies + 1, 0, 6000 * copies, 6000, 1000 * copies),
    ]


def test_an_empty_table(spark):
    assert wr.word_runs(spark.createDataFrame([], SCHEMA)).isEmpty()
