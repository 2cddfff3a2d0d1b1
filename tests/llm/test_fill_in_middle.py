"""Fill-in-middle texts against a plain version, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from fizzledger.llm import fill_in_middle as fim
from tests.llm.texts import ODD, SCHEMA, table, words


def plain_version(doc_id, text, seed, percent, suffix_first_percent):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < suffix_first_percent:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


TEXTS = [
    *ODD, "\n", "\n\n\nx", "no end\r\nof line", "ä\nöü\n漢字\n" * 9, "a <M> b\nc\n", "ends in < \n<\nS>\nM>\n", "<P", "a b\n" * 3,
    *["\n".join(words(s, 1 + s)) for s in range(40)],
]


@pytest.mark.parametrize("percent, suffix_first", [(100, 50), (60, 0)])
def test_texts_match_a_plain_version_and_can_be_restored(spark, monkeypatch, percent, suffix_first):
    rows = table(spark, TEXTS).union(table(spark, TEXTS[:3])).union(table(spark, ["no\nid"] * 2).withColumn("doc_id", F.lit(None).cast("long")))
    found = fim.fill_in_middle(rows, 7, percent, suffix_first).withColumn("text", fim.restored(F.col("output"), F.col("form")))
    asked = sorted((r["doc_id"] or 0, r["text"] or "") for r in rows.collect())
    got = sorted(tuple(r) for r in found.na.fill(0, ["doc_id"]).collect())
    assert [(r[0], r[-1]) for r in got] == asked
    for row in got:
        assert row[1:-1] == plain_version(row[0] or None, row[-1], 7, percent, suffix_first)


def test_a_text_longer_than_a_slice(spark):
    text = "\n".join(words(1, 50)) + "\n"
    text *= 3 * fim.SLICE_BYTES // 2 // len(text)
    (row,) = fim.fill_in_middle(table(spark, [text])).collect()
    assert tuple(row)[1:] == plain_version(1, text, 7, 100, 50)


def test_an_empty_table(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], SCHEMA)).isEmpty()
