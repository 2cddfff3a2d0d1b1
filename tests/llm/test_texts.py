"""Text operators against brute-force versions, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fizzledger.llm import repeated_passages
from fizzledger.llm.language_id import identify_languages
from fizzledger.llm.language_model import score_texts
from fizzledger.llm.near_copies import near_copy_classes
from fizzledger.llm.packing import pack_texts, plan_packing
from fizzledger.llm.quality import score_quality
from fizzledger.llm.repeated_passages import remove_repeats, repeated_runs
from fizzledger.llm.source_mixing import mix_sources, uniform
from tests.llm.texts import ODD, SCHEMA, table, words

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def split(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().translate(LOWER))


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.fixture(scope="module")
def texts():
    base = words(1, 300)
    edited = base.copy()
    for k in range(0, 300, 45):
        edited[k] = "changed"
    passage = " ".join(words(2, 60))
    own = [" ".join(words(s, 80)) for s in range(10, 16)]
    return [
        *ODD, " ".join(base), " ".join(base), " ".join(edited), *own,
        own[0] + " " + passage + " x", "y " + passage + own[1], "ab " * 400, " ".join(words(3, 5000)),
    ]


def test_near_copies_match_all_pairs(spark, texts):
    sets = {}
    for i, text in enumerate(texts, 1):
        w = split(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                    component[a] = component[b] = min(component[a], component[b])
    found = by_id(near_copy_classes(table(spark, texts)))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in sets
    }


def check_repeats(spark, texts, partitions):
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[k:k + 200] for b in data for k in range(len(b) - 199))
    found = by_id(remove_repeats(table(spark, texts).repartition(partitions, "doc_id")))
    for i, b in enumerate(data, 1):
        covered = np.zeros(len(b) + 1, dtype=bool)
        for k in range(len(b) - 199):
            if seen[b[k:k + 200]] > 1:
                covered[k:k + 200] = True
        kept = bytes(np.frombuffer(b, np.uint8)[~covered[:-1]])
        spans = int((np.diff(np.concatenate([[False], covered]).astype(int)) == 1).sum())
        row = found[i]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(b), int(covered.sum()), spans)
        assert hashlib.sha256(bytes(row["kept"])).digest() == hashlib.sha256(kept).digest()
        assert row["source"] == "web" and row["row"] == 7


@pytest.mark.parametrize("partitions", [1, 8])
def test_repeated_passages_match_a_scan_of_all_strings(spark, texts, partitions):
    check_repeats(spark, texts, partitions)


@pytest.mark.parametrize("partitions", [1, 8])
def test_texts_that_open_alike_are_not_compared_in_one_group(spark, monkeypatch, partitions):
    def compare(block):
        assert len(block) <= 30
        return repeated_runs(block)

    monkeypatch.setattr(repeated_passages, "BLOCK_ROWS", 5)
    monkeypatch.setattr(repeated_passages, "repeated_runs", compare)
    opening = " ".join(words(20, 60))
    bodies = [" ".join(words(s, 50)) for s in range(200, 280)]
    # Some go on alike for a while.
    bodies[7] = bodies[3][:40] + bodies[7]
    bodies[9] = bodies[3][:90] + bodies[9]
    check_repeats(spark, [opening + " " + body for body in bodies], partitions)


def test_anchors_of_many_texts_are_found_in_little_memory():
    # Random letters, made up for the test.
    letters = np.random.default_rng(5).integers(97, 123, (1000, 4000), dtype=np.uint8)
    batch = pa.RecordBatch.from_pydict({"row": list(range(1000)), "text": [text.tobytes().decode() for text in letters]})
    tracemalloc.start()
    found = pa.Table.from_batches(repeated_passages.find_anchors(iter([batch]))).to_pydict()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(high - low + 1 for low, high in zip(found["low"], found["high"])) == 1000 * 3801
    assert set(found["row"]) == set(range(1000))
    assert peak < 150e6


def test_base_scores_are_exact_and_pairs_help_on_seen_text(spark, texts):
    learn = {i: i % 7 != 2 for i in range(1, len(texts) + 1)}
    tokens = {i: [*split(t), None] for i, t in enumerate(texts, 1)}
    counts = Counter(w for i, t in tokens.items() if learn[i] for w in t)
    total = sum(counts.values())
    found = by_id(score_texts(table(spark, texts).withColumn("learn", F.col("doc_id") % 7 != 2)))
    for i, t in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + 1 + len(counts))) for w in t)
        row = found[i]
        assert row["base_score"] == pytest.approx(base) and row["train_tokens"] == total
        assert (row["held_out"], row["n_tokens"], row["n_known"]) == (not learn[i], len(t), sum(w in counts for w in t))
        assert row["score"] < 0
    assert found[12]["score"] > found[12]["base_score"]


def test_scores_match_a_plain_model_and_do_not_depend_on_partitions(spark):
    made = np.random.default_rng(5)
    texts = [" ".join(f"w{int(w)}" for w in made.zipf(1.5, 60) % 400) for _ in range(120)]
    rows = table(spark, texts).withColumn("learn", F.col("doc_id") % 7 != 2)
    found, parted = by_id(score_texts(rows.coalesce(1))), by_id(score_texts(rows.repartition(32)))
    assert [found[i]["score"] for i in found] == pytest.approx([parted[i]["score"] for i in found], rel=1e-12)

    tokens = {i: [*split(t), None] for i, t in enumerate(texts, 1)}
    taught = [t for i, t in tokens.items() if i % 7 != 2]
    words = Counter(w for t in taught for w in t)
    pairs = Counter(p for t in taught for p in zip(t, t[1:]))
    classes = Counter(int(math.log2(n)) for w, n in words.items() if w is not None)
    sums = Counter()
    for w, n in words.items():
        sums[int(math.log2(n))] += n if w is not None else 0
    # The exponent by which all contexts together have as many followers as there are pairs, by a plain search.
    growth = min(np.linspace(0, 1, 20001), key=lambda g: abs(sum(n * (sums[k] / n) ** g for k, n in classes.items()) - len(pairs)))

    def kept(count):
        """The middle of the counts that share a level on the scale of powers of 1.5."""
        level = math.floor(math.log(count) / math.log(1.5) + 1e-9) if count else None
        low, high = (math.ceil(1.5**level), math.ceil(1.5 ** (level + 1)) - 1) if count else (0, 0)
        return (low + max(low, high)) / 2

    total, same = sum(words.values()), 0
    for i, text in tokens.items():
        base = [(words[w] + 1) / (total + 1 + len(words)) for w in text]
        score = math.log10(base[0])
        for a, b, plain in zip(text, text[1:], base[1:]):
            followers = max(words[a], 1) ** growth
            score += math.log10((min(kept(pairs[a, b]), words[a]) + followers * plain) / (words[a] + followers))
        # A false answer of the filter puts a pair one level too high, in all texts that hold it.
        assert score - 0.01 < found[i]["score"] < score * 0.98
        same += found[i]["score"] == pytest.approx(score, rel=1e-4)
    assert same > len(texts) / 5


def test_packing_round_trip(spark, texts):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    marked = ["end<|endoftext|>start", " <|endoftext|>  x <|endoftext|>", "<|endof", "text|> y", "<|endoftext|<|endoftext|>"]
    texts = [*texts, *marked, "it's x_y\r\n\nA.B'll $$$  c", "we're\t\"so\" é.é 1.5kg, a-b\n\n  c!? end\n"]
    pieces = pack_texts(table(spark, texts), TOKENIZER, end_id=2, size=64).toPandas()
    for i, text in enumerate(texts, 1):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        own = pieces[pieces["doc_id"] == i].sort_values("piece")
        assert own["length"].sum() == len(ids) and (own["length"][1:] == 64).all()
        for start, length, crc in zip(own["start"], own["length"], own["ids_crc32"]):
            assert zlib.crc32(ids[start:start + length].tobytes()) == crc
    placed = pieces.sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id")["length"].cumsum()
    assert (ends - placed["length"] == placed["offset"]).all() and ends.max() <= 64


def test_plan_beats_best_fit_where_it_wastes():
    counts = np.zeros(101, dtype=int)
    counts[[60, 50, 40, 30, 20]] = [10, 10, 10, 10, 10]
    plan = plan_packing(counts, 100)
    used = Counter()
    for times, chosen in plan:
        assert sum(chosen) <= 100
        for length in chosen:
            used[length] += times
    assert used == {60: 10, 50: 10, 40: 10, 30: 10, 20: 10} and sum(t for t, _ in plan) == 20


def test_plan_tries_several_fillings_without_waste():
    counts = np.zeros(31, dtype=int)
    counts[[6, 7, 11, 12]] = [2, 8, 5, 2]
    assert sum(times for times, _ in plan_packing(counts, 30)) == 5


def test_languages_and_quality_of_clear_cases(spark):
    german = ["der schöne garten und die alte mühle " + w for w in words(5, 60)]
    english = ["the old garden and this broken mill " + w for w in words(6, 60)]
    french = ["le vieux jardin et la grande maison " + w for w in words(7, 60)]
    labelled = [(t, lang) for ts, lang in ((german, "de"), (english, "en"), (french, "fr")) for t in ts]
    examples = spark.createDataFrame([*labelled, (None, "de"), ("x", None)], "text string, lang string")
    asked = table(spark, ["die mühle und der garten", "this mill and the garden", "la maison et le jardin", None, "12 !?", ""])
    found = by_id(identify_languages(asked, examples))
    assert [found[i]["lang_pred"] for i in range(1, 7)] == ["de", "en", "fr", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found.values())

    shouted = [" ".join(w.upper() + "!!" for w in words(s, 30)) for s in range(40)]
    calm = [" ".join(words(s, 30)) + "." for s in range(100, 140)]
    documents = table(spark, [*shouted, *calm, *ODD])
    labels = spark.createDataFrame([(i, int(i > 40)) for i in range(1, 81) if i % 4] + [(5, None)], "doc_id long, label int")
    scores = by_id(score_quality(documents, labels))
    assert all((scores[i]["score"] >= 0.5) == (i > 40) for i in range(4, 81, 4)) and len(scores) == 90


def test_languages_are_learnt_from_different_texts(spark):
    german = ["der schöne garten und die alte mühle " + w for w in words(5, 60)]
    english = ["the old garden and this broken mill " + w for w in words(6, 60)]
    notice = "1234 5678 90"
    labelled = [*((t, "de") for t in german), *((t, "en") for t in english), *[(notice, "de")] * 20_000]
    examples = spark.createDataFrame(labelled, "text string, lang string")
    asked = table(spark, ["die mühle und der garten", "this mill and the garden"])
    found = by_id(identify_languages(asked, examples, rows_per_language=40))
    assert [found[i]["lang_pred"] for i in (1, 2)] == ["de", "en"]


def test_mixing_reaches_the_weights_and_draws_alike(spark):
    rows = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"),
        F.when(F.col("id") < 3000, "big").when(F.col("id") < 3900, "small").alias("source"),
    )
    mixed = mix_sources(rows, {"big": 1.0, "small": 2.0, None: 1.0})
    sizes = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert sizes["big"] == pytest.approx(1000, rel=0.15) and sizes["small"] == pytest.approx(2000, rel=0.15)
    assert sizes[None] == pytest.approx(1000, rel=0.2)
    assert mixed.exceptAll(mix_sources(rows, {"big": 1.0, "small": 2.0, None: 1.0})).isEmpty()


def test_columns_may_have_any_name(spark):
    """Names that the operators use themselves, or that their results have."""
    names = ["_row", "_text", "_spans", "row", "spans", "other0", "kept", "_source", "copy", "steps", "draw", "a.b"]
    documents = table(spark, ["one text", None]).select("doc_id", "text", "source", *[F.lit(n).alias(n) for n in names])
    cut = remove_repeats(documents)
    assert cut.columns == ["doc_id", "source", *[n for n in names if n != "kept"], "n_bytes", "n_removed", "n_spans", "kept"]
    assert sorted(bytes(r["kept"]) for r in cut.collect()) == [b"", b"one text"]
    mixed = mix_sources(documents)
    assert mixed.columns == [*[c for c in documents.columns if c != "copy"], "copy"]
    assert all(r["copy"] >= 1 and r["_source"] == "_source" and r["a.b"] == "a.b" for r in mixed.collect())


def test_copies_are_drawn_as_by_a_plain_inverted_distribution(spark):
    """Each document's number of copies, worked out from the same uniform number."""
    rows = spark.range(600).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id")).alias("text"), F.expr("if(id < 500, 'a', 'b')").alias("source")
    )
    size = {s: n for s, n in rows.groupBy("source").agg(F.sum(F.length("text") + 1)).collect()}
    copies = Counter(r["doc_id"] for r in mix_sources(rows, {"a": 1.0, "b": 3.0}).collect())
    for row in rows.withColumn("u", uniform("doc_id", "text", F.lit(17))).collect():
        mean = {"a": 0.25, "b": 0.75}[row["source"]] * sum(size.values()) / size[row["source"]]
        count, total = 0, math.exp(-mean)
        while total <= row["u"]:
            count += 1
            total += math.exp(-mean) * mean**count / math.factorial(count)
        assert copies[row["doc_id"]] == count


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, label int")
    for result in (
        near_copy_classes(empty), remove_repeats(empty), score_texts(empty.withColumn("learn", F.lit(True))),
        pack_texts(empty, TOKENIZER, end_id=2), identify_languages(empty, empty), score_quality(empty, labels), mix_sources(empty),
    ):
        assert result.isEmpty()
