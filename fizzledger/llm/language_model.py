"""Scores texts with a bigram model whose counts live in a log-frequency Bloom filter.

A count is stored as a level on a logarithmic scale.  A pair of words of level
``q`` is entered ``q`` times, as ``(pair, 1) .. (pair, q)``; probing ``(pair, 1)``,
``(pair, 2)`` and so on until one is missing gives the level back.  A pair that
was never entered passes the first probe in about one case in 300.

The filter grows with the corpus, so it is cut into segments by the pair's
hash.  Each segment has a bounded size and is sent to the worker that answers
the probes for it, in place of one filter sent to all.  Counts of single words
are exact and lie in the same segments.

The probability of a word is the share of its pair among the pairs of the word
before it, mixed with the word's own add-one probability as Witten and Bell do:
the more different words follow a context, the less weight its pairs get.  A
context seen ``c`` times is taken to have ``c ** growth`` different followers.
``growth`` is the one exponent that gives the number of different pairs in the
whole corpus, so scores don't depend on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fizzledger.llm.shared import materialize
from fizzledger.llm.words import mix, slices, word_hashes

BLOCK_BYTES = 12 << 20
#: Words of training text for each segment of the model.
SEGMENT_TOKENS = 4_000_000
BITS_PER_ENTRY, PROBES = 12, 6
LEVEL_BASE = 1.5
#: Stands for the end of a text.
END = np.uint64(0x5851F42D4C957F2D)
#: Powers of two by which the counts of words are summed up.
SIZE_CLASSES = 48


def pack(values: np.ndarray, ordered: bool = False) -> bytes:
    """Compress numbers, byte by byte of the same weight; ``ordered`` ones as steps from one to the next."""
    if ordered:
        values = np.diff(values, prepend=values.dtype.type(0))
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, kind: type, ordered: bool = False) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.uint8)
    values = np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)
    return np.cumsum(values, dtype=kind) if ordered else values


BLOCK = (
    "block long, doc_ids array<long>, learn array<boolean>, n_tokens array<int>, vocabulary binary, tokens binary, "
    "train_tokens long"
)


def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn runs of texts into blocks: a sorted vocabulary of word hashes, and each word's place in it."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in slices(batch, "text", BLOCK_BYTES):
            words, counts = word_hashes(part.column("text"))
            words = np.insert(words, np.cumsum(counts), END)
            counts = counts + 1
            vocabulary, tokens = np.unique(words, return_inverse=True)
            learn = part.column("learn").to_numpy(zero_copy_only=False).astype(bool)
            taught = np.repeat(learn, counts)
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([number], pa.int64()), "doc_ids": pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "learn": pa.array([learn.tolist()]), "n_tokens": pa.array([counts.tolist()], pa.list_(pa.int32())),
                "vocabulary": pa.array([pack(vocabulary, ordered=True)]), "tokens": pa.array([pack(tokens.astype(np.uint32))]),
                "train_tokens": pa.array([int(taught.sum())], pa.int64()),
            })
            number += 1


def pair_places(tokens: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Each word but the first with the one before it as one number; -1 where a text begins."""
    pairs = tokens[:-1].astype(np.int64) * size + tokens[1:]
    pairs[np.cumsum(counts)[:-1] - 1] = -1
    return pairs


def pair_keys(vocabulary: np.ndarray, pairs: np.ndarray, segments: int) -> np.ndarray:
    """A segment (high half) and a 32-bit name (low half) for pairs of words."""
    first, second = np.divmod(pairs, len(vocabulary))
    mixed = mix(vocabulary[first] * np.uint64(0xD6E8FEB86659FD93) + vocabulary[second])
    return (mixed >> np.uint64(32)) % np.uint64(segments) << np.uint64(32) | mixed & np.uint64(0xFFFFFFFF)


def by_segment(segment_of: np.ndarray, segments: int) -> np.ndarray:
    return np.searchsorted(segment_of, np.arange(segments + 1))


def grams(batches: Iterator[pa.RecordBatch], segments: int, training: bool) -> Iterator[pa.RecordBatch]:
    """The distinct words and pairs of each block, dealt to segments.

    ``training`` takes texts to learn from only, and adds counts.
    """
    for batch in batches:
        for row in batch.to_pylist():
            vocabulary, tokens = unpack(row["vocabulary"], np.uint64, ordered=True), unpack(row["tokens"], np.uint32)
            counts = np.array(row["n_tokens"])
            pairs = pair_places(tokens, counts, len(vocabulary))
            if training:
                taught = np.repeat(np.array(row["learn"], dtype=bool), counts)
                tokens, pairs = tokens[taught], pairs[taught[1:]]
            times = np.bincount(tokens, minlength=len(vocabulary))
            order = np.argsort(vocabulary % np.uint64(segments), kind="stable")
            order = order[times[order] > 0]
            words, times = vocabulary[order], times[order]
            pairs, pair_times = np.unique(pair_keys(vocabulary, pairs[pairs >= 0], segments), return_counts=True)
            word_ends = by_segment(words % np.uint64(segments), segments)
            pair_ends = by_segment(pairs >> np.uint64(32), segments)
            out = {"segment": range(segments), "block": [row["block"]] * segments}
            for name, values, ends in (
                ("words", words, word_ends), ("times", times.astype(np.uint32), word_ends),
                ("pairs", pairs.astype(np.uint32), pair_ends), ("pair_times", pair_times.astype(np.uint32), pair_ends),
            ):
                if training or "times" not in name:
                    out[name] = [pack(values[a:b], ordered="times" not in name) for a, b in zip(ends, ends[1:])]
            found = pa.table(out, schema=pa.schema([("segment", pa.int32()), ("block", pa.int64())] + [(n, pa.binary()) for n in list(out)[2:]]))
            yield from found.filter(pa.array((np.diff(word_ends) + np.diff(pair_ends)) > 0)).to_batches()


def joined(column: pa.ChunkedArray, kind: type, ordered: bool = False) -> np.ndarray:
    return np.concatenate([unpack(part, kind, ordered) for part in column.to_pylist()])


def bit_places(names: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The bits of the filter that stand for each name having ``level``."""
    mixed = mix(names.astype(np.uint64) + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
    step = (mixed >> np.uint64(32)) | np.uint64(1)
    return ((mixed[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)) % np.uint64(bits)).astype(np.int64)


MODEL = (
    "segment int, n_words long, n_pairs long, contexts array<long>, context_tokens array<long>, "
    "words binary, times binary, bits long, filter binary"
)
MODEL_TYPES = pa.schema([
    ("segment", pa.int32()), ("n_words", pa.int64()), ("n_pairs", pa.int64()), ("contexts", pa.list_(pa.int64())),
    ("context_tokens", pa.list_(pa.int64())), ("words", pa.binary()), ("times", pa.binary()), ("bits", pa.int64()),
    ("filter", pa.binary()),
])


def learn_segment(table: pa.Table) -> pa.Table:
    """Add up a segment's counts over all blocks; pairs go into its filter."""
    words, place = np.unique(joined(table["words"], np.uint64, ordered=True), return_inverse=True)
    times = np.bincount(place, weights=joined(table["times"], np.uint32), minlength=len(words)).astype(np.int64)
    pairs, place = np.unique(joined(table["pairs"], np.uint32, ordered=True), return_inverse=True)
    pair_times = np.bincount(place, weights=joined(table["pair_times"], np.uint32), minlength=len(pairs))
    levels = 1 + np.floor(np.log(np.maximum(pair_times, 1)) / np.log(LEVEL_BASE) + 1e-9).astype(int)
    bits = int(levels.sum()) * BITS_PER_ENTRY + 8
    filled = np.zeros(bits, dtype=bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        filled[bit_places(pairs[levels >= level], level, bits)] = True
    followed = times[words != END]
    size_class = np.log2(followed).astype(int)
    return pa.table({
        "segment": table["segment"][:1].cast(pa.int32()), "n_words": [len(words)], "n_pairs": [len(pairs)],
        "contexts": [np.bincount(size_class, minlength=SIZE_CLASSES)],
        "context_tokens": [np.bincount(size_class, weights=followed, minlength=SIZE_CLASSES).astype(np.int64)],
        "words": [pack(words, ordered=True)], "times": [pack(times)],
        "bits": [bits], "filter": [np.packbits(filled).tobytes()],
    }, schema=MODEL_TYPES)


ANSWER = pa.schema([("segment", pa.int32()), ("block", pa.int64()), ("times", pa.binary()), ("levels", pa.binary())])


def answer(asked: pa.Table, model: pa.Table) -> pa.Table:
    """Look up the words and probe the pairs that the blocks ask one segment for."""
    if not asked.num_rows:
        return ANSWER.empty_table()
    words, times, filled = np.zeros(1, np.uint64), np.zeros(1, np.int64), np.zeros(8, bool)
    if model.num_rows:
        row = model.to_pylist()[0]
        if row["n_words"]:
            words, times = unpack(row["words"], np.uint64, ordered=True), unpack(row["times"], np.int64)
        filled = np.unpackbits(np.frombuffer(row["filter"], np.uint8), count=row["bits"]).view(bool)
    out = {"segment": [], "block": [], "times": [], "levels": []}
    for row in asked.to_pylist():
        wanted, names = unpack(row["words"], np.uint64, ordered=True), unpack(row["pairs"], np.uint32, ordered=True)
        place = np.minimum(np.searchsorted(words, wanted), len(words) - 1)
        levels, left, level = np.zeros(len(names), np.uint8), np.arange(len(names)), 1
        while len(left):
            left = left[filled[bit_places(names[left], level, len(filled))].all(axis=1)]
            levels[left] = level
            level += 1
        out["segment"].append(row["segment"])
        out["block"].append(row["block"])
        out["times"].append(pack(np.where(words[place] == wanted, times[place], 0)))
        out["levels"].append(pack(levels))
    return pa.table(out, schema=ANSWER)


SCORES = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                    ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])


def score_block(blocks: pa.Table, answers: pa.Table, segments: int, total: int, distinct: int, growth: float) -> pa.Table:
    """Add up log probabilities over each text of a block."""
    if not blocks.num_rows:
        return SCORES.empty_table()
    row = blocks.to_pylist()[0]
    vocabulary, tokens = unpack(row["vocabulary"], np.uint64, ordered=True), unpack(row["tokens"], np.uint32)
    counts = np.array(row["n_tokens"])
    answers = answers.sort_by("segment").to_pylist()
    times = np.empty(len(vocabulary), np.int64)
    times[np.argsort(vocabulary % np.uint64(segments), kind="stable")] = np.concatenate([unpack(a["times"], np.int64) for a in answers])
    levels = np.concatenate([unpack(a["levels"], np.uint8) for a in answers])

    base = (times + 1.0) / (total + 1.0 + distinct)
    starts = np.cumsum(counts) - counts
    known = np.add.reduceat((times > 0)[tokens].astype(np.int64), starts)
    plain = np.log10(base)[tokens]

    pairs = pair_places(tokens, counts, len(vocabulary))
    inner = np.flatnonzero(pairs >= 0)
    keys = pair_keys(vocabulary, pairs[inner], segments)
    level = levels[np.searchsorted(np.unique(keys), keys)]
    context = times[tokens[inner]]
    # The middle of the counts that a level stands for; one and two are exact.
    low, high = np.ceil(LEVEL_BASE ** (level - 1.0)), np.ceil(LEVEL_BASE ** level.astype(float)) - 1
    estimate = np.where(level > 0, np.minimum((low + np.maximum(low, high)) / 2, context), 0)
    # Of a context never seen, only the single words count.
    followers = np.maximum(context, 1) ** growth
    mixed = plain.copy()
    mixed[inner + 1] = np.log10((estimate + followers * base[tokens[inner + 1]]) / (context + followers))
    return pa.table({
        "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": ~np.array(row["learn"], dtype=bool),
        "n_tokens": counts.astype(np.int64), "n_known": known, "train_tokens": np.full(len(counts), total),
        "base_score": np.add.reduceat(plain, starts), "score": np.add.reduceat(mixed, starts),
    }, schema=SCORES)


def follower_growth(contexts: np.ndarray, tokens: np.ndarray, pairs: int) -> float:
    """The exponent from 0 to 1 by which contexts of these sizes have ``pairs`` different followers in all."""
    sizes = tokens[contexts > 0] / contexts[contexts > 0]
    low, high = 0.0, 1.0
    for _ in range(40):
        middle = (low + high) / 2
        if (contexts[contexts > 0] * sizes**middle).sum() < pairs:
            low = middle
        else:
            high = middle
    return high


def score_texts(documents: DataFrame) -> DataFrame:
    """Learn a bigram model from the rows where ``learn`` is true, and score every row's text with it.

    ``documents`` needs ``doc_id``, ``text`` and ``learn`` (null: false); other
    columns are ignored.  Returns per row ``doc_id``, ``held_out`` (not learnt
    from), ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens`` (all tokens of training), ``base_score`` and
    ``score``: the log10 probability under add-one single words and under the
    model.  A null text counts as empty and has only its end.  With nothing to
    learn from, every token is unknown.  An empty table gives an empty result.
    """
    rows = documents.select("doc_id", "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    blocks = materialize(rows.mapInArrow(encode, BLOCK))
    total = blocks.agg(F.sum("train_tokens")).first()[0] or 0
    segments = total // SEGMENT_TOKENS + 1

    counted = blocks.mapInArrow(
        partial(grams, segments=segments, training=True),
        "segment int, block long, words binary, times binary, pairs binary, pair_times binary",
    )
    model = materialize(counted.groupBy("segment").applyInArrow(learn_segment, MODEL))
    sums = [F.sum(F.col(c)[k]) for c in ("contexts", "context_tokens") for k in range(SIZE_CLASSES)]
    distinct, pairs, *sizes = [int(x or 0) for x in model.agg(F.sum("n_words"), F.sum("n_pairs"), *sums).first()]
    growth = follower_growth(np.array(sizes[:SIZE_CLASSES]), np.array(sizes[SIZE_CLASSES:]), pairs)
    asked = blocks.mapInArrow(
        partial(grams, segments=segments, training=False), "segment int, block long, words binary, pairs binary"
    )
    answers = asked.groupBy("segment").cogroup(model.groupBy("segment")).applyInArrow(
        answer, "segment int, block long, times binary, levels binary"
    )
    scored = partial(score_block, segments=segments, total=total, distinct=distinct, growth=growth)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        scored, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents, learning from six sevenths of them."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_texts(documents.withColumn("learn", F.expr("crc32(cast(doc_id as string)) % 7 <> 2")))
