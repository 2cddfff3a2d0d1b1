"""Removes passages that occur more than once, exactly, by sorting suffixes bucket by bucket.

Every string of 200 bytes has an anchor: the place in it whose next 32 bytes
have the least hash.  Equal strings have equal anchors at equal distances, so all
that must be compared meets in the bucket of its anchor's bytes, and buckets can
be sorted one at a time by different workers.  An anchor serves a run of
neighbouring strings; the text they span is its context.  Contexts that occur
twice in full are repeated as they stand, which settles most of the text and all
large groups of copies without a comparison.  Those that meet in one batch of
texts are settled there, and the batch passes on one of them with their number,
so that a passage found everywhere moves once per batch.  What is left are the
ends of repeated passages.

Thousands of texts that open alike and then differ have as many different contexts
at the last anchor they share.  The strings of such a crowded anchor are grouped by
hash, each on its own, so that the work grows with their number and no worker gets
them all.

In a bucket, suffixes are sorted by their first eight bytes.  Ties that go on for
200 bytes are resolved by ranks computed beforehand for a difference cover, the
places whose number modulo 7 is 1, 2 or 4: for any two suffixes there is a step of
at most six bytes that takes both to such places, where one comparison of ranks
stands for 189 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fizzledger.llm.shared import materialize, pair_blocks
from fizzledger.llm.words import BYTE_VALUES, hash_spans, mix, slices, text_buffer

WIDTH = 200
#: A power of two.
ANCHOR_BYTES = 32
SLICE_BYTES = 4 << 20
#: Hashed at once.
PIECE_BYTES = 1 << 19
BLOCK_ROWS = 4000
#: Crowded anchors go to every task if they are no more than this (8 bytes each).
BROADCAST_ROWS = 1_000_000
PERIOD, COVER = 7, (1, 2, 4)
RANKED_BYTES = 27 * PERIOD


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).reshape(-1)
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


ANCHORS = "row long, low int, high int, anchor long, context long, times int"


def settle(owner: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Combine equal contexts: the first of each, their numbers, and first and last of each run of repeated ones in a text."""
    _, one, which, times = np.unique(context, return_index=True, return_inverse=True, return_counts=True)
    repeated = times[which] > 1
    joined = repeated[1:] & repeated[:-1] & (owner[1:] == owner[:-1])
    begin = np.flatnonzero(repeated & ~np.concatenate([[False], joined]))
    end = np.flatnonzero(repeated & ~np.concatenate([joined, [False]]))
    return one, times, begin, end


def settled(owner: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray, anchor: np.ndarray, context: np.ndarray) -> pa.RecordBatch:
    """One of each context with its number in the batch, and with 0 the runs of starts whose strings the batch repeats."""
    one, times, begin, end = settle(owner, context)
    first, last = np.concatenate([one, begin]), np.concatenate([one, end])
    return pa.RecordBatch.from_arrays(
        [pa.array(rows[first]), pa.array(low[first].astype(np.int32)), pa.array(high[last].astype(np.int32)),
         pa.array(anchor[first]), pa.array(context[first].view(np.int64)),
         pa.array(np.concatenate([times, np.zeros_like(begin)]).astype(np.int32))],
        ["row", "low", "high", "anchor", "context", "times"],
    )


def text_anchors(texts: pa.RecordBatch) -> tuple[np.ndarray, ...] | None:
    """For each anchor of some texts: number of the text, ``row``, first and last start, hashes of its bytes and context."""
    data, offsets = text_buffer(texts.column("text"))
    if len(data) < WIDTH:
        return None
    rolled, size, factor = BYTE_VALUES[data], 1, 0xA0761D6478BD642F
    while size < ANCHOR_BYTES:
        rolled = rolled[:-size] * np.uint64(factor) + rolled[size:]
        size, factor = 2 * size, factor * factor % 2**64
    rolled = mix(rolled)
    bits = np.uint64(len(data).bit_length())
    # The place in the low bits makes the first of equal hashes win.
    ordered = (rolled >> bits << bits) | np.arange(len(rolled), dtype=np.uint64)
    place = (sliding_minimum(ordered, WIDTH - ANCHOR_BYTES + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    size = np.diff(offsets)
    last = offsets[1:] - WIDTH  # the last start in each text
    starts = np.arange(len(place))
    owner = np.repeat(np.arange(len(size)), size)[:len(place)]
    starts = starts[starts <= last[owner]]
    if not len(starts):
        return None
    change = np.flatnonzero((np.diff(place[starts]) != 0) | (np.diff(owner[starts]) != 0)) + 1
    low, high = starts[np.concatenate([[0], change])], starts[np.concatenate([change, [len(starts)]]) - 1]
    base = offsets[owner[low]]
    rows = texts.column("row").to_numpy(zero_copy_only=False)[owner[low]]
    context = hash_spans(data, low, high + WIDTH, BYTE_VALUES)
    return owner[low], rows, low - base, high - base, rolled[place[low]].view(np.int64), context


def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of texts: first and last start of the strings they serve, and hashes of their bytes and context.

    ``times`` is how often the slice of the batch has the context.  Rows with 0 are
    runs of starts whose strings the slice is known to repeat.  A slice is hashed
    piece by piece, as that takes over a hundred times a piece's size in memory.
    """
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            found, before = [], 0
            for piece in slices(part, "text", PIECE_BYTES):
                anchors = text_anchors(piece)
                if anchors:
                    found.append((anchors[0] + before, *anchors[1:]))
                before += piece.num_rows
            if found:
                yield settled(*(np.concatenate(column) for column in zip(*found)))


def hash_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each 200-byte string of contexts as a context of its own, in the form of ``find_anchors``."""
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            data, offsets = text_buffer(part.column("text"))
            counts = np.diff(offsets) - WIDTH + 1
            owner = np.repeat(np.arange(len(counts)), counts)
            within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            starts = offsets[owner] + within
            rows, low, anchor = (part.column(c).to_numpy(zero_copy_only=False)[owner] for c in ("row", "low", "anchor"))
            yield settled(owner, rows, low + within, low + within, anchor, hash_spans(data, starts, starts + WIDTH, BYTE_VALUES))


def rank(*keys: np.ndarray) -> np.ndarray:
    """Dense ranks of tuples."""
    found = np.unique(keys[0], return_inverse=True)[1]
    for key in keys[1:]:
        key = np.unique(key, return_inverse=True)[1]
        found = np.unique(found * (key.max(initial=0) + 1) + key, return_inverse=True)[1]
    return found


def cover_ranks(head: np.ndarray) -> np.ndarray:
    """Ranks of the 189-byte strings at the places of the difference cover, in order.

    ``head`` has the next eight bytes of every place as a number.  Ranks of
    strings of twice the length come from pairs of ranks, seven bytes apart or a
    multiple of it, which stay within the cover.
    """
    places = (np.arange(0, len(head) - PERIOD + 1, PERIOD)[:, None] + np.array(COVER)).reshape(-1)
    ranks, size = rank(head[places] >> np.uint64(8)), PERIOD
    while size < RANKED_BYTES:
        step = min(size, RANKED_BYTES - size)
        later = np.zeros_like(ranks)
        ahead = step // PERIOD * len(COVER)
        later[:len(ranks) - ahead] = ranks[ahead:]
        ranks = np.unique(ranks * (ranks.max(initial=0) + 1) + later, return_inverse=True)[1]
        size += step
    return ranks


def repeated_starts(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of the 200-byte strings at ``starts`` equal one at another of them."""
    text = np.concatenate([text, np.zeros(2 * PERIOD + 8, np.uint8)])
    head = np.zeros(len(text) - 7, dtype=np.uint64)
    for k in range(8):
        head = head << np.uint64(8) | text[k:k + len(head)]
    repeated = np.zeros(len(starts), dtype=bool)
    order = np.argsort(head[starts], kind="stable")
    first = head[starts[order]]
    tied = np.zeros(len(starts), dtype=bool)
    tied[1:] |= first[1:] == first[:-1]
    tied[:-1] |= first[1:] == first[:-1]
    order = np.sort(order[tied])
    if not len(order):
        return repeated
    ranks = cover_ranks(head)
    at = starts[order]
    ends = rank(head[at], head[at + WIDTH - 16], head[at + WIDTH - 8])
    place_in_cover = np.full(PERIOD, -1)
    place_in_cover[list(COVER)] = range(len(COVER))
    for step in range(PERIOD):
        slot = place_in_cover[(at + step) % PERIOD]
        own = np.flatnonzero(slot >= 0)
        there = ranks[(at[own] + step) // PERIOD * len(COVER) + slot[own]]
        key = ends[own] * (ranks.max() + 1) + there
        by_key = np.argsort(key, kind="stable")
        same = key[by_key[1:]] == key[by_key[:-1]]
        repeated[order[own[by_key[1:][same]]]] = True
        repeated[order[own[by_key[:-1][same]]]] = True
    return repeated


def repeated_runs(block: pd.DataFrame) -> pd.DataFrame:
    """The parts of a block's contexts that are covered by repeated strings."""
    sizes = block["text"].str.len().to_numpy()
    offsets = np.cumsum(sizes) - sizes
    counts = sizes - WIDTH + 1
    owner = np.repeat(np.arange(len(block)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    found = repeated_starts(np.frombuffer(b"".join(block["text"]), np.uint8), offsets[owner] + within)
    owner, start = owner[found], within[found]
    first = np.ones(len(owner), dtype=bool)
    first[1:] = (np.diff(owner) != 0) | (np.diff(start) != 1)
    begin = np.flatnonzero(first)
    end = np.append(begin[1:], len(owner))[:len(begin)] - 1
    low = block["low"].to_numpy()[owner[begin]]
    return pd.DataFrame({"row": block["row"].to_numpy()[owner[begin]], "low": low + start[begin], "end": low + start[end] + WIDTH})


NEW_COLUMNS = T.StructType().add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")


def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the spans in the last column out of the texts in the one before it."""
    for batch in batches:
        out = []
        for text, spans in zip(batch.column(-2).to_pylist(), batch.column(-1).to_pylist()):
            text, kept, end, removed, runs = (text or "").encode(), [], 0, 0, 0
            for span in sorted(spans or (), key=lambda s: s["low"]):
                if span["low"] > end or not runs:
                    runs += 1
                    kept.append(text[end:span["low"]])
                    end = span["low"]
                removed += max(0, span["end"] - end)
                end = max(end, span["end"])
            out.append((len(text), removed, runs, b"".join([*kept, text[end:]])))
        columns = [pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * 4, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *columns], [*batch.schema.names[:-2], *NEW_COLUMNS.names])


def context_texts(texts: DataFrame, places: DataFrame, key: str) -> DataFrame:
    """The bytes of the contexts at ``places`` (``row``, ``low``, ``high``), with their ``key``."""
    wanted = places.groupBy("row").agg(F.collect_list(F.struct("low", "high", key)).alias("parts"))
    return (
        texts.join(wanted, "row").dropDuplicates(["row"]).select("row", F.col("text").cast("binary").alias("bytes"), F.explode("parts").alias("part"))
        .select("row", "part.low", f"part.{key}", F.expr(f"substring(bytes, part.low + 1, part.high - part.low + {WIDTH})").alias("text"))
    )


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Spans (``row``, ``low``, ``end``; they may overlap) that cover all repeated strings of ``texts`` (``row``, ``text``)."""
    anchors = texts.mapInArrow(find_anchors, ANCHORS)
    again = anchors.groupBy("anchor").agg(F.sum("times").alias("rows")).where("rows > 1").select("anchor")
    shared = materialize(anchors.join(again, "anchor", "left_semi"))
    contexts = shared.where("times > 0").groupBy("anchor", "context").agg(
        F.sum("times").alias("times"), F.min(F.struct("row", "low", "high")).alias("one")
    )
    alone = shared.where("times = 1").drop("times").join(contexts.where("times > 1").select("anchor", "context"), ["anchor", "context"])
    whole = shared.where("times = 0").select("row", "low", "high").union(alone.select("row", "low", "high")).select(
        "row", "low", (F.col("high") + WIDTH).alias("end")
    )
    # One of each context goes to its anchor's bucket, if that has others.
    ones = contexts.select("anchor", "one.*")
    number = Observation()
    crowded = materialize(
        ones.groupBy("anchor").count().where(F.col("count") > 2 * BLOCK_ROWS).select("anchor").observe(number, F.count("anchor").alias("rows"))
    )
    if number.get["rows"] <= BROADCAST_ROWS:
        crowded = F.broadcast(crowded)
    dealt = pair_blocks(ones.join(crowded, "anchor", "left_anti"), "anchor", "row", BLOCK_ROWS)
    spans = whole.union(context_texts(texts, dealt, "block").groupBy("block").applyInPandas(repeated_runs, "row long, low int, end int"))
    if not number.get["rows"]:
        return spans
    strings = context_texts(texts, ones.join(crowded, "anchor", "left_semi"), "anchor").mapInArrow(hash_strings, ANCHORS)
    found = strings.withColumn("total", F.sum("times").over(Window.partitionBy("anchor", "context")))
    return spans.union(
        found.where("times = 0 or times = 1 and total > 1").select("row", "low", (F.col("high") + WIDTH).alias("end"))
    )


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Take every byte out of ``text`` that a 200-byte string covers which also starts elsewhere.

    Texts are UTF-8 bytes.  Strings do not cross rows, may overlap, and are
    judged on the input: all occurrences go, the first one too.  Returns the
    columns of ``documents`` but for ``text``, then ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept`` (the bytes left, binary, as a
    cut may split a letter); input columns of these four names are replaced.  Null and empty texts have zeros and keep nothing.
    Rows that are equal in ``doc_id`` and ``text`` count as two occurrences.
    """
    row = F.xxhash64("doc_id", "text")
    spans = repeated_spans(documents.select(row.alias("row"), "text")).groupBy("row").agg(
        F.collect_set(F.struct("low", "end")).alias("spans")
    )
    others = [c for c in documents.columns if c not in ("text", *NEW_COLUMNS.names)]
    # The other columns are numbered on the way, so that their names cannot clash.
    numbered = [F.col(f"`{c}`").alias(f"other{k}") for k, c in enumerate(others)]
    found = documents.select(*numbered, "text", row.alias("row")).join(spans, "row", "left").drop("row")
    schema = T.StructType([T.StructField(f"other{k}", documents.schema[c].dataType) for k, c in enumerate(others)] + NEW_COLUMNS.fields)
    return found.mapInArrow(cut_out, schema).toDF(*others, *NEW_COLUMNS.names)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without repeated passages, as sizes and a digest."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
