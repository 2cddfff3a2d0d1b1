"""Near-copies among texts: b-bit MinHash signatures joined by Hamming distance.

A text's set holds its distinct shingles of five words.  Its signature has 48
elements of 16 bits, each the low bits of one minimum hash over the set, so two
signatures differ in about ``48 * (1 - similarity)`` elements.

The join is a multi-index one.  Signatures are split into 12 chunks of four
elements.  If two differ in at most 23 elements, some chunk differs in at most
one by the pigeonhole principle, so every chunk is filed four times, each time
leaving another element out.  No pair within that distance is missed, and a pair
of similarity 0.75, which differs in 12 elements on average, lies beyond it or
shares no key in fewer than one case in a million.

Every candidate is confirmed on the full sets.  Rows with equal sets are one
class from the start, a key's rows are first tied to one of them only, and then
only rows that are still in different groups are compared, so a group of copies
costs its size rather than its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fizzledger.llm.shared import connected_components, materialize
from fizzledger.llm.words import distinct, mix, slices, word_hashes

SHINGLE_WORDS = 5
CHUNKS, CHUNK_ELEMENTS = 12, 4
ELEMENTS = CHUNKS * CHUNK_ELEMENTS
SLICE_BYTES = 4 << 20
BLOCK_ROWS = 2000
#: Elements of the finer signature of texts that share a key.
FINE_ELEMENTS = 512

_values = np.random.default_rng(5)
PLACE = _values.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FACTOR = _values.integers(1, 2**63, ELEMENTS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
TERM = _values.integers(1, 2**63, ELEMENTS, dtype=np.uint64)
FINE_FACTOR = _values.integers(1, 2**31, FINE_ELEMENTS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
FINE_TERM = _values.integers(1, 2**31, FINE_ELEMENTS, dtype=np.uint32)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text; fewer than five words make one shingle, none make none."""
    words, counts = word_hashes(column)
    width = SHINGLE_WORDS
    rolled = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for k in range(width):
        rolled += words[k:k + len(rolled)] * PLACE[k]
    rolled = mix(rolled)
    first = 0
    for n in counts.tolist():
        if n >= width:
            yield distinct(rolled[first:first + n - width + 1])
        elif n:
            yield mix((words[first:first + n] * PLACE[:n]).sum(keepdims=True) + np.uint64(n))
        else:
            yield rolled[:0]
        first += n


def signature(shingles: np.ndarray) -> bytes:
    """The low 16 bits of the least hash of the set under each of 48 hash functions."""
    least = np.full(ELEMENTS, 2**64 - 1, dtype=np.uint64)
    for first in range(0, len(shingles), 4096):
        part = shingles[first:first + 4096, None] * FACTOR + TERM
        np.minimum(least, part.min(axis=0), out=least)
    return mix(least).astype(np.uint16).tobytes()


def fine_signature(shingles: np.ndarray) -> bytes:
    """One byte of the least hash of the set under each of 512 cheaper hash functions."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(FINE_ELEMENTS, 2**32 - 1, dtype=np.uint32)
    for first in range(0, len(short), 256):
        part = short[first:first + 256, None] * FINE_FACTOR + FINE_TERM
        np.minimum(least, part.min(axis=0), out=least)
    return (least * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8).tobytes()


SETS = "doc_id long, shingles array<long>, fine binary, signature binary"
SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, signature binary"


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, identity (two sums over the set) and signature of each text's shingle set."""
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            sizes, a, b, signatures = [], [], [], []
            for shingles in shingle_sets(part.column("text")):
                sizes.append(len(shingles))
                a.append(shingles.sum())
                b.append(mix(shingles ^ TERM[0]).sum())
                signatures.append(signature(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(np.array(a, np.uint64).view(np.int64)),
                 pa.array(np.array(b, np.uint64).view(np.int64)), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"],
            )


def chunk_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """File each signature under every chunk with one element left out: 48 keys of three elements."""
    for batch in batches:
        if not batch.num_rows:
            continue
        elements = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16)
        elements = elements.reshape(-1, CHUNKS, CHUNK_ELEMENTS).astype(np.int64)
        keys = np.empty(elements.shape, dtype=np.int64)
        for left_out in range(CHUNK_ELEMENTS):
            a, b, c = (elements[:, :, k] for k in range(CHUNK_ELEMENTS) if k != left_out)
            place = np.arange(CHUNKS) * CHUNK_ELEMENTS + left_out
            keys[:, :, left_out] = place << 48 | a << 32 | b << 16 | c
        ids = np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), ELEMENTS)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys.reshape(-1))], ["doc_id", "key"])


def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's whole shingle set and its finer signature, beside the coarse one."""
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            found = list(shingle_sets(part.column("text")))
            fine = pa.array([fine_signature(s) for s in found], pa.binary())
            sets = [s.view(np.int64) for s in found]
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            values = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), values, fine, part.column("signature")], ["doc_id", "shingles", "fine", "signature"]
            )


def first_shared_key(rows: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The place of the first key that each of ``rows`` shares with ``row``, so that a pair is taken up once."""
    same = rows == row
    chunk = (same.sum(axis=2) >= CHUNK_ELEMENTS - 1).argmax(axis=1)
    return chunk * CHUNK_ELEMENTS + same[np.arange(len(rows)), chunk].argmin(axis=1)


def close_pairs(block: pd.DataFrame, similarity: float, trust: bool) -> pd.DataFrame:
    """Pairs that share a key, may be similar enough and still lie in different groups.

    The finer signature rules a pair out if it differs in more elements than a
    pair of the given similarity does but for one case in 200,000.  With ``trust``,
    a pair that differs in fewer elements than any but one in 200,000 joins two
    groups at once, so that their other pairs need no look; it is marked ``sure``,
    since all rests on it.
    """
    usual, spread = FINE_ELEMENTS * (1 - similarity), 4.5 * np.sqrt(FINE_ELEMENTS * similarity * (1 - similarity))
    block = block.sort_values("key", kind="stable")
    coarse = np.frombuffer(b"".join(block["signature"]), np.uint16).reshape(-1, CHUNKS, CHUNK_ELEMENTS)
    elements = np.frombuffer(b"".join(block["fine"]), np.uint8).reshape(-1, FINE_ELEMENTS)
    keys, ids, share, between = (block[c].to_numpy() for c in ("key", "doc_id", "share", "between"))
    group = block["component"].to_numpy(copy=True)
    ends = np.searchsorted(keys, keys, side="right")
    found = [np.zeros((0, 3), dtype=np.int64)]
    for i, end in enumerate(ends):
        later = slice(i + 1, end)
        near = (group[later] != group[i]) & (~between[later] | (share[later] != share[i]))
        at = np.flatnonzero(near) + i + 1
        at = at[first_shared_key(coarse[at], coarse[i]) == keys[i] >> 48]
        distance = (elements[at] != elements[i]).sum(axis=1)
        at, distance = at[distance <= usual + spread], distance[distance <= usual + spread]
        if not len(at):
            continue
        sure = at[distance < usual - spread] if trust else at[:0]
        # One sure pair is enough for each group, which becomes one with row i's.
        joined, one_each = np.unique(group[sure], return_index=True)
        for other in joined:
            group[group == other] = group[i]
        for chosen, certain in ((sure[one_each], 1), (at[group[at] != group[i]], 0)):
            pair = np.maximum(ids[chosen], ids[i]), np.minimum(ids[chosen], ids[i]), np.full(len(chosen), certain)
            found.append(np.stack(pair, axis=1))
    return pd.DataFrame(np.concatenate(found), columns=["a", "b", "sure"]).astype({"sure": bool}).drop_duplicates()


def rows_apart(placed: DataFrame) -> tuple[DataFrame, int]:
    """Rows of the keys whose rows lie in different groups, beside the size of the key's largest group; and their number.

    Keys with two rows are left out: those two have been compared.
    """
    sizes = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("rows"))
    mixed = sizes.groupBy("key").agg(
        F.max_by("component", "rows").alias("largest"), F.max("rows").alias("in_largest"), F.sum("rows").alias("rows")
    ).where("rows > in_largest and rows > 2")
    total = Observation()
    left = materialize(placed.join(mixed, "key").observe(total, F.count(F.lit(1)).alias("rows")))
    return left, total.get["rows"]


def deal_blocks(left: DataFrame, rows: int, most: int) -> DataFrame:
    """Deal rows into blocks so that all rows of a key from different groups can be compared.

    Group the result by ``block``.  A key with more than ``2 * most`` rows is
    split into shares of about ``most``, and every two shares have a block, except
    where both hold only rows of the key's largest group: that group costs its
    size, not its square.  Smaller keys are packed together, about ``2 * most`` rows
    to a block.  Where ``between`` is true, rows are to be compared with those of
    the key's other ``share`` in the block, and otherwise with all of their key.
    """
    split = F.col("rows") > 2 * most
    of_largest = F.when(split, F.ceil(F.col("in_largest") / most)).otherwise(0).cast("int")
    of_others = F.when(split, F.ceil((F.col("rows") - F.col("in_largest")) / most)).otherwise(1).cast("int")
    in_largest = split & (F.col("component") == F.col("largest"))
    draw = F.xxhash64("doc_id")
    share = F.when(in_largest, F.pmod(draw, of_largest)).otherwise(of_largest + F.pmod(draw, of_others)).cast("int")
    others = F.sequence(F.when(in_largest, of_largest).otherwise(0), of_largest + of_others - 1)
    dealt = left.withColumn("share", share).withColumn("other", F.explode(others))
    low, high = F.least("share", "other"), F.greatest("share", "other")
    packed = F.pmod(F.xxhash64("key"), F.lit(rows // (2 * most) + 1)).cast("string")
    block = F.when(split, F.concat_ws("/", F.col("key").cast("string"), low, high)).otherwise(packed)
    return dealt.select("key", "doc_id", "component", "share", block.alias("block"), (low < high).alias("between"))


def near_copy_classes(documents: DataFrame, similarity: float = 0.75) -> DataFrame:
    """Group texts whose shingle sets have at least ``similarity`` (intersection over union).

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are
    ignored.  Returns ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (smallest id reachable over links, itself included) and
    ``kept`` (whether that is the row's own id).  A text that is null or has no
    word has an empty set and no links.  Rows that repeat an id share its links.
    An empty table gives an empty result.
    """
    documents = documents.select("doc_id", "text")
    sketches = materialize(documents.mapInArrow(sketch, SKETCH))
    identity = ["set_a", "set_b", "n_shingles"]
    classes = materialize(
        sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*identity)
        .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"))
    )
    keys = classes.select("doc_id", "signature").mapInArrow(chunk_keys, "doc_id long, key long")
    hubs = keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    filed = materialize(keys.join(hubs.select("key", "hub"), "key"))
    to_hub = filed.where("doc_id <> hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()

    wanted = classes.select("doc_id", "signature").join(filed.select("doc_id"), "doc_id", "left_semi")
    sets = materialize(documents.join(wanted, "doc_id").mapInArrow(full_sets, SETS))

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Pairs with ``linked``, whether their full sets are similar enough."""
        of_a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
        of_b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
        shared = F.size(F.array_intersect("set_a", "set_b"))
        union = F.size("set_a") + F.size("set_b") - shared
        linked = shared >= F.lit(similarity) * union
        return pairs.join(of_a, "a").join(of_b, "b").select(*pairs.columns, linked.alias("linked"))

    links = materialize(confirmed(to_hub).where("linked").select("a", "b"))
    found = connected_components(links)
    # So far rows were only compared with their key's hub.  Compare those that
    # share a key but still no group.  If a pair that was taken as sure is not
    # similar after all, pairs were skipped for nothing, so none is trusted then.
    for trust in (True, False):
        placed = filed.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
            "key", "doc_id", F.coalesce("component", "doc_id").alias("component")
        )
        left, rows = rows_apart(placed)
        if not rows:
            break
        # The signatures, which are far longer than the rest, move once.
        blocks = deal_blocks(left, rows, BLOCK_ROWS).join(sets.select("doc_id", "fine", "signature"), "doc_id").groupBy("block")
        pairs = blocks.applyInPandas(partial(close_pairs, similarity=similarity, trust=trust), "a long, b long, sure boolean")
        outcome = Observation()
        checked = materialize(confirmed(pairs.groupBy("a", "b").agg(F.max("sure").alias("sure"))).observe(
            outcome, F.count_if("linked").alias("new"), F.count_if(F.col("sure") & ~F.col("linked")).alias("wrong")
        ))
        if outcome.get["new"]:
            links = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
            found = connected_components(links.union(checked.where("linked").select("a", "b")))
        if not outcome.get["wrong"]:
            break

    members = classes.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        *identity, F.coalesce("component", "doc_id").alias("component")
    )
    component = F.coalesce("component", "doc_id")
    return sketches.join(members, identity, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-copy class of every document."""
    return near_copy_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
