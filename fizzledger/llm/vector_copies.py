"""Links embeddings of high cosine by means of binary codes.

Vectors are turned by random rotations and reduced to the signs of their
coordinates.  A vector and its signs have a known inner product, stored with the
code; dividing by it makes the product of one vector's signs with another vector
an unbiased estimate of their cosine, with a bound on its error.  Pairs that the
bound cannot rule out are computed in full.

Candidates are vectors that agree in a stretch of their codes.  The stretches are
long enough to keep the groups small at any number of vectors, and there are
enough of them that a pair at the threshold is missed once in a million.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fizzledger.llm.shared import connected_components, materialize, pair_blocks
from fizzledger.llm.vectors import stack, usable_vectors
from fizzledger.llm.words import mix

#: Rows that one key should have, and rows compared at once.
KEY_ROWS, BLOCK_ROWS = 200, 1000
MISSED = 1e-6
#: Width of the confidence bound; beyond it lies one estimate in a million.
DEVIATIONS = 4.9


@lru_cache(maxsize=2)
def rotations(dimensions: int, bits: int) -> np.ndarray:
    """Random rotations side by side, with ``bits`` columns or a few more."""
    random = np.random.default_rng(11)
    return np.hstack([np.linalg.qr(random.standard_normal((dimensions, dimensions)))[0] for _ in range(-(-bits // dimensions))])


def codes(batches: Iterator[pa.RecordBatch], kind: str, bits: int, tables: int) -> Iterator[pa.RecordBatch]:
    """Each vector's keys (one for each stretch of its code) and correction factor, filed under every key."""
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = stack(batch.column("vector").to_pylist(), kind)
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        turned = rows @ rotations(rows.shape[1], bits * tables)
        own = turned[:, :rows.shape[1]]
        factor = np.abs(own).sum(axis=1) / math.sqrt(rows.shape[1])
        signs = (turned[:, :bits * tables] > 0).reshape(len(rows), tables, bits)
        keys = signs @ (1 << np.arange(bits, dtype=np.int64))
        table = np.arange(tables, dtype=np.int64)
        filed = mix((keys + (table << 40)).astype(np.uint64)).view(np.int64)
        again = pa.array(np.repeat(np.arange(len(rows)), tables))
        packed = pa.array([k.tobytes() for k in filed], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c).take(again) for c in ("vec_id", "copies", "vector")), packed.take(again),
             pa.array(np.repeat(factor, tables)), pa.array(filed.reshape(-1))],
            ["vec_id", "copies", "vector", "keys", "factor", "key"],
        )


def link_block(block: pd.DataFrame, kind: str, threshold: float) -> pd.DataFrame:
    """For each row of a key, the vectors linked to it that no earlier key finds, and the smallest id it reaches."""
    block = block.sort_values("key", kind="stable")
    key, ids, copies, share, factor = (block[c].to_numpy() for c in ("key", "vec_id", "copies", "share", "factor"))
    rows = stack(block["vector"], kind)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    keys = np.frombuffer(b"".join(block["keys"]), np.int64).reshape(len(rows), -1)
    turned = rows @ rotations(rows.shape[1], 1)
    signs = np.where(turned > 0, 1.0, -1.0) / math.sqrt(rows.shape[1])
    error = DEVIATIONS * np.sqrt(np.maximum(0, 1 - factor**2)) / factor / math.sqrt(max(1, rows.shape[1] - 1))
    links, least = np.zeros(len(rows), np.int64), ids.copy()
    edges = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
    for first, last in zip(edges, edges[1:]):
        own = slice(first, last)
        maybe = signs[own] @ turned[own].T / factor[own, None] + error[own, None] >= threshold
        np.fill_diagonal(maybe, False)
        if block["between"].iat[first]:
            maybe &= share[own, None] != share[None, own]
        linked = np.zeros_like(maybe)
        pairs = np.argwhere(maybe | maybe.T)
        for part in np.array_split(pairs, len(pairs) // 50_000 + 1):
            a, b = part.T
            exact = np.einsum("ij,ij->i", rows[a + first], rows[b + first])
            a, b = a[exact >= threshold], b[exact >= threshold]
            linked[a, b] = True
            # A pair counts under the first key that both have.
            a, b = a + first, b + first
            counted = keys[a, (keys[a] == keys[b]).argmax(axis=1)] == key[first]
            links += np.bincount(a[counted], copies[b[counted]], len(rows)).astype(np.int64)
        if linked.any():
            np.fill_diagonal(linked, True)
            before, label = None, ids[own]
            while before is None or (label != before).any():
                before, label = label, np.where(linked, label, np.iinfo(np.int64).max).min(axis=1)
            least[own] = label
    return pd.DataFrame({"vec_id": ids, "links": links, "least": least})


def link_vectors(embeddings: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least ``threshold``.

    ``embeddings`` needs ``vec_id`` (long, distinct) and ``embedding`` (an array
    of numbers); other columns are ignored.  Returns per row ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (smallest id
    reachable over links, itself included) and ``kept`` (whether that is its own
    id).  Vectors that are null, zero, of an unusual length or hold null or
    non-finite numbers have no links.  Equal vectors are compared once.  An
    empty table gives an empty result.
    """
    vectors, kind = usable_vectors(embeddings)
    vectors = materialize(vectors)
    classes = materialize(vectors.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")))
    bits = max(4, math.ceil(math.log2(classes.count() / KEY_ROWS + 1)))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    tables = math.ceil(math.log(MISSED) / math.log(1 - agree))
    filed = classes.mapInArrow(
        partial(codes, kind=kind, bits=bits, tables=tables),
        "vec_id long, copies long, vector binary, keys binary, factor double, key long",
    )
    found = materialize(
        pair_blocks(filed, "key", "vec_id", BLOCK_ROWS).groupBy("block")
        .applyInPandas(partial(link_block, kind=kind, threshold=threshold), "vec_id long, links long, least long")
        .groupBy("vec_id").agg(F.sum("links").alias("links"), F.collect_set("least").alias("least"))
    )
    edges = found.select(F.col("vec_id").alias("a"), F.explode("least").alias("b"))
    components = connected_components(edges).withColumnRenamed("node", "vec_id")
    per_class = (
        classes.join(found.drop("least"), "vec_id", "left").join(components, "vec_id", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component"))
    )
    per_vector = vectors.join(per_class, "vector").select("vec_id", "n_links", "component")
    component = F.coalesce("component", "vec_id")
    return embeddings.select("vec_id").join(per_vector, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95."""
    return link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
