"""Finds nearest neighbours with a tree of k-means clusters.

The tree is grown on a bounded sample and files every vector in a leaf.  A query
walks it best bin first: a priority queue always opens the nearest cluster seen so
far.  How many leaves to visit is calibrated: some queries are answered exactly,
and visits are widened until they would have found the wanted share of those
neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fizzledger.llm.shared import materialize
from fizzledger.llm.vectors import stack, usable_vectors

BRANCHES = 12
#: Vectors that the tree is grown on, and queries that visits are calibrated on, at most.
SAMPLE_ROWS, CALIBRATION_QUERIES = 20_000, 100
#: Sampled vectors that a leaf keeps, and the share of neighbours to find.
LEAF_SAMPLE, RECALL = 60, 0.97
#: Rows of a leaf that are searched at once, and queries that search them; leaves with more of either are split.
LEAF_ROWS, LEAF_QUERIES = 20_000, 2000


def distances(row: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact Euclidean distances of ``rows`` from one row."""
    difference = rows - row
    return np.sqrt(np.einsum("ij,ij->i", difference, difference))


@dataclass
class Tree:
    """Clusters by number; a cluster without children is a leaf."""

    centres: np.ndarray
    children: list[list[int]] = field(default_factory=list)

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """Walk each row down to the nearest child at every level."""
        at = np.zeros(len(rows), dtype=np.int32)
        open_nodes = [0]
        while open_nodes:
            node = open_nodes.pop()
            if self.children[node]:
                own = np.flatnonzero(at == node)
                if len(own):
                    at[own] = np.array(self.children[node])[squared(rows[own], self.centres[self.children[node]]).argmin(axis=1)]
                open_nodes += self.children[node]
        return at

    def visits(self, row: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which a query opens them."""
        far = ((self.centres - row) ** 2).sum(axis=1)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield node
            for child in self.children[node]:
                heapq.heappush(queue, (far[child], child))


def squared(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances less the rows' own squares, enough to compare centres."""
    return (centres**2).sum(axis=1) - 2 * rows @ centres.T


def grow_tree(rows: np.ndarray) -> Tree:
    random = np.random.default_rng(3)
    centres, children = [rows.mean(axis=0) if len(rows) else np.zeros(rows.shape[1])], [[]]
    open_nodes = [(0, np.arange(len(rows)))]
    while open_nodes:
        node, own = open_nodes.pop()
        if len(own) <= LEAF_SAMPLE:
            continue
        middle = rows[random.choice(own, BRANCHES, replace=False)]
        for _ in range(10):
            nearest = squared(rows[own], middle).argmin(axis=1)
            middle = np.array([rows[own[nearest == k]].mean(axis=0) if (nearest == k).any() else middle[k] for k in range(BRANCHES)])
        nearest = squared(rows[own], middle).argmin(axis=1)
        parts = [own[nearest == k] for k in range(BRANCHES)]
        if max(map(len, parts)) == len(own):
            continue  # all alike
        for k, part in enumerate(parts):
            if len(part):
                children[node].append(len(centres))
                open_nodes.append((len(centres), part))
                centres.append(middle[k])
                children.append([])
    return Tree(np.array(centres), children)


def file_rows(batches: Iterator[pa.RecordBatch], tree: Tree, kind: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            leaf = tree.leaf_of(stack(batch.column("vector").to_pylist(), kind))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], [*batch.schema.names, "leaf"])


def nearest_rows(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of each query but itself, ties to the smaller id, with their place in ``rows``."""
    found = []
    for query_id, query in zip(query_ids, queries):
        far = distances(query, rows)
        far[ids == query_id] = np.inf
        close = np.flatnonzero(far <= np.partition(far, min(k, len(far)) - 1)[min(k, len(far)) - 1])
        close = close[np.lexsort((ids[close], far[close]))][:k]
        close = close[np.isfinite(far[close])]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[close], "score": far[close], "place": close}))
    return pd.concat(found)


def scan(batches: Iterator[pd.DataFrame], queries: np.ndarray, query_ids: np.ndarray, kind: str, k: int) -> Iterator[pd.DataFrame]:
    """Exact neighbours of a few queries within each batch, with the leaf that holds them."""
    for batch in batches:
        if len(batch):
            found = nearest_rows(queries, query_ids, stack(batch["vector"], kind), batch["vec_id"].to_numpy(), k)
            yield found.assign(leaf=batch["leaf"].to_numpy()[found["place"]]).drop(columns="place")


def open_leaves(batches: Iterator[pd.DataFrame], tree: Tree, kind: str, visits: int) -> Iterator[pd.DataFrame]:
    """The leaves that each query visits."""
    for batch in batches:
        if len(batch):
            leaves = [[leaf for _, leaf in zip(range(visits), tree.visits(row))] for row in stack(batch["vector"], kind)]
            yield pd.DataFrame({"query_id": batch["vec_id"], "query": batch["vector"], "leaves": leaves})


def leaf_shares(df: DataFrame, most: int) -> Column:
    """How many shares of about ``most`` rows each ``leaf`` of ``df`` needs."""
    sizes = df.groupBy("leaf").count().collect()  # one row per leaf of the tree
    split = {row["leaf"]: row["count"] // most + 1 for row in sizes if row["count"] >= most}
    if not split:
        return F.lit(1)
    return F.coalesce(F.create_map(*[F.lit(x) for pair in split.items() for x in pair])[F.col("leaf")], F.lit(1))


def deal_leaves(asked: DataFrame, filed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deal queries and rows of each leaf so that every two meet in one group of ``leaf``, ``turn`` and ``share``.

    Groups have about ``LEAF_QUERIES`` queries and ``LEAF_ROWS`` rows at most.
    """
    turns, shares = leaf_shares(asked, LEAF_QUERIES), leaf_shares(filed, LEAF_ROWS)
    return (
        asked.withColumn("turn", F.pmod(F.xxhash64("query_id"), turns).cast("int"))
        .withColumn("share", F.explode(F.sequence(F.lit(0), shares - 1))),
        filed.withColumn("share", F.pmod(F.xxhash64("vec_id"), shares).cast("int"))
        .withColumn("turn", F.explode(F.sequence(F.lit(0), turns - 1))),
    )


def search_leaf(asked: pd.DataFrame, filed: pd.DataFrame, kind: str, k: int) -> pd.DataFrame:
    if not len(asked) or not len(filed):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    rows, ids = stack(filed["vector"], kind), filed["vec_id"].to_numpy()
    return nearest_rows(stack(asked["query"], kind), asked["query_id"].to_numpy(), rows, ids, k).drop(columns="place")


def best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(embeddings: DataFrame, is_query: str, k: int = 10, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest vectors by Euclidean distance for each row where ``is_query`` holds.

    ``embeddings`` needs ``vec_id`` (long, distinct) and ``embedding`` (an array
    of numbers); ``is_query`` is a condition on ``vec_id``.  Every row but the
    query itself is a candidate.  Returns ``query_id``, ``rank`` (from 1; ties to
    the smaller id), ``vec_id`` and ``score`` (the distance, in double
    precision).  Vectors that are null, zero, of an unusual length or hold null
    or non-finite numbers take no part.  With few rows the search is exact; an
    empty table gives an empty result.
    """
    vectors, kind = usable_vectors(embeddings)
    vectors = materialize(vectors)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
    tree = grow_tree(stack(sample["vector"], kind) if len(sample) else np.zeros((0, 1)))
    filed = materialize(vectors.mapInArrow(partial(file_rows, tree=tree, kind=kind), "vec_id long, vector binary, leaf int"))
    queries = filed.where(is_query).select("vec_id", "vector")

    visits = sum(not c for c in tree.children)
    tried = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CALIBRATION_QUERIES).toPandas()
    if len(tried) and visits > 1:
        rows = stack(tried["vector"], kind)
        exact = filed.mapInPandas(
            partial(scan, queries=rows, query_ids=tried["vec_id"].to_numpy(), kind=kind, k=k),
            "query_id long, vec_id long, score double, leaf int",
        )
        homes = best(exact, k).select("query_id", "leaf").toPandas().groupby("query_id")["leaf"].apply(list)
        turns = [
            {leaf: turn for turn, leaf in enumerate(tree.visits(row), 1)}[leaf]
            for query_id, row in zip(tried["vec_id"], rows) for leaf in homes.get(query_id, ())
        ]
        visits = int(np.quantile(turns, recall, method="higher")) if turns else visits

    opened = materialize(queries.mapInPandas(
        partial(open_leaves, tree=tree, kind=kind, visits=visits), "query_id long, query binary, leaves array<int>"
    ))
    asked, dealt = deal_leaves(opened.select("query_id", "query", F.explode("leaves").alias("leaf")), filed)
    found = asked.groupBy("leaf", "turn", "share").cogroup(dealt.groupBy("leaf", "turn", "share")).applyInPandas(
        partial(search_leaf, kind=kind, k=k), "query_id long, vec_id long, score double"
    )
    return best(found, k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id % 100 = 0")
