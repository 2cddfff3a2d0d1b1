"""Helpers that several operators need: checkpoints, bounded groups and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fizzledger.sources.store import materialize

__all__ = ["connected_components", "materialize", "pair_blocks"]


def pair_blocks(df: DataFrame, key: str, row_id: str, most: int) -> DataFrame:
    """Deal rows into blocks so that all rows of a key can be compared without one large group.

    Group the result by ``block``.  A key with more than ``2 * most`` rows is
    split into shares of about ``most``, with a block for every two shares;
    smaller keys are packed together, about ``2 * most`` rows to a block.  Adds
    ``block``, ``share`` and ``between``: where ``between`` is true, rows are to
    be compared with those of the key's other share in the block, and otherwise
    with all rows of their key in it.  Keys with one row are left out.
    """
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    total = sizes.agg(F.sum("_rows")).first()[0] or 0
    packed = F.pmod(F.xxhash64(key), F.lit(total // (2 * most) + 1))
    split = F.col("_rows") > 2 * most
    dealt = (
        df.join(sizes, key)
        .withColumn("_shares", F.when(split, F.ceil(F.col("_rows") / most)).otherwise(1).cast("int"))
        .withColumn("share", F.pmod(F.xxhash64(row_id), F.col("_shares")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1)))
    )
    low, high = F.least("share", "_other"), F.greatest("share", "_other")
    block = F.when(split, F.concat_ws("/", F.col(key).cast("string"), low, high)).otherwise(packed.cast("string"))
    return dealt.select(*df.columns, "share", block.alias("block"), (low < high).alias("between"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id for every node of ``edges`` (columns ``a``, ``b``: long ids).

    Returns ``node`` and ``component``, one row per node that differs from its
    component's smallest id.  Links stay distributed.  Every pass points each
    node at its smallest neighbour, ties that node's other neighbours to it and
    then jumps to the neighbour's own target; the passes needed grow with the
    logarithm of the longest chain.  A pass that changes no link is the last.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    while True:
        lowest = links.groupBy("node").agg(F.min("low").alias("lowest"))
        other = F.col("low") != F.col("lowest")
        tied = links.join(lowest, "node").select(
            F.when(other, F.col("low")).otherwise(F.col("node")).alias("node"), F.col("lowest").alias("low"), other.alias("moved")
        )
        jump = lowest.select(F.col("node").alias("low"), F.col("lowest").alias("target"))
        changes = Observation()
        moved = F.count_if(F.col("moved") | F.col("target").isNotNull()).alias("moved")
        links = materialize(
            tied.join(jump, "low", "left").observe(changes, moved)
            .select("node", F.coalesce("target", "low").alias("low")).distinct()
        )
        if not changes.get["moved"]:
            return links.select("node", F.col("low").alias("component"))
