"""Mixes sources to target weights by repeating each document a random number of times.

A source whose share of the text should be twice its present share gets a mean
of two copies per document.  Each document's count is drawn from a Poisson
distribution with that mean by inverting its distribution function at a number
hashed from the document's id and text, so every run and every retried task
draws the same.  All of it is DataFrame functions; no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fizzledger.llm.shared import materialize

#: The table of sources goes to every task if its distributions have no more steps than this (8 bytes each).
BROADCAST_STEPS = 1_000_000


def uniform(*values: Column | str) -> Column:
    """A number in [0, 1) hashed from the values."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / F.lit(float(2**53))


def poisson_steps(mean: Column) -> Column:
    """P(count <= k) for k = 0, 1, ... up to where the rest is below 1e-12 or so.

    Works on logarithms, so a large mean does not underflow.
    """
    last = F.ceil(mean + 8 * F.sqrt(mean) + 20).cast("int")
    start = F.struct((-mean).alias("log_p"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("steps"))

    def step(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(mean) - F.log(k.cast("double"))
        total = state["sum"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("sum"), F.concat(state["steps"], F.array(total)).alias("steps"))

    return F.when(mean > 0, F.aggregate(F.sequence(F.lit(1), last), start, step, lambda s: s["steps"])).otherwise(F.array(F.lit(1.0)))


def mix_sources(documents: DataFrame, weights: Mapping[str, float] | None = None, seed: int = 17) -> DataFrame:
    """Repeat or drop documents so that each source has its target share of the characters.

    ``weights`` gives each source's share of the result (scaled to sum to one; a
    source it lacks goes).  Without it, each source weighs as the square root of
    its size, which lifts small sources without drowning them in repeats.  The
    expected size of the result is that of the input.  A null source counts as
    a source of its own, named by the key None in ``weights``.

    Returns the columns of ``documents`` with ``copy`` (from 1) added, in random
    order: rows are dealt to partitions and sorted by a hash.  An input column
    named ``copy`` is replaced.  Null and empty texts have no characters but are
    repeated like the rest of their source; repeated rows draw alike.  An empty
    table gives an empty result.  Texts are shuffled once, unless the table of
    sources is too large to send to every task.
    """
    size = F.coalesce(F.char_length("text"), F.lit(0)) + 1
    if weights is None:
        weight = F.sqrt("size")
    else:
        weight = F.lit(0.0)
        for source, share in weights.items():
            weight = F.when(F.col("of").eqNullSafe(F.lit(source)), F.lit(float(share))).otherwise(weight)
    totals = Observation()
    sizes = materialize(
        documents.groupBy(F.col("source").alias("of")).agg(F.sum(size).cast("double").alias("size")).withColumn("weight", weight)
        .observe(totals, F.sum("size").alias("size"), F.sum("weight").alias("weight"))
    )
    scale = (totals.get["size"] or 0.0) / (totals.get["weight"] or 1.0)
    steps = sizes.select("of", poisson_steps(F.col("weight") / F.col("size") * F.lit(scale)).alias("steps"))
    if (steps.agg(F.sum(F.size("steps"))).first()[0] or 0) <= BROADCAST_STEPS:
        steps = F.broadcast(steps)

    kept = [c for c in documents.columns if c != "copy"]
    drawn = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), "source", uniform("doc_id", "text", F.lit(seed)).alias("draw")
    )
    copies = F.size(F.filter("steps", lambda p: p <= F.col("draw")))
    return (
        drawn.join(steps, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", copies).where("copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("row", "copy", F.xxhash64("row.doc_id", "copy", "draw", F.lit(seed + 1)).alias("place"))
        .repartition("place").sortWithinPartitions("place")
        .select("row.*", "copy")
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents mixed so that each source weighs as the square root of its size."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
