"""Order-dependent columns (previous row, running maximum) computed without
putting a whole household into one task.

A plain ``Window.partitionBy(household)`` sends every row of a household to
one task, and one household may hold a large share of all rows.  These
helpers split each partition into chunks (for example calendar months) that
follow the sort order, work inside each chunk with an ordinary window, and
carry the last value of earlier chunks in through a small per-chunk table.
:func:`with_chunks` cuts chunks that hold too many rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_chunk"
#: Spans of time with more rows than this are cut into several chunks.
CHUNK_ROWS = 1_000_000


def with_chunks(
    df: DataFrame,
    partition_cols: Sequence[str],
    span: Column,
    moment: Column,
    output: str,
    most: int = CHUNK_ROWS,
) -> DataFrame:
    """Add ``output``, a chunk that never decreases with time and holds about ``most`` rows at most.

    A partition's rows of one ``span`` (say, a month) make a chunk.  A span with
    more than ``most`` rows is cut between values of ``moment`` (say, a minute),
    so that a chunk outgrows ``most`` by less than one moment's rows.
    """
    keys = [*partition_cols, "_span"]
    placed = df.withColumn("_span", span).withColumn("_moment", moment)
    large = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > F.lit(most))
    moments = (
        placed.join(large.select(*keys), keys, "left_semi")
        .groupBy(*keys, "_moment").agg(F.count(F.lit(1)).alias("_rows"))
    )
    earlier = Window.partitionBy(*keys).orderBy("_moment").rowsBetween(Window.unboundedPreceding, -1)
    part = F.floor(F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) / F.lit(most))
    parts = moments.select(*keys, "_moment", part.alias("_part"))
    chunk = F.struct(F.col("_span"), F.coalesce("_part", F.lit(0)).alias("_part"))
    return placed.join(parts, [*keys, "_moment"], "left").select(*df.columns, chunk.alias(output))


def previous_row(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    chunk: Column,
    value_cols: Sequence[str],
    prefix: str = "previous_",
) -> DataFrame:
    """Add ``prefix + c`` for each value column: its value on the row just before in order.

    ``order_cols`` must order rows totally within a partition, and ``chunk``
    must never decrease along that order.  The first row of a partition gets
    NULLs.
    """
    keys = list(partition_cols)
    ordering = [F.col(c) for c in order_cols]
    payload = F.struct(*[F.col(c).alias(c) for c in value_cols])
    base = df.withColumn(_CHUNK, chunk)

    in_chunk = Window.partitionBy(*keys, _CHUNK).orderBy(*ordering)
    with_lag = base.withColumn("_prev_in_chunk", F.lag(payload).over(in_chunk))

    chunk_last = base.groupBy(*keys, _CHUNK).agg(
        F.max_by(payload, F.struct(*ordering)).alias("_chunk_last")
    )
    across = Window.partitionBy(*keys).orderBy(_CHUNK)
    carry = chunk_last.select(
        *keys, _CHUNK, F.lag("_chunk_last").over(across).alias("_carry")
    )

    joined = with_lag.join(carry, [*keys, _CHUNK], "left")
    prev = F.coalesce(F.col("_prev_in_chunk"), F.col("_carry"))
    return joined.select(*df.columns, *[prev[c].alias(prefix + c) for c in value_cols])


def running_max(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    chunk: Column,
    value: Column,
    output: str,
) -> DataFrame:
    """Add ``output``: the greatest non-NULL ``value`` over rows up to and including this one.

    Same chunk rule as :func:`previous_row`.  Used for "latest marked row so
    far" questions (sitting start, latest purchase) by making ``value`` NULL on
    unmarked rows.
    """
    keys = list(partition_cols)
    ordering = [F.col(c) for c in order_cols]
    base = df.withColumn(_CHUNK, chunk).withColumn("_value", value)

    in_chunk = (
        Window.partitionBy(*keys, _CHUNK)
        .orderBy(*ordering)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_running = base.withColumn("_running_in_chunk", F.max("_value").over(in_chunk))

    chunk_max = base.groupBy(*keys, _CHUNK).agg(F.max("_value").alias("_chunk_max"))
    earlier = (
        Window.partitionBy(*keys)
        .orderBy(_CHUNK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = chunk_max.select(*keys, _CHUNK, F.max("_chunk_max").over(earlier).alias("_carry"))

    joined = with_running.join(carry, [*keys, _CHUNK], "left")
    best = F.greatest(F.col("_running_in_chunk"), F.col("_carry"))
    return joined.select(*df.columns, best.alias(output))
