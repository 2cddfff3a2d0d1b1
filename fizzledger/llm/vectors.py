"""Turns arrays of numbers into plain bytes that numpy reads without a copy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column(1)
        flat = values.flatten().to_numpy(zero_copy_only=False)
        size = len(flat) // max(1, len(values))
        rows = [flat[k * size:(k + 1) * size].tobytes() for k in range(len(values))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["vec_id", "vector"])


def usable_vectors(embeddings: DataFrame) -> tuple[DataFrame, str]:
    """Rows whose ``embedding`` can be compared, as ``vec_id`` and ``vector`` (bytes), and numpy's name for the numbers.

    Left out are vectors that are null, all zero, hold a null or a non-finite
    number, or differ in length from most others, and rows without an id.
    """
    single = embeddings.schema["embedding"].dataType.elementType.simpleString() == "float"
    kind = "float" if single else "double"
    rows = embeddings.select("vec_id", F.col("embedding").cast(f"array<{kind}>").alias("embedding")).where(
        "vec_id is not null and embedding is not null and exists(embedding, x -> x <> 0) and "
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    lengths = rows.groupBy(F.size("embedding").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.size("embedding") == (usual["length"] if usual else 0))
    return rows.mapInArrow(to_bytes, "vec_id long, vector binary"), "f4" if single else "f8"


def stack(column, kind: str) -> np.ndarray:
    """Vectors given as bytes, one per row, in double precision."""
    column = list(column)
    return np.frombuffer(b"".join(column), dtype=kind).reshape(len(column), -1).astype(np.float64)
