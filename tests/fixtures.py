"""A small hand-worked household, written as the raw tables.

Every row here is made up for the tests.  The expected values in the tests
were worked out by hand from the rules each query documents.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from fizzledger.sources.schemas import SCHEMAS

T = dt.datetime
D = dt.date

ROWS = {
    "households": [(1, "L0", D(2025, 1, 1), "America/Mexico_City")],
    "legacy_consumption": [
        (1, 1, "17/8/25", 1, None, None, "2", "-"),
        (2, 1, "18/8/25", 1, 1, 50.0, " 2 ", "S,S"),
        (3, 1, "31/12/25", 2, None, None, "10", None),
        (4, 1, "1/1/26", 2, 2, 20.0, "15", " s , l "),
        (5, 1, "30/4/26", None, 1, 10.0, "9", "-"),
        (6, 1, "1/5/26", 3, 4, 30.0, "1", "M,X,,M"),
        (7, 1, "31/02/26", 3, None, None, "1", "-"),
    ],
    "preparations": [
        (1, 1, T(2026, 7, 19, 12, 0, 0), T(2026, 7, 19, 12, 0, 5), 2, 3, 40.0, 5.0, 0, 0, 2, None),
        (2, 1, T(2026, 10, 31, 18, 0, 0), T(2026, 10, 31, 18, 0, 3), 5, None, None, 3.0, 1, 0, 1, None),
        (3, 1, T(2026, 11, 1, 0, 0, 1), T(2026, 11, 20, 9, 0, 0), 5, 1, 25.0, 0.0, 0, 0, 0, "offline"),
        (4, 1, T(2027, 1, 2, 9, 30, 0), T(2027, 1, 2, 9, 30, 2), 5, None, None, 1.0, 0, 1, 0, None),
        (5, 1, T(2026, 10, 31, 22, 0, 0), T(2026, 10, 31, 22, 0, 1), 99, None, None, 7.0, 0, 0, 1, None),
        # A re-sent copy of pour 2.
        (2, 1, T(2026, 10, 31, 18, 0, 0), T(2026, 10, 31, 18, 0, 3), 5, None, None, 3.0, 1, 0, 1, None),
    ],
    "cylinders": [
        (1, 1, " c1 ", 0.0, D(2025, 8, 1), None, None),
        (2, 1, "C2", 300.0, D(2025, 12, 1), None, None),
        (3, 1, "c3\t", None, D(2026, 4, 1), None, None),
        (4, 1, "C4", 250.0, D(2026, 6, 1), None, None),
        (5, 1, "\nC5", 120.0, D(2026, 10, 1), None, None),
    ],
    "flavors": [
        (1, 1, " Cola ", "A", 100.0, 500.0, "01/09/2025", False),
        (2, 1, "Lemon", None, None, None, None, True),
        (3, 1, "cola", "A", 150.0, 500.0, "1/3/26", False),
        (4, 1, "Tonic", "B", 90.0, 300.0, "2026-01-10", None),
    ],
    "market_benchmarks": [
        (1, "premium", "X", 2025, 30.0),
        (2, "premium", "X", 2025, 34.0),
        (3, "basic", "Y", 2025, 16.0),
        (4, "premium", "X", 2026, 36.0),
        (5, "basic", "Y", 2026, 20.0),
        (6, "Basic", "Y", 2026, 22.0),
        (7, "basic", None, 2026, 99.0),
    ],
    "equipment": [
        (1, 1, "previous", 600.0, 100.0, 56.0, D(2025, 8, 18), D(2026, 7, 19)),
        (2, 1, "current", 500.0, 0.0, 0.0, D(2026, 7, 19), None),
        (3, 1, "spare", 80.0, None, None, D(2030, 1, 1), None),
    ],
    "game_sessions": [
        ("s1", T(2026, 7, 19, 13, 0), "L0", "g1", 2),
        ("s2", T(2026, 10, 31, 20, 0), "L0", "g1", 3),
        ("s3", T(2026, 10, 31, 22, 0), "L0", "g2", None),
        ("s4", T(2026, 10, 31, 18, 0), "L1", "g2", 4),
        ("s5", T(2026, 10, 31, 19, 0), "L0", "g9", 2),
        ("s3", T(2026, 10, 31, 22, 0), "L0", "g2", None),
    ],
    "games": [("g1", "Chess"), ("g2", "Go")],
}


def write_tables(spark: SparkSession, folder: str, rows: dict | None = None) -> str:
    for name, data in (rows or ROWS).items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
