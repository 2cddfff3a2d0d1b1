"""Edge cases of the column functions, on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fizzledger.functions import (
    coerce_plain_number,
    decode_intensity,
    encode_intensity,
    is_exact_noon,
    normalize_key,
    parse_legacy_date,
    parse_purchase_date,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_decode_intensity(spark):
    texts = ["S,S", " s , l ", "M,X,,M", None, "", " - ", "SS", "l," * 300]
    got = one_col(spark, texts).select(decode_intensity(F.col("v")).alias("d")).collect()
    assert [tuple(r.d) for r in got] == [
        (0, 0, 2), (1, 0, 1), (0, 2, 0), (0, 0, 0), (0, 0, 0), (0, 0, 0), (0, 0, 0), (300, 0, 0),
    ]


def test_encode_intensity_and_round_trip(spark):
    counts = [(1, 0, 2), (0, 0, 0), (-1, 1, 0), (None, 0, 1), (2, 2, 2)]
    df = spark.createDataFrame(counts, "l int, m int, s int")
    enc = df.select(encode_intensity(F.col("l"), F.col("m"), F.col("s")).alias("t"))
    assert [r.t for r in enc.collect()] == ["L,S,S", "-", "M", "S", "L,L,M,M,S,S"]
    back = enc.select(decode_intensity(F.col("t")).alias("d")).collect()
    assert [tuple(r.d) for r in back] == [(1, 0, 2), (0, 0, 0), (0, 1, 0), (0, 0, 1), (2, 2, 2)]


def test_parse_legacy_date(spark):
    texts = ["5/3/25", "05/03/68", "05/03/69", "31/02/25", "05/03/2025", " 5/3/25", "2025-03-05", "", None]
    got = [r.d for r in one_col(spark, texts).select(parse_legacy_date(F.col("v")).alias("d")).collect()]
    assert got == [
        dt.date(2025, 3, 5), dt.date(2068, 3, 5), dt.date(1969, 3, 5), None, None, None, None, None, None,
    ]


def test_parse_purchase_date(spark):
    texts = ["01/09/2025", "1/3/26", "2026-01-10", "32/04/2020", "pendiente", "", None, "29/2/20", "29/2/21"]
    got = [r.d for r in one_col(spark, texts).select(parse_purchase_date(F.col("v")).alias("d")).collect()]
    assert got == [
        dt.date(2025, 9, 1), dt.date(2026, 3, 1), dt.date(2026, 1, 10), None, None, None, None,
        dt.date(2020, 2, 29), None,
    ]


def test_coerce_plain_number(spark):
    texts = [" 12 ", "1,5", "NaN", "1d", "2.0", "2\t", "dos", "", None, "-3", ".5", "2."]
    got = [r.n for r in one_col(spark, texts).select(coerce_plain_number(F.col("v")).alias("n")).collect()]
    assert got == [12.0, 0.0, 0.0, 0.0, 2.0, 2.0, 0.0, 0.0, 0.0, -3.0, 0.5, 2.0]


def test_normalize_key(spark):
    texts = ["\tc1", "C1\n", " c1 ", "C 1"]
    got = [r.k for r in one_col(spark, texts).select(normalize_key(F.col("v")).alias("k")).collect()]
    assert got == ["C1", "C1", "C1", "C 1"]


def test_exact_noon(spark):
    ts = [
        dt.datetime(2026, 1, 1, 12, 0, 0),
        dt.datetime(2026, 1, 1, 12, 0, 0, 500000),
        dt.datetime(2026, 1, 1, 12, 0, 0, 1),
        dt.datetime(2026, 1, 1, 12, 0, 1),
        dt.datetime(2026, 1, 1, 0, 0, 0),
    ]
    got = [r.n for r in one_col(spark, ts, "timestamp_ntz").select(is_exact_noon(F.col("v")).alias("n")).collect()]
    assert got == [True, False, False, False, False]


def test_conform_matches_names_and_types(spark):
    import pytest

    from fizzledger.sources.schemas import GAMES, MARKET_BENCHMARKS
    from fizzledger.sources.tables import SchemaMismatch, conform

    raw = spark.createDataFrame(
        [(1, " premium ", "X", "2025", "30.5", "extra")],
        "` ID ` int, Segment string, BRAND string, year string, price string, other string",
    )
    got = conform(raw, MARKET_BENCHMARKS)
    assert got.schema == MARKET_BENCHMARKS
    assert tuple(got.first()) == (1, " premium ", "X", 2025, 30.5)
    with pytest.raises(SchemaMismatch):
        conform(raw, GAMES)


def test_normalize_column_names(spark):
    from fizzledger.functions import normalize_column_names

    df = spark.createDataFrame([(1, 2)], "` Cilindro_ID ` int, `Consumo` int")
    assert normalize_column_names(df).columns == ["cilindro_id", "consumo"]
