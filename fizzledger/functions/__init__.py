"""Column expressions shared by the operators: text cleanup, number and date
parsing, shot-intensity tokens and calendar labels.  All but the merging of
accents are built from native Spark SQL functions so they stay inside
whole-stage code generation."""

from fizzledger.functions.text import merged_name, normalize_column_names, normalize_key, normalize_name, strip_ws
from fizzledger.functions.numbers import coerce_plain_number
from fizzledger.functions.dates import (
    parse_legacy_date,
    parse_purchase_date,
    is_exact_noon,
    epoch_micros,
    month_start,
)
from fizzledger.functions.intensity import encode_intensity, decode_intensity

__all__ = [
    "strip_ws",
    "merged_name",
    "normalize_column_names",
    "normalize_key",
    "normalize_name",
    "coerce_plain_number",
    "parse_legacy_date",
    "parse_purchase_date",
    "is_exact_noon",
    "epoch_micros",
    "month_start",
    "encode_intensity",
    "decode_intensity",
]
