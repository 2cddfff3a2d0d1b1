"""Numbers typed as text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fizzledger.functions.text import strip_ws

# An optional sign, digits and at most one decimal point, with at least one digit.
_PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def coerce_plain_number(col: Column, default: float | None = 0.0) -> Column:
    """Value of a plain decimal number written as text, after stripping whitespace.

    Anything else (NULL, empty, 'NaN', decimal commas, words, '1d') gives
    ``default``.  The regex guard matters: a bare cast accepts '1d' and 'NaN'.
    """
    text = strip_ws(col)
    fallback = F.lit(default).cast("double")
    return F.when(text.rlike(_PLAIN_NUMBER), text.cast("double")).otherwise(fallback)
