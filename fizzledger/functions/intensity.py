"""Carbonation shot intensity: three counts on the current machine, a token
list such as 'L,S,S' in the hand-typed legacy log."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fizzledger.functions.text import strip_ws

# Token letters for light, medium and strong shots, in encoding order.
LIGHT, MEDIUM, STRONG = "L", "M", "S"
# Written when no shot was recorded.
NO_SHOTS = "-"


def _non_negative(count: Column) -> Column:
    return F.greatest(F.coalesce(count.cast("int"), F.lit(0)), F.lit(0))


def encode_intensity(light: Column, medium: Column, strong: Column) -> Column:
    """Counts to tokens: 'L' x light, then 'M' x medium, then 'S' x strong, comma joined.

    NULL or negative counts add nothing; no token at all gives '-'.
    """
    tokens = F.concat(
        F.array_repeat(F.lit(LIGHT), _non_negative(light)),
        F.array_repeat(F.lit(MEDIUM), _non_negative(medium)),
        F.array_repeat(F.lit(STRONG), _non_negative(strong)),
    )
    return F.when(F.size(tokens) == 0, F.lit(NO_SHOTS)).otherwise(F.array_join(tokens, ","))


def decode_intensity(text: Column) -> Column:
    """Tokens to a struct of (n_light, n_medium, n_strong).

    Pieces are split on commas, stripped and upper-cased; only exact 'L', 'M'
    and 'S' count.  NULL, empty text and '-' give zeros.  Long texts are
    counted in full.
    """
    pieces = F.transform(F.split(F.coalesce(text, F.lit("")), ","), lambda p: F.upper(strip_ws(p)))

    def count(token: str) -> Column:
        return F.size(F.filter(pieces, lambda p: p == F.lit(token))).cast("int")

    return F.struct(
        count(LIGHT).alias("n_light"),
        count(MEDIUM).alias("n_medium"),
        count(STRONG).alias("n_strong"),
    )
