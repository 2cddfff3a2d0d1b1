"""Key and name normalization for hand-typed text."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Leading or trailing whitespace of any kind (spaces, tabs, newlines, and
# Unicode spaces), matched by the Unicode-aware \s class.
_SURROUNDING_WS = r"(?U)^\s+|\s+$"


def strip_ws(col: Column) -> Column:
    """Remove all surrounding whitespace; ``trim`` alone leaves tabs and newlines."""
    return F.regexp_replace(col, _SURROUNDING_WS, "")


def normalize_key(col: Column) -> Column:
    """Cylinder labels: stripped and upper-cased so case and padding never split a key."""
    return F.upper(strip_ws(col))


def normalize_name(col: Column) -> Column:
    """Flavor names, segments and brands: stripped and lower-cased, accents kept."""
    return F.lower(strip_ws(col))


def _without_marks(text: str | None) -> str | None:
    if text is None or text.isascii():
        return text
    return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))


@F.pandas_udf(StringType())
def strip_accents(texts: pd.Series) -> pd.Series:
    """Text without the combining marks of its canonical decomposition.

    Spark has no function for Unicode decomposition, so this runs in Python;
    apply it to short tables of names, not to events.
    """
    return texts.map(_without_marks, na_action="ignore")


def merged_name(col: Column) -> Column:
    """One text for all spellings of a name that differ in accents, case or white space."""
    return F.regexp_replace(normalize_name(strip_accents(col)), r"(?U)\s+", " ")


def normalize_column_names(df):
    """Rename columns to their stripped, lower-cased form (for hand-made exports)."""
    return df.toDF(*[c.strip().lower() for c in df.columns])
