"""Dates typed by hand and timestamp helpers for TIMESTAMP_NTZ columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MONTH_YY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"
_DAY_MONTH_YYYY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"

# Two-digit years from 69 up are read as 19xx, below as 20xx (the usual
# spreadsheet pivot year).
_PIVOT_YY = 69

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _pivot_two_digit_year(d: Column) -> Column:
    # Pattern 'yy' reads 69..99 as 2069..2099; move those back a century.
    # Leap years agree between the two centuries, so no valid day is lost.
    return F.when(F.year(d) >= 2000 + _PIVOT_YY, F.add_months(d, -1200)).otherwise(d)


def parse_legacy_date(col: Column) -> Column:
    """``d/m/yy`` only, as the legacy spreadsheet stored it; anything else is NULL.

    The regex guard fixes the exact shape; ``try_to_date`` resolves strictly,
    so impossible days such as 31/02 become NULL instead of an error.
    """
    return F.when(col.rlike(_DAY_MONTH_YY), _pivot_two_digit_year(F.try_to_date(col, "d/M/yy")))


def parse_purchase_date(col: Column) -> Column:
    """Day-first purchase dates: ``d/m/yyyy``, ``d/m/yy`` or ISO ``yyyy-mm-dd``."""
    return (
        F.when(col.rlike(_DAY_MONTH_YYYY), F.try_to_date(col, "d/M/yyyy"))
        .when(col.rlike(_DAY_MONTH_YY), _pivot_two_digit_year(F.try_to_date(col, "d/M/yy")))
        .when(col.rlike(_ISO), F.try_to_date(col, "yyyy-MM-dd"))
    )


def is_exact_noon(ts: Column) -> Column:
    """True for timestamps at exactly 12:00:00.000000, the migration placeholder.

    Compared as timestamps, never as text, so 12:00:00.5 is not noon.
    """
    noon = ts.cast("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(12))
    return ts == noon


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock TIMESTAMP_NTZ, with no zone shift."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), ts)


def month_start(d: Column) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(d.cast("date"), "month")
