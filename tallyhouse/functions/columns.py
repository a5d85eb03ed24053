"""Scalar column functions used by the layers and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Parsing is tolerant: a value that does not have the expected
shape becomes NULL instead of failing the job (Spark runs with ANSI casts, so
every cast here is guarded or a try_cast).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted after outer spaces are trimmed and '/' is read as '-'.
DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"
# A date followed by a space or 'T' and a time of day.
DATE_AND_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"
# Ad times: a date alone, or with a time, an optional fraction of up to six
# digits and an optional zone offset (dropped without shifting the time).
AD_TIME = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}(:?\d{2})?)?)?$"
AD_TIME_LOCAL_PART = r"^(\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?)"

FLOAT32_MAX = 3.4028234663852886e38


def _normalised(c: Column) -> Column:
    """Outer spaces trimmed and '/' read as '-'."""
    return F.translate(F.trim(c), "/", "-")


def try_date(c: Column | str) -> Column:
    """Parse delivered date text into a DATE; anything unparseable is NULL.

    Accepts YYYY-MM-DD (also with '/'), alone or followed by a space or 'T'
    and a valid time of day.  Impossible calendar days (2023-02-30) are NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    s = _normalised(c)
    with_time_ok = s.rlike(DATE_AND_TIME) & F.regexp_replace(s, "T", " ").try_cast("timestamp_ntz").isNotNull()
    day = F.substring(s, 1, 10).try_cast("date")
    return F.when(s.rlike(DATE_ONLY) | with_time_ok, day)


def try_timestamp_ntz(c: Column | str) -> Column:
    """Parse delivered ad-time text into a zone-less TIMESTAMP; else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    s = _normalised(c)
    local = F.regexp_replace(F.regexp_extract(s, AD_TIME_LOCAL_PART, 1), "T", " ")
    return F.when(s.rlike(AD_TIME), local.try_cast("timestamp_ntz"))


def to_float32(c: Column | str) -> Column:
    """Round a double to the nearest 32-bit float.

    NaN and infinities are kept; a finite value beyond the float range is NULL
    (a plain cast would silently turn it into infinity).
    """
    c = F.col(c) if isinstance(c, str) else c
    finite = ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    narrowed = c.cast("float")
    return F.when(finite & (F.abs(narrowed) == F.lit(float("inf")).cast("float")), F.lit(None).cast("float")).otherwise(narrowed)


def finite_or_zero(c: Column | str) -> Column:
    """A number as a double, 0 where it is NaN or infinite."""
    c = (F.col(c) if isinstance(c, str) else c).cast("double")
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(0.0)).otherwise(c)


def to_int32(c: Column | str) -> Column:
    """Narrow a 64-bit count to 32 bits; NULL outside the 32-bit range."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast("int")


def click_through_rate(clicks: Column | str, impressions: Column | str) -> Column:
    """clicks / impressions as a double; 0 when impressions is 0 or either is NULL.

    Not capped: clicks above impressions give a rate above 1, negative counts a
    negative rate.
    """
    clicks = F.col(clicks) if isinstance(clicks, str) else clicks
    impressions = F.col(impressions) if isinstance(impressions, str) else impressions
    return F.coalesce(F.try_divide(clicks.cast("double"), impressions.cast("double")), F.lit(0.0))


def round_half_away(x: Column, digits: int = 2) -> Column:
    """Round to `digits` decimals, halves away from zero, on the scaled value.

    Scaling first (x * 10^d, round, divide) rounds the binary value itself, so
    1.005 (stored as 1.00499...) gives 1.0.  Adding 0.0 turns -0.0 into 0.0.
    """
    scale = float(10**digits)
    return F.round(x * F.lit(scale), 0) / F.lit(scale) + F.lit(0.0)


def growth_pct(total: Column | str, previous: Column | str) -> Column:
    """(total - previous) / previous x 100, rounded to two decimals.

    NULL when there is no previous value or it is 0; a negative base flips the
    sign, as the formula says.
    """
    total = F.col(total) if isinstance(total, str) else total
    previous = F.col(previous) if isinstance(previous, str) else previous
    return F.when(previous.isNotNull() & (previous != 0), round_half_away((total - previous) / previous * 100))


def default_if_blank(c: Column | str, default: str = "Unknown") -> Column:
    """NULL or empty text becomes `default`; a value of only spaces is kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(default))
