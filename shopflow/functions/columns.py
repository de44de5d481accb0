"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats of the run id (one snapshot folder per run) and of log times.
RUN_ID_FORMAT = "yyyy-MM-dd_HH-mm-ss"
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(ts) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(col_of(ts)), "month")


def week_start(ts) -> Column:
    """Monday of the week of a timestamp, as a date."""
    return F.to_date(F.date_trunc("week", col_of(ts)))


def norm_text(c) -> Column:
    """Trimmed, lower-cased text; NULL stays NULL."""
    return F.lower(F.trim(col_of(c)))


def category_key(c="category") -> Column:
    """Product category as one spelling: trimmed and lower case."""
    return norm_text(c)


def channel_key(c="channel") -> Column:
    """Sales channel as one spelling, 'unknown' when missing or blank."""
    k = norm_text(c)
    return F.when(k.isNull() | (k == ""), F.lit("unknown")).otherwise(k)


def run_id(ts="run_ts") -> Column:
    """Run id of a fetch run: its start time to the second."""
    return F.date_format(col_of(ts), RUN_ID_FORMAT)


def file_name(url="url") -> Column:
    """Landing file name: the text after the last '/', kept byte for byte."""
    return F.substring_index(col_of(url), "/", -1)


def url_host(url="url") -> Column:
    """Lower-cased host: the text between the first '://' and the next '/'."""
    after = F.split_part(col_of(url), F.lit("://"), F.lit(2))
    return F.lower(F.substring_index(after, "/", 1))


def is_success(status="status_code") -> Column:
    """A fetch succeeded when a 2xx status came back."""
    s = col_of(status)
    return F.coalesce(s.between(200, 299), F.lit(False))


def safe_ratio(num, den) -> Column:
    """num / den as double, NULL for a zero or missing denominator."""
    n, d = col_of(num), col_of(den)
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(
        n.cast("double") / d.cast("double"))


def money(c) -> Column:
    """A money total in the common wide decimal type."""
    return col_of(c).cast("decimal(38,4)")


def zero_if_null(c, dtype: str) -> Column:
    return F.coalesce(col_of(c), F.lit(0).cast(dtype))
