"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage code
generation and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from retention import schema as S

# An int cell is an optional minus and digits; a double cell may add a point and digits.
# `\z` is the very end: `$` would let a final line break through.
INT_PATTERN = r"^-?[0-9]+\z"
DOUBLE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# A text value counts as a number in summaries when, trimmed, it is a plain decimal.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_name(c: str | Column) -> Column:
    """snake_case a header name: drop apostrophes, lower-case, spaces to underscores."""
    return F.replace(F.lower(F.replace(col(c), F.lit("'"), F.lit(""))), F.lit(" "), F.lit("_"))


def flag(c: str | Column, positive: str) -> Column:
    """1 when the stored text is exactly `positive`, else 0 (NULL and variants included)."""
    return F.when(col(c) == F.lit(positive), F.lit(1)).otherwise(F.lit(0)).cast("int")


def churn_flag(c: str | Column = "churn") -> Column:
    return flag(c, S.CHURN_YES)


def total(cols: list[str]) -> Column:
    """Left-to-right double sum; NULL if any term is NULL."""
    return reduce(lambda acc, c: acc + F.col(c), cols[1:], F.col(cols[0]).cast("double"))


def bucket(c: str | Column, bound: float, inclusive: bool) -> Column:
    """'High' above the bound ('>=' when inclusive), else 'Low'; NULL is 'Low'."""
    hit = col(c) >= F.lit(bound) if inclusive else col(c) > F.lit(bound)
    return F.when(hit, F.lit("High")).otherwise(F.lit("Low"))


def usage_category(total_mins: str | Column = "total_mins") -> Column:
    return bucket(total_mins, S.USAGE_BOUND, inclusive=False)


def custserv_category(calls: str | Column = "custserv_calls") -> Column:
    return bucket(calls, S.CUSTSERV_BOUND, inclusive=True)


def strict_int(text: str | Column) -> Column:
    """Parse an int cell: an optional minus and digits within 32 bits, else NULL."""
    t = col(text)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def strict_bigint(text: str | Column) -> Column:
    t = col(text)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("bigint"))


def strict_double(text: str | Column) -> Column:
    """Parse a double cell: optional minus, digits, optionally a point and digits."""
    t = col(text)
    return F.when(t.rlike(DOUBLE_PATTERN), t.try_cast("double"))


def strict_number(text: str | Column, type_name: str) -> Column:
    return strict_int(text) if type_name == "int" else strict_double(text)


def plain_decimal(text: str | Column) -> Column:
    """The number a text value holds when, trimmed, it is a plain decimal; else NULL."""
    t = F.trim(col(text))
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast("double"))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson's r over rows where both sides are non-NULL.

    NULL when fewer than two rows take part or either side is constant, instead of the
    division-by-zero error the `corr` aggregate raises under ANSI mode.
    """
    x, y = col(x), col(y)
    return F.try_divide(
        F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    )


def split_bucket(key: str | Column, seed: int = S.SPLIT_SEED) -> Column:
    """A stable bucket in [0, 10000) from the first 8 hex digits of md5('<seed>:' || key)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(10000)


def is_train(key: str | Column, share: float = S.TRAIN_SHARE, seed: int = S.SPLIT_SEED) -> Column:
    """True for about `share` of keys, independent of row order and partitioning."""
    return split_bucket(key, seed) < F.lit(int(round(share * 10000)))


def day_start(d: str | Column) -> Column:
    """Midnight starting a date, as a timestamp without time zone."""
    return col(d).cast("timestamp_ntz")


def hours_between(start: Column, end: Column) -> Column:
    """Hours from start to end as a double."""
    return _microseconds(end - start).cast("double") / F.lit(3.6e9)


def _microseconds(span: Column) -> Column:
    """The length of the time between two timestamps without zone, which no clock change alters."""
    hours = F.extract(F.lit("DAY"), span) * 24 + F.extract(F.lit("HOUR"), span)
    minutes = hours * 60 + F.extract(F.lit("MINUTE"), span)
    return (minutes.cast("long") * 60_000_000 + (F.extract(F.lit("SECOND"), span) * 1_000_000).cast("long"))


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def clock_to_instant(local: Column) -> Column:
    """A local time as the instant when clocks in UTC show it, whatever the session's time zone."""
    return F.timestamp_micros(_microseconds(local - _epoch()))


def instant_to_clock(instant: Column) -> Column:
    """The inverse of `clock_to_instant`, to the second."""
    return _epoch() + F.make_dt_interval(secs=F.unix_seconds(instant).cast("decimal(18,6)"))
