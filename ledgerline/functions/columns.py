"""Column -> Column helpers. All are built-in Spark expressions, so they stay
inside whole-stage code generation; none is a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Excel's day 0 (serial 1 is 1900-01-01 after the 1900 leap-year quirk).
EXCEL_EPOCH = "1899-12-30"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_key(c, width: int = 11) -> Column:
    """Zero-prefix a key and keep its rightmost ``width`` characters.

    ``lpad`` would cut the wrong end for keys longer than ``width``.
    """
    s = F.trim(col(c).cast("string"))
    return F.substring(F.concat(F.lit("0" * width), s), -width, width)


# Serial of 9999-12-31, the last day that a sheet can hold.
LAST_EXCEL_DAY = 2958465


def norm_code(c) -> Column:
    """Codes compared case- and padding-insensitively: trimmed, upper-cased."""
    return F.upper(F.trim(col(c)))


def excel_serial_to_date(c) -> Column:
    """Excel day serial as text ('43889' or '43889.0') -> date; anything else -> null."""
    s = F.trim(col(c))
    ok = s.rlike(r"^[0-9]+(\.0+)?$")
    days = F.regexp_extract(s, r"^([0-9]+)", 1).try_cast("int")
    return F.when(ok & (days <= LAST_EXCEL_DAY), F.date_add(F.lit(EXCEL_EPOCH).cast("date"), days))


def whole_number(c) -> Column:
    """Trimmed text holding a whole number -> long; anything else -> null."""
    s = F.trim(col(c))
    return F.when(s.rlike(r"^[0-9]+$"), s.try_cast("bigint"))


def created_date(c) -> Column:
    """Date of a service-creation stamp.

    Accepts 'yyyy-MM-dd HH:mm:ss' with an optional fraction, or
    'MM/dd/yyyy HH:mm'; anything else (N/A, empty, impossible dates) -> null.
    """
    s = col(c)
    iso = F.try_to_timestamp(F.substring(s, 1, 19), F.lit("yyyy-MM-dd HH:mm:ss"))
    us = F.try_to_timestamp(s, F.lit("MM/dd/yyyy HH:mm"))
    return (
        F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"), F.to_date(iso))
        .when(s.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$"), F.to_date(us))
    )


def round_half_even(c, digits: int = 0) -> Column:
    """Banker's rounding, as R and NumPy round."""
    return F.bround(col(c), digits)


def binary_recode(c, zero_value) -> Column:
    """0 where the value equals ``zero_value`` exactly, else 1 (null included)."""
    return F.when(col(c).eqNullSafe(F.lit(zero_value)), F.lit(0)).otherwise(F.lit(1))


def right_closed_band(c, edges: list[float]) -> Column:
    """Label '(a, b]' of the right-closed bin holding the value; null outside."""
    x = col(c)
    expr = None
    for lo, hi in zip(edges[:-1], edges[1:]):
        label = f"({_fmt(lo)}, {_fmt(hi)}]"
        cond = (x > F.lit(lo)) & (x <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def _fmt(v) -> str:
    return str(int(v)) if float(v).is_integer() else str(v)


def band_label(c, bands: list[tuple[float, float, str]], other: str = "Other") -> Column:
    """First band with ``lo <= x < hi`` wins; no band gives ``other``."""
    x = col(c)
    expr = None
    for lo, hi, label in bands:
        cond = (x >= F.lit(lo)) & (x < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other))


def word_count(c) -> Column:
    """Whitespace-separated words of the raw text."""
    return F.size(F.regexp_extract_all(col(c), F.lit(r"\S+"), 0))


def char_count(c) -> Column:
    """Characters (code points) of the raw text."""
    return F.char_length(col(c))


def stable_hash01(*cols, seed: int = 42) -> Column:
    """Uniform number in [0, 1) from a seed and row content, independent of
    partitioning and row order. xxhash64 is Spark's built-in 64-bit hash."""
    h = F.xxhash64(F.lit(seed), *[col(c) for c in cols])
    return (F.pmod(h, F.lit(1 << 52)).cast("double")) / float(1 << 52)


def month_bounds(day) -> tuple[Column, Column]:
    """First and last day of the month of ``day``."""
    return F.trunc(col(day), "month"), F.last_day(col(day))


def add_days(day, n: int) -> Column:
    return F.date_add(col(day), n)


def days_between(later, earlier) -> Column:
    return F.datediff(col(later), col(earlier))


def is_adult(birth, at, days: int = 6570) -> Column:
    """Born at least ``days`` days before ``at`` (18 years of 365 days)."""
    return col(birth).isNotNull() & (F.datediff(col(at), col(birth)) >= days)


def period_label(day, n: int | None = None) -> Column:
    """'March Month 3' with a position, else '03 Mar' (report folder names)."""
    if n is not None:
        return F.concat(F.date_format(col(day), "MMMM"), F.lit(f" Month {n}"))
    return F.date_format(col(day), "MM MMM")


def parse_timestamp(c, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Lenient timestamp parse: bad input gives null."""
    return F.try_to_timestamp(col(c), F.lit(fmt))


def parse_date(c, fmt: str = "yyyy-MM-dd") -> Column:
    return F.to_date(F.try_to_timestamp(col(c), F.lit(fmt)))


def to_number(c, type_: str = "double") -> Column:
    """Lenient numeric cast: bad input gives null."""
    return col(c).try_cast(type_)


def row_total(cols: list[str]) -> Column:
    """Sum across flag columns (nulls count as 0)."""
    total = None
    for c in cols:
        term = F.coalesce(col(c), F.lit(0))
        total = term if total is None else total + term
    return total


def account_status(opened, closed, horizon) -> tuple[Column, Column]:
    """'Open' unless closed by the horizon; days open is the true span when
    closed and the constant 90 when open."""
    is_closed = col(closed).isNotNull() & (col(closed) <= F.lit(horizon).cast("date"))
    status = F.when(is_closed, "Closed").otherwise("Open")
    days = F.when(is_closed, F.datediff(col(closed), col(opened))).otherwise(F.lit(90))
    return status, days

