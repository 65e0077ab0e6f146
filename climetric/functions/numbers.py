"""Number parsing and exact decimal arithmetic as column expressions.

Measures are written with one decimal. Sums and means are computed over
integer tenths so that results are exact and do not depend on how rows are
partitioned or in which order partial aggregates are merged.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters of number text: plain or exponent notation with white space around. Words, nan, inf, hex
# and type suffixes, some of which a double cast would take, have others. Looking them up costs less than a regex.
NUMBER_CHARACTERS = "0123456789.+-eE \t\n\x0b\f\r"
LARGEST = sys.float_info.max


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _number_characters(t: Column) -> Column:
    return F.translate(t, NUMBER_CHARACTERS, "") == ""


def decimal_number(text: str | Column) -> Column:
    """Text as a double when it is a finite decimal number of any size, else null."""
    t = _col(text)
    value = t.try_cast("double")
    return F.when(_number_characters(t) & (F.abs(value) <= LARGEST), value)


def decimal_in_range(text: str | Column, lo: float | None, hi: float | None) -> Column:
    """True when text is a finite number within the inclusive bounds; null or false when it is not."""
    t = _col(text)
    value = t.try_cast("double")
    inside = (value >= F.lit(-LARGEST if lo is None else float(lo))) & (value <= F.lit(LARGEST if hi is None else float(hi)))
    return F.when(_number_characters(t), inside)


def lenient_number(text: str | Column) -> Column:
    """Parse text as a finite double; anything else (null, blank, words, nan, inf) gives null."""
    return decimal_number(text)


def text_problem(text: str | Column) -> Column:
    """Why text is not a usable number: 'missing', 'not_a_number', or null when it is one."""
    t = _col(text)
    return (
        F.when(t.isNull() | t.rlike(r"^\s*$"), F.lit("missing"))
        .when(decimal_number(t).isNull(), F.lit("not_a_number"))
    )


# The strict parsers name their input once per step: Java compiles the generated method of a row's
# sixteen columns only while it is short, and interprets it many times slower beyond that.

def _or_fail(value: Column, text: Column, message: str, kind: str) -> Column:
    """``value``, or null for null text; other text without a value fails the job."""
    return F.coalesce(value, F.when(text.isNotNull(), F.raise_error(F.concat(F.lit(message), text)).cast(kind)))


def strict_number(text: str | Column, name: str) -> Column:
    """Parse text as a double; null stays null, any other unparseable text fails the job."""
    t = _col(text)
    return _or_fail(decimal_number(t), t, f"{name} is not a number: ", "double")


def strict_int(text: str | Column, name: str) -> Column:
    """Parse integer text; null stays null, any other unparseable text fails the job."""
    t = _col(text)
    return _or_fail(t.try_cast("int"), t, f"{name} is not an integer: ", "int")


def strict_date(text: str | Column, name: str) -> Column:
    """Parse YYYY-MM-DD text to a date; null stays null, anything else fails the job."""
    t = _col(text)
    v = F.when(t.rlike(r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}\s*$"), t.try_cast("date"))
    return _or_fail(v, t, f"{name} is not a date: ", "date")


def round1(x: str | Column) -> Column:
    """Round a double to one decimal by its exact binary value, exact halves to even.

    ``s = x * 10`` is rounded by the multiplication; ``e`` recovers the exact error of
    that product, so a product that landed on a half decides by the true value.
    """
    x = _col(x)
    s = x * 10.0
    e = x * 2.0 - (s - x * 8.0)
    fl = F.floor(s).cast("double")
    on_half = (s - fl) == 0.5
    r = (
        F.when(on_half & (e > 0), fl + 1.0)
        .when(on_half & (e < 0), fl)
        .otherwise(F.rint(s))
    )
    return r / 10.0 + 0.0


def tenths(x: str | Column) -> Column:
    """A one-decimal measure as an exact count of tenths (BIGINT).

    ``x * 10`` of a one-decimal value lies within a few ulps of an integer, so the
    nearest integer (``rint``, a plain floating-point operation) is exact.
    """
    return F.rint(_col(x) * 10.0).cast("long")


def from_tenths(t: str | Column) -> Column:
    """Tenths back to the double nearest the one-decimal value."""
    return _col(t).cast("double") / 10.0 + 0.0


def ratio_half_even(num: str | Column, den: str | Column) -> Column:
    """num / den rounded to the nearest integer, exact halves to even; integer arithmetic only."""
    n, d = _col(num).cast("long"), _col(den).cast("long")
    r = F.pmod(n, d)
    q = ((n - r) / d).cast("long")
    twice = r * 2
    up = F.when(twice > d, 1).when(twice < d, 0).otherwise(F.pmod(q, F.lit(2)))
    return q + up


def mean_of_tenths(total_tenths: str | Column, count: str | Column) -> Column:
    """Exact mean of one-decimal values, rounded to one decimal, halves to the even tenth."""
    return F.when(_col(count) > 0, ratio_half_even(total_tenths, count).cast("double") / 10.0)
