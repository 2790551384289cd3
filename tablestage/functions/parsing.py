"""Column expressions that parse raw text into typed values.

Every function here returns a ``Column`` built from Spark's own expressions,
so parsing stays inside whole-stage code generation and runs on executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits, optional '.' fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# An integer as text: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
NAN_PATTERN = r"^(?i)[+-]?nan$"
POS_INF_PATTERN = r"^(?i)\+?infinity$"
NEG_INF_PATTERN = r"^(?i)-infinity$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (blanks, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_double(c: Column | str, allow_special: bool = True) -> Column:
    """Parse number text into a double, or null when it is not a number.

    After trimming white space the text must be an optional sign, digits with
    an optional '.' fraction and optional exponent. ``NaN`` and ``Infinity``
    (any case, optionally signed) give NaN and signed infinity unless
    ``allow_special`` is false, in which case they give null. Decimal commas,
    empty text and words give null.
    """
    t = strip_ws(c)
    out = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    if allow_special:
        out = (
            out.when(t.rlike(NAN_PATTERN), F.lit(float("nan")))
            .when(t.rlike(POS_INF_PATTERN), F.lit(float("inf")))
            .when(t.rlike(NEG_INF_PATTERN), F.lit(float("-inf")))
        )
    return out


def finite_or_null(c: Column | str) -> Column:
    """Null out NaN and infinite doubles."""
    x = _col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def parse_int(c: Column | str, type_name: str = "int") -> Column:
    """Parse integer text: trimmed, optional sign and digits, within the type's range; else null."""
    t = strip_ws(c)
    return F.when(t.rlike(INTEGER_PATTERN), F.regexp_replace(t, r"^\+", "").try_cast(type_name))


def whole_number(c: Column | str, type_name: str = "int") -> Column:
    """Keep a parsed double only when it is a whole value that fits ``type_name``."""
    x = _col(c)
    bounds = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}[type_name]
    ok = (~F.isnan(x)) & (x == F.floor(x)) & (x >= F.lit(float(bounds[0]))) & (x < F.lit(float(bounds[1] + 1)))
    return F.when(ok, x.cast(type_name))


def parse_iso_timestamp(c: Column | str) -> Column:
    """'yyyy-MM-dd', 'yyyy-MM-dd HH:mm:ss' or with 'T', up to six fraction digits, as TIMESTAMP_NTZ."""
    t = _col(c)
    ok = t.rlike(ISO_TIMESTAMP_PATTERN) | t.rlike(ISO_DATE_PATTERN)
    return F.when(ok, t.try_cast("timestamp_ntz"))


def parse_iso_date(c: Column | str) -> Column:
    """'yyyy-MM-dd' text as a DATE, else null."""
    t = _col(c)
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))


def canonical_store(c: Column | str) -> Column:
    """Store code trimmed, upper-cased, with '-' inserted after 'ST' when missing."""
    return F.regexp_replace(F.upper(strip_ws(c)), "^ST(?!-)", "ST-")


def canonical_label(c: Column | str) -> Column:
    """Label text trimmed and lower-cased; empty text becomes null."""
    t = F.lower(strip_ws(c))
    return F.when(t != "", t)
