"""Text cleaning and number parsing as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode white space, no-break spaces included.
_EDGE_SPACE = r"(?U)^\s+|\s+\z"
# Casting alone would also take Java's number suffixes and hexadecimal floats.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (tabs and new lines too, unlike ``trim``)."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def finite(c) -> Column:
    """NULL for NaN and +-infinity, the value otherwise."""
    v = col_of(c)
    return F.when(F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(v)


def to_double(c) -> Column:
    """Text or number to a finite double; junk, empty, NaN and +-inf become NULL."""
    text = strip_ws(col_of(c).cast("string"))
    return finite(F.when(text.rlike(_DECIMAL), text).try_cast("double"))


def empty_to_null(c) -> Column:
    """Strip white space; empty text and the literal ``None`` become NULL."""
    s = strip_ws(c)
    return F.when((s == "") | (s == "None"), F.lit(None).cast("string")).otherwise(s)


def upper_key(c) -> Column:
    """Trimmed upper-case text, used for region keys."""
    return F.upper(strip_ws(c))


def region_key(c) -> Column:
    """Region key: trimmed and upper-cased; null or empty means country-wide (``ANY``)."""
    r = upper_key(c)
    return F.when(r.isNull() | (r == ""), F.lit("ANY")).otherwise(r)
