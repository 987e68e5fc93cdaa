"""Ticker symbol rules for the vendor request list and the universe."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hydrorank.functions.text import col_of


def well_formed_symbol(c) -> Column:
    """True for 1-12 characters of letters, digits, '.' and '-' that are not a
    preferred, warrant or unit line.

    Rejected, ignoring case: a leading '-', containing ``-P-``, ``.WT`` or ``.PR``,
    ending ``-U``, ``-W``, ``-WS`` or ``-WT``.  The character class already rules
    out white space, '/', '^', '=' and '$', and padded symbols fail because the
    test runs before any trimming.  NULL counts as failing.
    """
    s = col_of(c)
    ok = (s.rlike(r"^[A-Za-z0-9.\-]{1,12}\z")
          & ~s.startswith("-")
          & ~s.rlike(r"(?i)(-P-|\.WT|\.PR)")
          & ~s.rlike(r"(?i)(-U|-W|-WS|-WT)\z"))
    return F.coalesce(ok, F.lit(False))
