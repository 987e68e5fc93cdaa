"""Fragments shared by the reference SQL (DuckDB dialect) that states what some jobs return."""

from __future__ import annotations

from hydrorank.functions.country import COUNTRY_ALIASES


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


ALIASES_CTE = "country_aliases(name, code) AS (VALUES " + ", ".join(
    f"({_quote(k)}, {_quote(v)})" for k, v in COUNTRY_ALIASES.items()) + ")"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def iso2(expr: str) -> str:
    """Lenient two-letter code of a country text (see ``normalize_country``)."""
    s = f"upper({strip(expr)})"
    return (f"(CASE WHEN {expr} IS NULL THEN '' WHEN regexp_matches({s}, '^\\p{{L}}{{2}}$') THEN {s} "
            f"ELSE coalesce((SELECT code FROM country_aliases WHERE name = {s}), substr({s}, 1, 2)) END)")


def region(expr: str) -> str:
    s = f"upper({strip(expr)})"
    return f"(CASE WHEN {expr} IS NULL OR {s} = '' THEN 'ANY' ELSE {s} END)"


def number(expr: str) -> str:
    """Text to a finite double, else NULL."""
    v = f"TRY_CAST({strip(expr)} AS DOUBLE)"
    return f"(CASE WHEN isfinite({v}) THEN {v} END)"


def text_or_null(expr: str) -> str:
    """Stripped text; empty and the literal ``None`` become NULL."""
    s = strip(expr)
    return f"(CASE WHEN {s} = '' OR {s} = 'None' THEN NULL ELSE {s} END)"


def iso2_strict(expr: str) -> str:
    """Strict two-letter code: UK is GB, unknown names, null and empty are NULL."""
    s = f"upper({strip(expr)})"
    return (f"(CASE WHEN {expr} IS NULL OR {s} = '' THEN NULL WHEN {s} = 'UK' THEN 'GB' "
            f"WHEN regexp_matches({s}, '^\\p{{L}}{{2}}$') THEN {s} "
            f"ELSE (SELECT code FROM country_aliases WHERE name = {s}) END)")
