"""Parsing landed vendor JSON payloads with native JSON expressions.

Two vendor shapes are landed: ``overview`` (keys ``Symbol, Sector, Country,
PriceToBookRatio, ...``; numbers as JSON strings, missing as ``None``) and
``quote_info`` (keys ``symbol, sector, country, priceToBook, returnOnEquity,
profitMargins, ...``; numbers as JSON numbers).  Key lookups are case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hydrorank.functions.text import col_of, empty_to_null, strip_ws, to_double

VENDOR_ERROR_KEYS = ("Note", "Error Message")


def payload_keys(c) -> Column:
    """Top-level keys of a JSON object; NULL when the text is not exactly one JSON object.

    Reading keys alone tolerates single quotes and text after the object, so the
    text must also parse strictly as the only element of an array.  An object may repeat a key.
    """
    wrapped = F.concat(F.lit("["), col_of(c), F.lit("]"))
    elements = F.from_json(wrapped, "array<string>", {"allowSingleQuotes": "false"})
    return F.when(F.size(elements) == 1, F.json_object_keys(col_of(c)))


def payload_reason(c) -> Column:
    """Why a payload is unusable: ``missing``, ``malformed``, ``vendor_error``; NULL when usable."""
    p = col_of(c)
    keys = payload_keys(p)
    has_error_key = F.exists(keys, lambda k: k.isin(*VENDOR_ERROR_KEYS))
    return (F.when(p.isNull() | (strip_ws(p) == ""), F.lit("missing"))
            .when(keys.isNull(), F.lit("malformed"))
            .when(has_error_key, F.lit("vendor_error")))


def is_usable(c) -> Column:
    """A payload is usable when it is a JSON object with no vendor error key."""
    return payload_reason(c).isNull()


def json_field(c, key: str) -> Column:
    """Text of a top-level JSON field (numbers as written); NULL when absent or JSON null."""
    return F.get_json_object(col_of(c), f"$['{key}']")


def profile_sector(c) -> Column:
    """Sector of either shape, trimmed; NULL when absent, null, empty or ``None``."""
    return F.coalesce(empty_to_null(json_field(c, "Sector")), empty_to_null(json_field(c, "sector")))


def profile_country(c) -> Column:
    """Country of either shape, trimmed and upper-cased; NULL when absent, null, empty or ``None``."""
    return F.upper(F.coalesce(empty_to_null(json_field(c, "Country")),
                              empty_to_null(json_field(c, "country"))))


def quote_number(c, key: str) -> Column:
    """A numeric quote field as a finite double; text junk and non-finite values become NULL."""
    return to_double(strip_ws(json_field(c, key)))


# Top-level fields read from either payload shape.
PAYLOAD_FIELDS = ("Sector", "sector", "Country", "country", "priceToBook", "returnOnEquity", "profitMargins")


def parse_payloads(payloads):
    """Parse each payload once: usability reason, cleaned sector and country, and
    numeric quote fields, next to the landing columns (the JSON text is dropped).

    ``json_object_keys`` and one ``json_tuple`` read the text twice in total,
    instead of once per extracted field.
    """
    names = [f"_f{i}" for i in range(len(PAYLOAD_FIELDS))]  # field names differ only by case
    keep = [c for c in payloads.columns if c != "payload"]
    raw = payloads.select(*keep, F.col("payload"), F.json_tuple(F.col("payload"), *PAYLOAD_FIELDS)) \
        .toDF(*keep, "payload", *names)
    f = {k: F.col(n) for k, n in zip(PAYLOAD_FIELDS, names)}
    return raw.select(
        *keep,
        payload_reason("payload").alias("reason"),
        F.coalesce(empty_to_null(f["Sector"]), empty_to_null(f["sector"])).alias("sector"),
        F.upper(F.coalesce(empty_to_null(f["Country"]), empty_to_null(f["country"]))).alias("country"),
        to_double(f["priceToBook"]).alias("pb"),
        to_double(f["returnOnEquity"]).alias("roe"),
        to_double(f["profitMargins"]).alias("profit_margin"))
