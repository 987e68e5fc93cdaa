"""Free-text country values to the two-letter codes the stress lookup is keyed by."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from hydrorank.functions.text import col_of, strip_ws

# Country names and aliases (trimmed, upper case) and the two-letter code each
# stands for.  These values must match the established lookup exactly.
COUNTRY_ALIASES: dict[str, str] = {
    "UNITED STATES": "US", "UNITED STATES OF AMERICA": "US", "USA": "US", "U.S.": "US",
    "UNITED KINGDOM": "GB", "GREAT BRITAIN": "GB", "UK": "GB",
    "SOUTH KOREA": "KR", "KOREA, REPUBLIC OF": "KR", "KOREA": "KR",
    "NORTH KOREA": "KP", "RUSSIA": "RU", "RUSSIAN FEDERATION": "RU",
    "CZECH REPUBLIC": "CZ", "VIET NAM": "VN", "VIETNAM": "VN",
    "TAIWAN": "TW", "REPUBLIC OF CHINA": "TW",
    "HONG KONG": "HK", "MACAU": "MO", "CHINA": "CN",
    "IVORY COAST": "CI", "COTE D'IVOIRE": "CI", "CÔTE D'IVOIRE": "CI",
    "TURKIYE": "TR", "TURKEY": "TR", "UAE": "AE", "UNITED ARAB EMIRATES": "AE",
    "SAUDI ARABIA": "SA", "JAPAN": "JP", "CANADA": "CA", "FRANCE": "FR", "GERMANY": "DE",
    "SPAIN": "ES", "ITALY": "IT", "NETHERLANDS": "NL", "BELGIUM": "BE", "SWEDEN": "SE",
    "NORWAY": "NO", "DENMARK": "DK", "FINLAND": "FI", "SWITZERLAND": "CH", "AUSTRALIA": "AU",
    "NEW ZEALAND": "NZ", "MEXICO": "MX", "BRAZIL": "BR", "ARGENTINA": "AR", "CHILE": "CL",
    "SOUTH AFRICA": "ZA", "INDIA": "IN", "INDONESIA": "ID", "MALAYSIA": "MY", "SINGAPORE": "SG",
    "THAILAND": "TH", "PHILIPPINES": "PH", "POLAND": "PL", "AUSTRIA": "AT", "IRELAND": "IE",
    "PORTUGAL": "PT", "GREECE": "GR", "HUNGARY": "HU", "ROMANIA": "RO", "BULGARIA": "BG",
    "CROATIA": "HR", "SLOVENIA": "SI", "SLOVAKIA": "SK", "LUXEMBOURG": "LU", "ISRAEL": "IL",
    "EGYPT": "EG", "MOROCCO": "MA", "TUNISIA": "TN", "COLOMBIA": "CO", "PERU": "PE",
    "URUGUAY": "UY", "PARAGUAY": "PY",
}


def _alias_map() -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(COUNTRY_ALIASES.items())])


def normalize_country(c, strict: bool = False) -> Column:
    """Two-letter country code of a free-text country value.

    Lenient (default): null gives ``''``; the trimmed upper-cased text passes
    when it is two letters (so ``UK`` stays ``UK``); else its alias; else its
    first two characters (``BERMUDA`` gives ``BE``).

    Strict: null and empty give NULL, ``UK`` gives ``GB``, two letters pass,
    else the alias, else NULL.
    """
    raw = col_of(c)
    s = F.upper(strip_ws(raw))
    alias = F.try_element_at(_alias_map(), s)
    two_letters = s.rlike(r"^\p{L}{2}$")
    if strict:
        return (F.when(raw.isNull() | (s == ""), F.lit(None).cast("string"))
                .when(s == "UK", F.lit("GB"))
                .when(two_letters, s)
                .otherwise(alias))
    return (F.when(raw.isNull(), F.lit(""))
            .when(two_letters, s)
            .otherwise(F.coalesce(alias, F.substring(s, 1, 2))))
