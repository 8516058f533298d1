"""Text rewrites and outbound message formats as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtable.functions.json import plain_decimal


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def escape_quotes(text: Column | str) -> Column:
    """Every apostrophe becomes a double quote, then every double quote
    (including those just made) becomes backslash-quote. Lossy on purpose:
    backslashes stay as they are and a second pass escapes again."""
    t = F.translate(_c(text), "'", '"')
    return F.replace(t, F.lit('"'), F.lit('\\"'))


def contains_token(text: Column | str, token: str) -> Column:
    """Case-sensitive substring test with no word boundaries; null for null text."""
    return _c(text).contains(token)


def contains_any_lower(text: Column | str, keywords: Sequence[str]) -> Column:
    """True if the lower-cased text contains any keyword (no word boundaries).

    Lower-casing follows the Unicode mapping without locale rules.
    """
    low = F.lower(_c(text))
    out = F.lit(False)
    for k in keywords:
        out = out | low.contains(k.lower())
    return out


def cents_text(price: Column | str) -> Column:
    """A price rounded to cents the way the producer does, as text.

    ``floor(x * 100 + 0.5) / 100`` in doubles (ties go up, so 1.005 stays 1.0
    because its double is just below), printed as the shortest decimal that
    reads back as the same double, with a fractional digit (5 -> 5.0).
    """
    x = _c(price)
    cents = x * F.lit(100.0) + F.lit(0.5)
    # From 2^53 on doubles are whole numbers, and floor() would be capped at the largest long.
    whole = F.when(F.abs(cents) < 2.0 ** 53, F.floor(cents).cast("double")).otherwise(cents)
    return plain_decimal((whole / F.lit(100.0)).cast("string"))


def price_message(symbol: Column | str, price: Column | str) -> Column:
    """The outbound tick ``{"symbol": "S", "price": "P"}`` with P from :func:`cents_text`."""
    return F.concat(F.lit('{"symbol": "'), _c(symbol), F.lit('", "price": "'),
                    cents_text(price), F.lit('"}'))


def json_string(text: Column | str) -> Column:
    """``text`` as a JSON string literal: quote, backslash and control
    characters escaped, everything else as itself; null gives ``null``."""
    return F.coalesce(F.to_json(F.array(_c(text))).substr(F.lit(2), F.length(F.to_json(F.array(_c(text)))) - 2),
                      F.lit("null"))


def sorted_map_json(m: Column | str) -> Column:
    """A map of strings as a JSON object with entries sorted by key in code
    point order and no spaces; a null entry is written as null, an empty map
    as ``{}`` and a null map as the text ``null``."""
    mc = _c(m)
    ordered = F.map_from_entries(F.array_sort(F.map_entries(mc)))
    return F.coalesce(F.to_json(ordered), F.lit("null"))
