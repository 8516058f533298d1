"""Strict JSON members of payload text, as Spark column expressions.

A payload counts as a JSON object only if it is strict, complete JSON (double
quotes, no NaN, no leading zeros, no comments, nothing after the closing brace)
whose top level is an object. Members are parsed into variants, so one parse
tells both the member's JSON kind and its value; a repeated member name takes
its last value. Everything runs inside Spark's JSON reader; the session needs
``logtable.session.configure`` so repeated names inside nested members parse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

STRICT_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}


def is_complete(text: Column) -> Column:
    """Whether ``text`` is one complete JSON value with nothing after it.

    JSON readers stop after the first value. Here the text is read as the first
    element of an array whose second is a hash of the text; anything left over
    breaks the array or moves the hash.
    """
    mark = F.xxhash64(text).cast("string")
    read = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    return F.coalesce(F.try_variant_get(read, "$[1]", "string") == mark, F.lit(False))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_object(text: Column | str, members: Sequence[str]) -> Column:
    """Parse ``text`` as a JSON object, keeping ``members`` as variants.

    Returns Spark's parse struct: one variant field per member name (SQL null
    when absent, a variant null for JSON null) and the corrupt-record text.
    Use :func:`with_members` to add the members as columns of a DataFrame;
    it evaluates the parse once per row.
    """
    schema = T.StructType([T.StructField(m, T.VariantType()) for m in members]
                          + [T.StructField(CORRUPT, T.StringType())])
    return F.from_json(_c(text), schema, STRICT_OPTIONS)


def with_members(df: DataFrame, text: Column | str, members: Sequence[str],
                 prefix: str = "j_") -> DataFrame:
    """Add ``{prefix}ok`` and, per member, ``{prefix}{m}`` (variant) and
    ``{prefix}{m}_kind`` (see :func:`json_kind`).

    ``ok`` is true exactly when the text is a strict, complete JSON object;
    members of a text that is not ``ok`` are null. Each step is its own
    projection so the parse and the kinds are computed once per row.
    """
    t = _c(text)
    # The parse runs as a one-row generator: filters on its output cannot be
    # pushed below it, so a later filter on a member never inlines (and
    # repeats) the JSON parse, nor moves it ahead of the scan's spreading.
    once = F.inline(F.array(F.struct(parse_object(t, members).alias(f"{prefix}_parsed"),
                                     is_complete(t).alias(f"{prefix}_ends"))))
    parsed = df.select("*", once)
    p = F.col(f"{prefix}_parsed")
    ok = F.coalesce(p.isNotNull() & p[CORRUPT].isNull() & F.col(f"{prefix}_ends"), F.lit(False))
    out = parsed.select("*", ok.alias(f"{prefix}ok"))
    out = out.select("*", *[F.when(F.col(f"{prefix}ok"), p[m]).alias(f"{prefix}{m}") for m in members])
    out = out.select("*", *[json_kind(F.col(f"{prefix}{m}")).alias(f"{prefix}{m}_kind") for m in members])
    return out.drop(f"{prefix}_parsed", f"{prefix}_ends")


# Variant type names (the head of ``schema_of_variant``) and their JSON kinds;
# a JSON null is VOID.
_KINDS = {
    "STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array",
    "BIGINT": "number", "INT": "number", "SMALLINT": "number", "TINYINT": "number",
    "DECIMAL": "number", "DOUBLE": "number", "FLOAT": "number",
}
def _kind_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in _KINDS.items() for x in kv])


def json_kind(v: Column) -> Column:
    """JSON kind of a variant: string, number, boolean, null, object or array.

    SQL null for a missing member. ``v`` is referenced once, so the expression
    stays small wherever the optimizer substitutes it.
    """
    head = F.regexp_extract(F.schema_of_variant(v), r"^[A-Z]+", 0)
    return F.try_element_at(_kind_map(), head)


# Integers are stored as BIGINT, or as DECIMAL(p,0) with p >= 19 once they
# leave the 64-bit range; a shorter DECIMAL(p,0) comes from text like 2.0.
_INTEGER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\((19|[2-9][0-9]),0\))$"


def _is_integer_literal(v: Column) -> Column:
    return F.schema_of_variant(v).rlike(_INTEGER_TYPES)


def plain_decimal(text: Column) -> Column:
    """A double's shortest text (as Spark casts it) without an exponent:
    ``1.0E7`` -> ``10000000.0``, ``1.25E-5`` -> ``0.0000125``; other texts,
    including NaN and Infinity, are unchanged."""
    sci = text.rlike(r"^-?[0-9]\.[0-9]+E-?[0-9]+$")
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    lead = F.regexp_extract(text, r"^-?([0-9])\.", 1)
    frac = F.regexp_extract(text, r"\.([0-9]+)E", 1)
    digits = F.concat(lead, F.when(frac == "0", F.lit("")).otherwise(frac))
    exp = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).cast("int")
    n = F.length(digits)
    point = exp + F.lit(1)  # digits before the decimal point
    big = F.when(n <= point, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0"))).otherwise(
        F.concat(digits.substr(F.lit(1), point), F.lit("."), digits.substr(point + 1, n - point)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    return F.when(sci, F.concat(sign, F.when(exp >= 0, big).otherwise(small))).otherwise(text)


def number_text(literal: Column) -> Column:
    """Text of a JSON number, given as it is written: an integer's digits,
    however many; otherwise the shortest decimal of the double, with a fractional
    digit (1.50 -> 1.5, 1e3 -> 1000.0, 1e7 -> 10000000.0). A number beyond the
    range of doubles stays as written."""
    text = plain_decimal(literal.try_cast("double").cast("string"))
    return (F.when(literal.rlike(r"^-?[0-9]+\z"), F.when(literal == "-0", "0").otherwise(literal))
            .when(text.endswith("Infinity"), literal).otherwise(text))


def scalar_text(v: Column, kind: Column, number: Column, missing: str | None = "",
                container: str | None = "") -> Column:
    """Text of a member the way a JSON tree's ``asText`` gives it.

    A string gives its text, true/false/null their names, a number the text
    ``number``; an object or array gives ``container`` and a missing
    member ``missing``. ``kind`` is the member's :func:`json_kind` column.
    """
    return (F.when(kind.isNull(), F.lit(missing))
            .when(kind == "null", "null")
            .when(kind == "string", F.variant_get(v, "$", "string"))
            .when(kind == "boolean", F.variant_get(v, "$", "boolean").cast("string"))
            .when(kind == "number", number)
            .otherwise(F.lit(container)))


def string_member(v: Column, kind: Column) -> Column:
    """The member's text when it is a JSON string, else null."""
    return F.when(kind == "string", F.variant_get(v, "$", "string"))


def integer_member(v: Column, kind: Column, type_name: str = "bigint") -> Column:
    """The member as an integer when it is a JSON integer in range, else null."""
    return F.when((kind == "number") & _is_integer_literal(v), F.try_variant_get(v, "$", type_name))


def number_member(v: Column, kind: Column) -> Column:
    """The member as a double when it is a JSON number, else null."""
    return F.when(kind == "number", F.try_variant_get(v, "$", "double"))


def field_of(obj: Column, name: str) -> Column:
    """A field of a JSON object held in a variant (SQL null when absent)."""
    return F.try_variant_get(obj, "$." + _path_key(name), "variant")


# Up to and including the next number outside strings: what precedes it, and the number.
NEXT_NUMBER = r'\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'


def literal_members(text: Column, members: Sequence[str]) -> Column:
    """Members of a strict JSON object as text, numbers as they are written (1.50, 1e3)."""
    schema = T.StructType([T.StructField(m, T.StringType()) for m in members])
    return F.from_json(F.regexp_replace(text, NEXT_NUMBER, '$1"$2"'), schema, STRICT_OPTIONS)


def _path_key(name: str) -> str:
    if name.isidentifier():
        return name
    return "['" + name.replace("'", "\\'") + "']"


# Decimal number text: optional sign, digits, optional fraction and exponent.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def decimal_value(v: Column, kind: Column) -> Column:
    """A JSON number, or a JSON string whose whole text is a decimal number, as a
    finite double; null otherwise (NaN and infinities included)."""
    s = F.variant_get(v, "$", "string")
    x = (F.when(kind == "number", F.try_variant_get(v, "$", "double"))
         .when((kind == "string") & s.rlike(DECIMAL_TEXT), s.try_cast("double")))
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)
