"""Column expressions over texts that several operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = "[\\x20\\x09-\\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def strip_spaces(text: Column) -> Column:
    """``text`` without ASCII white space at both ends."""
    return F.btrim(text, F.lit(SPACES))


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it is."""
    return F.when(F.char_length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def once(value: Column, fields) -> Column:
    """A generator of one row: the struct that ``fields`` makes of ``value``.

    The value is computed once however often the fields use it.
    """
    return F.inline(F.transform(F.array(value), fields))
