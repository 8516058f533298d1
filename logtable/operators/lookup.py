"""Re-keying by a JSON field and dictionary lookups.

Spark picks each join by the size in bytes of the dictionary or provider table:
a small one is broadcast, a large one is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtable.functions.json import literal_members, number_text, scalar_text, with_members

DEFAULT_LOOKUP_VALUE = "defaultLookupValue"


def with_derived_key(records: DataFrame, value: Column | str, field: str,
                     out: str = "derived_key") -> DataFrame:
    """Add ``out``, the key a record moves to: the text of top-level member ``field``.

    A string gives its text, true/false/null their names, an integer its
    digits (however many), another number its shortest decimal (1.50 -> 1.5); an object or
    array, a missing member, or a value that is not a strict, complete JSON
    object gives the empty string.
    """
    j = with_members(records, value, [field], prefix="_dk_")
    v, kind = F.col(f"_dk_{field}"), F.col(f"_dk_{field}_kind")
    text = F.col(value) if isinstance(value, str) else value
    number = number_text(literal_members(text, [field])[field])  # read again only for numbers
    key = F.when(F.col("_dk_ok"), scalar_text(v, kind, number)).otherwise(F.lit(""))
    return j.withColumn(out, key).drop("_dk_ok", f"_dk_{field}", f"_dk_{field}_kind")


def unique_dictionary(dim: DataFrame, key: str, value: str) -> DataFrame:
    """One entry per key (a map holds one value per key); an entry holding
    null stays null. Repeated keys keep their smallest value."""
    return dim.groupBy(key).agg(F.min(value).alias(value))


def lookup_with_default(records: DataFrame, dictionary: DataFrame, on: str, out: str,
                        dict_key: str = "lookup_key", dict_value: str = "lookup_value",
                        default: str = DEFAULT_LOOKUP_VALUE) -> DataFrame:
    """Add ``out``: the dictionary value for column ``on`` (exact text), or
    ``default`` when the dictionary has no such key. A null entry stays null,
    which is why a match flag and not ``coalesce`` decides."""
    d = unique_dictionary(dictionary.select(dict_key, dict_value), dict_key, dict_value)
    d = d.select(F.col(dict_key).alias("_lk"), F.col(dict_value).alias("_lv"), F.lit(True).alias("_hit"))
    j = records.join(d, records[on] == d["_lk"], "left")
    return j.withColumn(out, F.when(F.col("_hit"), F.col("_lv")).otherwise(F.lit(default))).drop("_lk", "_lv", "_hit")


def provider_lookup(records: DataFrame, provider: DataFrame, on: str,
                    provider_key: str = "symbol", provider_value: str = "payload") -> DataFrame:
    """Ask a provider table by column ``on``: adds ``payload`` (null when the
    provider has no answer) and ``provider_hit`` (true when it has a row, even
    with a null payload)."""
    p = unique_dictionary(provider.select(provider_key, provider_value), provider_key, provider_value)
    p = p.select(F.col(provider_key).alias("_pk"), F.col(provider_value).alias("payload"),
                 F.lit(True).alias("_hit"))
    j = records.join(p, records[on] == p["_pk"], "left")
    return j.withColumn("provider_hit", F.coalesce(F.col("_hit"), F.lit(False))).drop("_pk", "_hit")
