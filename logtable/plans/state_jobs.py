"""Jobs over person list updates: two-level attribute state and its export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtable.operators import nested_state as ns
from logtable.session import configure
from logtable.sources.records import read_table

PERSON_UPDATES = "person_updates"


# Reference SQL (DuckDB): list items in (seq, position) order, the last write per pair wins.
ATTRIBUTE_UPSERT_SQL = """
WITH e AS (SELECT outer_key, seq, persons, unnest(range(1, len(persons) + 1)) AS pos
           FROM person_updates WHERE outer_key IS NOT NULL AND persons IS NOT NULL),
k AS (SELECT outer_key, persons[pos].id AS inner_key, persons[pos].attributes AS value, seq, pos
      FROM e WHERE persons[pos] IS NOT NULL AND persons[pos].id IS NOT NULL)
SELECT outer_key, inner_key, value
FROM (SELECT *, row_number() OVER (PARTITION BY outer_key, inner_key ORDER BY seq DESC, pos DESC) AS rn FROM k)
WHERE rn = 1
"""


def _updates(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base, PERSON_UPDATES)


def attribute_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Final value of every (outer_key, inner_key) set by single updates taken
    from the list items, in (seq, position) order."""
    return ns.apply_single_updates(ns.explode_bulk_updates(_updates(spark, base)))


def person_state(updates: DataFrame) -> DataFrame:
    """Per outer key, the map of inner key to latest value: one aggregate per
    (outer, inner) pair, then one fold per outer key."""
    rows = ns.with_markers(updates, ns.explode_bulk_updates(updates))
    return ns.fold_entries(ns.apply_single_updates(rows))


def person_attribute_store(spark: SparkSession, base: str) -> DataFrame:
    """Per group, the map of person id to latest attributes, merged from bulk updates."""
    return person_state(_updates(spark, base))


def nested_map_export(spark: SparkSession, base: str) -> DataFrame:
    """One JSON message per group holding its nested person map."""
    return ns.export_payloads(person_state(_updates(spark, base)))
