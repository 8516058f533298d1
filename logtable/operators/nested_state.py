"""Two-level keyed state: outer key -> inner key -> value.

State is kept in long form, one row per (outer_key, inner_key), so a very
large outer key spreads over many rows and tasks; it is folded into a map only
for output. Updates are ordered by explicit columns (``seq`` and the item's
position in its list); a later update of a pair wins and a null value is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtable.functions.text import json_string, sorted_map_json
from logtable.operators.changelog import latest_by

UPDATE_ORDER = ("seq", "pos")


def explode_bulk_updates(updates: DataFrame, items: str = "persons", outer: str = "outer_key",
                         item_key: str = "id", item_value: str = "attributes") -> DataFrame:
    """Single updates ``(outer_key, inner_key, value, seq, pos)`` from bulk list
    updates; null items and null ids are skipped, rows without an outer key too."""
    u = updates.where(F.col(outer).isNotNull())
    e = u.select(F.col(outer).alias("outer_key"), "seq", F.posexplode(items).alias("pos", "_item"))
    e = e.where(F.col("_item").isNotNull() & F.col(f"_item.{item_key}").isNotNull())
    return e.select("outer_key", F.col(f"_item.{item_key}").alias("inner_key"),
                    F.col(f"_item.{item_value}").alias("value"), "seq", "pos")


def apply_single_updates(single: DataFrame) -> DataFrame:
    """Final value of every (outer_key, inner_key) pair ever set."""
    return latest_by(single, ["outer_key", "inner_key"], UPDATE_ORDER, ["value"]).select(
        "outer_key", "inner_key", "value")


def outer_keys(updates: DataFrame, outer: str = "outer_key") -> DataFrame:
    """Every outer key an update names, even with an empty or null list."""
    return updates.where(F.col(outer).isNotNull()).select(F.col(outer).alias("outer_key")).distinct()


def fold_to_maps(entries: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per outer key with its entries as a map (empty when none)."""
    maps = entries.groupBy("outer_key").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("inner_key", "value")))).alias("persons"))
    j = keys.join(maps, "outer_key", "left")
    empty = F.create_map().cast("map<string,string>")
    return j.select("outer_key", F.coalesce(F.col("persons"), empty).alias("persons"))


def with_markers(updates: DataFrame, single: DataFrame) -> DataFrame:
    """Single updates plus one marker row (inner key null) per bulk update, so
    an outer key exists even when its lists are empty or null."""
    markers = updates.where(F.col("outer_key").isNotNull()).select(
        "outer_key", F.lit(None).cast("string").alias("inner_key"), F.lit(None).cast("string").alias("value"),
        "seq", F.lit(-1).alias("pos"))
    return single.select("outer_key", "inner_key", "value", "seq", "pos").unionByName(markers)


def fold_entries(entries: DataFrame) -> DataFrame:
    """One row per outer key with its entries as a map; marker rows (inner
    key null) add the key without an entry. No join is needed."""
    entry = F.when(F.col("inner_key").isNotNull(), F.struct("inner_key", "value"))
    return entries.groupBy("outer_key").agg(
        F.map_from_entries(F.array_sort(F.collect_list(entry))).cast("map<string,string>").alias("persons"))


def export_payloads(maps: DataFrame, value: str = "persons") -> DataFrame:
    """``{"<outer_key>":{...}}`` per outer key, inner entries sorted by key."""
    payload = F.concat(F.lit("{"), json_string(F.col("outer_key")), F.lit(":"),
                       sorted_map_json(F.col(value)), F.lit("}"))
    return maps.select("outer_key", payload.alias("payload"))
