"""Upsert tables on plain Parquet, fed by micro-batches and readable while they grow.

A table is a folder. Each micro-batch adds one run of changed rows (deletes as
rows flagged ``deleted``). When a level holds ``FANOUT`` runs they are merged
into one run of the next level, keeping the newest row per key, so that the cost
of reading follows the keys and not the length of the history.

Which runs make up the table is written to a new version file after each batch.
Readers resolve the newest version when they ask, and keep reading its files
whatever comes after it: nothing is overwritten or removed. Folders that no
version in use names any more can be deleted by whoever owns the storage.

A version also names the last batch of every writer, so a batch that is
replayed after a failure adds nothing. A table takes one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtable.operators.changelog import latest_by
from logtable.sinks import files

DELETED = "deleted"
FANOUT = 4
PER_FOLDER = 200  # version files, so that finding the newest one stays cheap


def _versions(path: str) -> str:
    return f"{path.rstrip('/')}/versions"


def latest_version(spark: SparkSession, path: str) -> dict:
    """What the newest version of the table at ``path`` says; empty if there is none."""
    for folder in reversed(files.names(spark, _versions(path))):
        for name in reversed(files.names(spark, f"{_versions(path)}/{folder}")):
            return json.loads(files.read_text(spark, f"{_versions(path)}/{folder}/{name}"))
    return {}


def _commit(spark: SparkSession, path: str, version: dict) -> None:
    n = version["version"]
    files.write_text(spark, f"{_versions(path)}/{n // PER_FOLDER:09d}/{n % PER_FOLDER:03d}", json.dumps(version))


def create_table(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], order: Sequence[str]) -> None:
    """Make an empty table, unless ``path`` holds one. ``schema`` has keys, order columns, ``deleted`` and more."""
    if not latest_version(spark, path):
        _commit(spark, path, {"version": 0, "keys": list(keys), "order": list(order), "schema": schema.json(), "runs": [], "batches": {}})


def _newest(rows: DataFrame, version: dict) -> DataFrame:
    keys, order = version["keys"], version["order"]
    return latest_by(rows, keys, order, [c for c in rows.columns if c not in keys + order]).select(rows.columns)


def _rows(spark: SparkSession, path: str, version: dict, runs: list[dict]) -> DataFrame:
    reader = spark.read.schema(T.StructType.fromJson(json.loads(version["schema"])))
    if not runs:
        return spark.createDataFrame([], T.StructType.fromJson(json.loads(version["schema"])))
    return reader.parquet(*[f"{path.rstrip('/')}/{run['folder']}" for run in runs])


def write_batch(updates: DataFrame, path: str, batch_id: int, writer: str = "", name: str | None = None) -> bool:
    """Add one micro-batch of changed rows to a table made by :func:`create_table`.

    Batches of one ``writer`` count up; one that the table already has is
    skipped, and the answer is False. Rows must come from a source that remembers
    the newest row of each key, deletes included, as streaming state does: merging
    forgets deletes once no older row is left. With ``name``, the catalog's view
    of that name then shows the new version.
    """
    spark, root = updates.sparkSession, path.rstrip("/")
    version = latest_version(spark, path)
    if batch_id <= version["batches"].get(writer, -1):
        return False
    columns = T.StructType.fromJson(json.loads(version["schema"])).names

    def run(rows: DataFrame, level: int) -> dict:
        folder = f"runs/level-{level}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{root}/{folder}")
        return {"folder": folder, "level": level}

    runs, level = [*version["runs"], run(updates.select(columns), 0)], 0
    while len(full := [r for r in runs if r["level"] == level]) >= FANOUT:
        rest = [r for r in runs if r["level"] != level]
        merged = _newest(_rows(spark, path, version, full), version)
        if not any(r["level"] > level for r in rest):  # no older row is left that a delete must hide
            merged = merged.where(~F.col(DELETED))
        runs, level = [*rest, run(merged, level + 1)], level + 1
    _commit(spark, path, version | {"version": version["version"] + 1, "runs": runs, "batches": version["batches"] | {writer: batch_id}})
    if name:
        publish_name(spark, path, name)
    return True


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The table's contents as of now: the newest row per key, without deletes."""
    version = latest_version(spark, path)
    if not version:
        raise FileNotFoundError(f"no upsert table at {path}")
    return _newest(_rows(spark, path, version, version["runs"]), version).where(~F.col(DELETED)).drop(DELETED)


def compact(spark: SparkSession, path: str, target: str) -> None:
    """Write the contents of the table at ``path`` as a new table of one run at ``target``."""
    version = latest_version(spark, path)
    create_table(spark, target, T.StructType.fromJson(json.loads(version["schema"])), version["keys"], version["order"])
    write_batch(read_table(spark, path).withColumn(DELETED, F.lit(False)), target, 0)


def publish_name(spark: SparkSession, path: str, name: str) -> None:
    """Let the catalog's view ``name`` show the table's newest version.

    The view is replaced in one step. Every session that shares the catalog (with
    a metastore, every application) reads it by name; queries that have begun go
    on with the version they started from.
    """
    version = latest_version(spark, path)
    keys, order = version["keys"], version["order"]
    rest = [c for c in T.StructType.fromJson(json.loads(version["schema"])).names if c not in keys + order]

    def quoted(columns: list[str], prefix: str = "") -> str:
        return ", ".join(f"{prefix}`{c}`" for c in columns)

    runs = " UNION ALL ".join(f"SELECT {quoted(keys + order + rest)} FROM parquet.`{path.rstrip('/')}/{run['folder']}`" for run in version["runs"])
    shown = quoted([c for c in order + rest if c != DELETED], "newest.")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {quoted(keys)}, {shown} FROM (SELECT {quoted(keys)}, "
              f"max(struct({quoted(order + rest)})) AS newest FROM ({runs}) GROUP BY {quoted(keys)}) WHERE NOT newest.`{DELETED}`")
