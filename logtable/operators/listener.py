"""Decoding JSON records against a declared schema, without stopping on bad ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtable.functions.json import literal_members, scalar_text, with_members
from logtable.sources.records import record_text

# Declared members of an entity change record.
LISTENER_FIELDS = ["fieldName", "op", "amount", "updatedBy", "note"]
SCALARS = ("fieldName", "op", "updatedBy", "note")


def listener_rows(records: DataFrame) -> DataFrame:
    """Per record (``partition``, ``offset``, ``key`` and ``value`` bytes): its
    ``status`` (ok, rejected or tombstone), the decoded fields of ok records,
    the ``error`` of rejected ones, and the raw bytes as ``raw_key`` and
    ``raw_value``.

    A record is ok when its value is one complete strict JSON object whose
    declared scalar members are strings, numbers or booleans (non-strings keep
    their JSON text as written) and whose amount is a number, each when present; missing
    or null members give null and unknown members are ignored.
    """
    r = records.select("partition", "offset", F.col("key").alias("raw_key"), F.col("value").alias("raw_value"),
                       record_text("value").alias("value"))
    j = with_members(r, "value", LISTENER_FIELDS)

    def kind(name):
        return F.col(f"j_{name}_kind")

    error = F.when(~F.col("j_ok"), F.lit("not one complete strict JSON object"))
    for f in SCALARS:
        error = error.when(kind(f).isin("object", "array"), F.concat(F.lit(f"member {f} is an "), kind(f)))
    error = error.when(kind("amount").isNotNull() & ~kind("amount").isin("null", "number"),
                       F.lit("member amount is not a number"))
    s = j.withColumn("error", F.when(F.col("value").isNotNull(), error))
    status = F.when(F.col("value").isNull(), "tombstone").when(F.col("error").isNull(), "ok").otherwise("rejected")
    s = s.withColumn("status", status)
    is_ok = F.col("status") == "ok"
    numbers = F.array_contains(F.array(*[F.coalesce(kind(f), F.lit("")) for f in SCALARS]), "number")
    s = s.withColumn("literals", F.when(is_ok & numbers, literal_members(F.col("value"), SCALARS)))

    def scalar(name):
        text = scalar_text(F.col(f"j_{name}"), kind(name), F.col("literals")[name], missing=None)
        return F.when(is_ok & (kind(name) != "null"), text)

    amount = F.when(is_ok & (kind("amount") == "number"), F.variant_get(F.col("j_amount"), "$", "double"))
    return s.select("partition", "offset", "status",
                    scalar("fieldName").alias("field_name"), scalar("op").alias("op"),
                    amount.alias("amount"), scalar("updatedBy").alias("updated_by"),
                    scalar("note").alias("note"), "error", "raw_key", "raw_value")


ACCEPTED = ["partition", "offset", "field_name", "op", "amount", "updated_by", "note"]


def accepted(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("status") == "ok").select(*ACCEPTED)


def rejected(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("status") == "rejected").select(
        "partition", "offset", "error", F.col("raw_key").alias("key"), F.col("raw_value").alias("value"))
