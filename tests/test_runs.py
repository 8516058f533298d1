"""Runnable jobs write where they say, and reruns of the dedup merge add nothing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from logtable.__main__ import main
from logtable.plans import runs
from logtable.sources.records import read_table


def test_record_dedup_merge_is_idempotent(spark, data_root):
    base = os.path.join(data_root, "odd")
    clean = os.path.join(tempfile.mkdtemp(prefix="clean-"), "t")
    r = read_table(spark, base, "change_records")
    first = r.where(F.col("offset") < 600)
    overlapping = r.where(F.col("offset") >= 300)
    n1 = runs.run_record_dedup(spark, first, clean)
    n2 = runs.run_record_dedup(spark, overlapping, clean)
    n3 = runs.run_record_dedup(spark, r, clean)
    assert n3 == 0 and n1 > 0 and n2 > 0
    out = spark.read.parquet(clean)
    assert out.count() == r.select("topic", "partition", "offset").distinct().count()
    assert out.select("topic", "partition", "offset").distinct().count() == out.count()


def test_listener_quarantine_keeps_raw_bytes(spark, data_root):
    base = os.path.join(data_root, "odd")
    d = tempfile.mkdtemp(prefix="listener-")
    runs.run_tolerant_listener(spark, base, f"{d}/ok", f"{d}/rejected")
    bad = spark.read.parquet(f"{d}/rejected")
    assert set(bad.columns) == {"partition", "offset", "key", "value", "error"}
    assert bad.count() > 0 and bad.where("value is null").count() == 0
    assert spark.read.parquet(f"{d}/ok").count() > bad.count()


def test_named_tables_and_cli(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    d = tempfile.mkdtemp(prefix="named-")
    runs.run_latest_price_table(spark, base, f"{d}/prices")
    assert spark.table("latest_prices").count() > 0
    runs.run_notifications(spark, base, f"{d}/notes")
    assert "destination_type" in spark.read.parquet(f"{d}/notes").columns
    assert main(["run", "changelog_table", "--base", base, "--out", f"{d}/cli"]) == 0
    assert spark.read.parquet(f"{d}/cli").count() > 0


def test_jobs_are_queryable_with_sql(spark, data_root):
    from logtable.plans.catalog import register_views

    base = os.path.join(data_root, "sf0.001")
    names = register_views(spark, base, jobs=["changelog_table", "rekey_lookup_latest"])
    assert {"change_records", "changelog_table", "rekey_lookup_latest"} <= set(names)
    n = spark.sql("""
        SELECT count(*) FROM changelog_table t
        JOIN (SELECT DISTINCT partition, offset FROM change_records) r USING (partition, offset)
    """).first()[0]
    assert n == spark.table("changelog_table").count()
    assert spark.sql("SELECT count(*) FROM rekey_lookup_latest WHERE derived_key = ''").first()[0] == 1


def test_every_runner_writes_its_outputs(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    d = tempfile.mkdtemp(prefix="runners-")
    receipts = runs.run_handler_dispatch(spark, base, lambda p, o, m: None, f"{d}/receipts")
    assert receipts.columns == ["partition", "offset", "message"] and receipts.count() > 0
    runs.run_enrichment(spark, base, f"{d}/enriched", f"{d}/quarantine")
    assert spark.read.parquet(f"{d}/quarantine").where("error is null").count() == 0
    with pytest.raises(Exception, match="No enricher found"):
        runs.run_enrichment(spark, base, f"{d}/enriched-strict")
    runs.run_envelope_split(spark, base, f"{d}/alerts", f"{d}/orders")
    assert spark.table("alerts").count() > 0 and spark.table("orders").count() > 0
    assert runs.run_person_state(spark, base, f"{d}/persons").count() > 0
    for fn, name in ((runs.run_nested_export, "nested"), (runs.run_price_messages, "ticks"),
                     (runs.run_price_changelog, "pricelog"), (runs.run_table_to_changelog, "changes")):
        fn(spark, base, f"{d}/{name}")
        assert spark.read.parquet(f"{d}/{name}").columns == ["key", "value"]
    assert runs.run_compaction(spark, base, f"{d}/compacted").count() > 0
    runs.run_peek_relay(spark, base, f"{d}/relay", f"{d}/trace")
    assert spark.read.parquet(f"{d}/relay").count() == spark.read.parquet(f"{d}/trace").count()
    q = runs.run_quarantine(spark, base, f"{d}/bad")
    assert "raw_value" in q.columns and q.count() > 0
    t = runs.run_market_enrichment(spark, base, f"{d}/market", f"{d}/market-topic")
    assert spark.read.parquet(f"{d}/market-topic").count() == t.count()
    assert runs.run_topic_ingest(spark, base, f"{d}/ingest").count() == read_table(spark, base, "change_records").count()
