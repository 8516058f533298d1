"""Failing sinks and providers, and the shape of the physical plans."""

import os
import tempfile
import time

import pytest

from logtable.operators.lookup import lookup_with_default
from logtable.plans import changelog_jobs
from logtable.sinks.audit import publish_with_audit
from logtable.sinks.handlers import call_provider, dispatch_to_handler


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_failed_send_is_recorded_then_raised(spark):
    audit = os.path.join(tempfile.mkdtemp(prefix="audit-"), "a")
    df = spark.createDataFrame([("t1", "k", "v"), ("t2", None, "w"), ("t1", "k2", None)], "topic string, key string, value string")

    def broken_send(_):
        raise IOError("broker unavailable")

    with pytest.raises(IOError):
        publish_with_audit(spark, df, broken_send, audit, batch_id=7)
    rows = {(r.topic, r.records, r.status) for r in spark.read.parquet(audit).collect()}
    assert rows == {("t1", 2, "failed"), ("t2", 1, "failed")}
    ok = publish_with_audit(spark, df, lambda d: None, audit, batch_id=8)
    assert {(r.topic, r.records, r.status) for r in ok.collect()} == {("t1", 2, "ok"), ("t2", 1, "ok")}


class SlowFirstService:
    """Answers later calls first, so completion order differs from input order."""

    def __call__(self, key):
        time.sleep(0.05 if key.endswith("0") else 0.0)
        return ("answer:" + key, True)


class FailingService:
    def __call__(self, key):
        raise RuntimeError("service down")


def test_provider_answers_stay_with_their_rows(spark):
    df = spark.createDataFrame([(f"s{i}", f"k{i}") for i in range(40)] + [("s-none", None)],
                               "subscriber string, symbol string").repartition(3)
    out = call_provider(df, SlowFirstService, "symbol",
                        "subscriber string, symbol string, payload string, provider_hit boolean")
    for r in out.collect():
        if r.symbol is None:
            assert r.payload is None and r.provider_hit is False
        else:
            assert r.payload == "answer:" + r.symbol and r.provider_hit


def test_failing_provider_or_handler_fails_the_job(spark):
    df = spark.createDataFrame([("s", "k")], "subscriber string, symbol string")
    with pytest.raises(Exception, match="service down"):
        call_provider(df, FailingService, "symbol",
                      "subscriber string, symbol string, payload string, provider_hit boolean").collect()

    def handler(*_):
        raise ValueError("handler refused")
    with pytest.raises(Exception, match="handler refused"):
        dispatch_to_handler(df, handler).collect()


def test_lookup_broadcasts_the_dictionary_and_flagship_stays_in_the_jvm(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    recs = spark.createDataFrame([("a",), ("b",)], "k string")
    dictionary = spark.read.parquet(os.path.join(base, "lookup_entries.parquet"))
    plan = _plan(lookup_with_default(recs, dictionary, "k", "v"))
    assert "BroadcastHashJoin" in plan
    flagship = _plan(changelog_jobs.rekey_lookup_latest(spark, base))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in flagship
    scan = changelog_jobs.rekey_lookup_latest(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<key:binary,value:binary>" in scan


def test_lookup_join_is_chosen_by_size(spark):
    from logtable.operators.lookup import lookup_with_default

    recs = spark.createDataFrame([(str(i),) for i in range(50)], "k string")
    dictionary = spark.range(20).selectExpr("string(id) AS lookup_key", "'v' AS lookup_value")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for limit, join in (("10g", "BroadcastHashJoin"), ("-1", "SortMergeJoin")):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
            found = lookup_with_default(recs, dictionary, "k", "v")
            assert join in _plan(found)
            assert {r.k: r.v for r in found.collect()} == {str(i): ("v" if i < 20 else "defaultLookupValue") for i in range(50)}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")


def _captures(spark, folder):
    """Every topic with 200 records, each captured twice; half of them have the key ``k0``."""
    from logtable.plans.audit_jobs import RECORD_TOPICS

    for topic in RECORD_TOPICS:
        spark.range(400).selectExpr(
            f"'{topic}' AS topic", "0 AS partition", "id div 2 AS offset", "timestamp_seconds(id div 2) AS timestamp", "0 AS timestamp_type",
            "cast(concat('k', (id div 2) * ((id div 2) % 2)) AS binary) AS key", "cast('{\"a\": 1, \"b\": \"x\"}' AS binary) AS value",
        ).write.parquet(f"{folder}/{topic}.parquet")
    return str(folder)


def test_no_task_gets_all_records_of_a_hot_key(spark, tmp_path):
    from logtable.plans import audit_jobs

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        hot = audit_jobs.hot_keys_approx(spark, _captures(spark, tmp_path), share=0.1)
        assert "SortMergeJoin" not in _plan(hot)
        assert {tuple(r) for r in hot.collect()} == {(t, "k0", 100) for t in audit_jobs.RECORD_TOPICS}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_positions_are_counted_once_in_blocks(spark):
    from logtable.operators.sequences import count_positions

    offsets = [None, -65, -64, -1, 0, 63, 64, 2**62, *range(1000, 1500)]
    rows = spark.createDataFrame([(t, p, o) for t in ("a", None) for p in (0, 1) for o in offsets * 2], "topic string, partition int, offset long")
    assert {(r.topic, r.records) for r in count_positions(rows, ["topic"]).collect()} == {("a", 2 * len(offsets)), (None, 2 * len(offsets))}


def test_field_profile_groups_no_single_positions(spark, tmp_path):
    import re

    from logtable.plans import audit_jobs

    profile = audit_jobs.payload_field_profile(spark, _captures(spark, tmp_path))
    assert not re.search(r"keys=\[[^\]]*\boffset#", _plan(profile))
    assert {tuple(r) for r in profile.collect()} == {(t, f, k, 200) for t in audit_jobs.JSON_TOPICS for f, k in (("a", "number"), ("b", "string"))}
