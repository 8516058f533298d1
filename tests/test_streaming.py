"""Streaming jobs over files that land in two waves, with a restart between them."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from logtable.operators import changelog
from logtable.sinks.topics import read_published
from logtable.sources.records import RECORD_SCHEMA, decode_records
from logtable.streaming import jobs, upsert
from logtable.streaming.sources import read_topic_stream


def _records(spark):
    t0 = dt.datetime(2026, 11, 2)
    rows = []
    for off in range(60):
        key = None if off % 17 == 0 else f"k{off % 7}".encode()
        value = None if off % 11 == 0 else ('{"fieldName":"seg%d"}' % (off % 5)).encode()
        rows.append(("topic", off % 3, off, t0 + dt.timedelta(seconds=off), 0, key, value))
    rows.append(rows[10])  # a redelivered copy
    rows.append(("topic", 0, 99, t0, 0, b"k\xff", b"bad \xfe"))  # invalid UTF-8, made up for the test
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def _land(df, inbox, lo, hi, step):
    for start in range(lo, hi, step):
        df.where((F.col("offset") >= start) & (F.col("offset") < start + step)).coalesce(1) \
            .write.mode("append").parquet(inbox)


def _run_two_waves(spark, start):
    run = tempfile.mkdtemp(prefix="stream-test-")
    inbox, ckpt = os.path.join(run, "inbox"), os.path.join(run, "ckpt")
    df = _records(spark)
    _land(df, inbox, 0, 30, 10)
    for wave in range(2):
        q = start(read_topic_stream(spark, inbox, max_files_per_trigger=1), run, ckpt)
        q.awaitTermination()
        assert q.exception() is None
        if wave == 0:
            _land(df, inbox, 30, 120, 10)
    return run, df


def test_upsert_table_stream_equals_batch(spark):
    run, df = _run_two_waves(spark, lambda s, r, c: jobs.start_upsert_table(s, os.path.join(r, "t"), c))
    got = {tuple(r) for r in jobs.read_upsert_table(spark, os.path.join(run, "t")).collect()}
    want = changelog.upsert_table(decode_records(df)).select("key", "value", "partition", "offset")
    assert got == {tuple(r) for r in want.collect()}
    assert "k�" in {g[0] for g in got}


def test_relay_stream_writes_each_row_once(spark):
    run, df = _run_two_waves(spark, lambda s, r, c: jobs.start_relay(s, os.path.join(r, "out"), c))
    got = sorted((r.partition, r.offset, r.record_key, r.record_value)
                 for r in spark.read.parquet(os.path.join(run, "out")).collect())
    want = sorted((r.partition, r.offset, r.key, r.value) for r in df.collect())
    assert got == want


def test_replayed_batch_changes_nothing(spark):
    path = tempfile.mkdtemp(prefix="upsert-test-")
    b0 = spark.createDataFrame([("a", "1", 0, 1, False), ("b", "2", 0, 2, False)],
                               "key string, value string, partition int, offset long, deleted boolean")
    b1 = spark.createDataFrame([("a", None, 0, 3, True)],
                               "key string, value string, partition int, offset long, deleted boolean")
    upsert.create_table(spark, path, b0.schema, ["key"], ["offset", "partition"])
    assert [upsert.write_batch(b, path, batch_id) for batch_id, b in ((0, b0), (1, b1), (1, b1))] == [True, True, False]
    got = {tuple(r) for r in jobs.read_upsert_table(spark, path).collect()}
    assert got == {("b", "2", 0, 2)}


def test_flagship_stream_resumes_and_matches_batch(spark):
    from logtable.__main__ import main
    from logtable.operators.lookup import lookup_with_default, with_derived_key
    from logtable.sources.records import record_text
    from logtable.streaming.jobs import read_rekey_table

    run = tempfile.mkdtemp(prefix="flagship-")
    inbox, out, ckpt, dpath = (os.path.join(run, d) for d in ("inbox", "out", "ckpt", "dict"))
    spark.createDataFrame([("seg1", "one"), ("seg3", None)], "lookup_key string, lookup_value string") \
        .write.parquet(dpath)
    df = _records(spark)
    _land(df, inbox, 0, 30, 10)
    args = ["flagship-stream", "--topic", inbox, "--dictionary", dpath, "--output", out, "--checkpoint", ckpt]
    assert main(args) == 0
    _land(df, inbox, 30, 120, 10)
    assert main(args) == 0
    got = {tuple(r) for r in read_rekey_table(spark, out).collect()}
    keyed = df.where("key is not null and value is not null").select(record_text("value").alias("value"))
    want = lookup_with_default(with_derived_key(keyed, "value", "fieldName").select("derived_key").distinct(),
                               spark.read.parquet(dpath), "derived_key", "lookup_value")
    assert got == {tuple(r) for r in want.collect()}
    assert ("seg1", "one") in got and ("seg3", None) in got and ("", "defaultLookupValue") in got


def test_price_bars_stream_matches_batch_for_closed_hours(spark):
    from logtable.operators.prices import hourly_bars, with_tick_price
    from logtable.sources.records import record_text

    t0 = dt.datetime(2026, 11, 2)
    rows = []
    for off in range(90):
        sym = ("S%d" % (off % 3)).encode()
        price = '{"symbol": "S", "price": "%d.25"}' % (10 + off % 7)
        rows.append(("px", 0, off, t0 + dt.timedelta(minutes=20 * off), 0, sym, price.encode()))
    rows.append(("px", 0, 90, t0 + dt.timedelta(minutes=20 * 90), 0, b"S0", b'{"price": "n/a"}'))
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    run = tempfile.mkdtemp(prefix="bars-")
    inbox, out, ckpt = (os.path.join(run, d) for d in ("inbox", "out", "ckpt"))
    _land(df, inbox, 0, 100, 15)
    q = jobs.start_price_bars(read_topic_stream(spark, inbox, max_files_per_trigger=1), out, ckpt, lateness="0 seconds")
    q.awaitTermination()
    got = {(r.symbol, r.hour): tuple(r) for r in spark.read.parquet(out).collect()}
    ticks = with_tick_price(df.select("partition", "offset", "timestamp", record_text("key").alias("symbol"),
                                      record_text("value").alias("value"))).where("price is not null")
    want = {(r.symbol, r.hour): tuple(r) for r in hourly_bars(ticks).collect()}
    watermark = t0 + dt.timedelta(minutes=20 * 89)
    closed = {k for k in want if k[1] + dt.timedelta(hours=1) <= watermark}
    assert closed and closed <= set(got)
    for k, bar in got.items():
        assert bar == want[k]


def test_kafka_columns_map_to_the_record_schema(spark):
    from logtable.sources.records import from_kafka

    # Columns as Spark's Kafka source delivers them (no broker involved).
    k = spark.createDataFrame([(b"k", b"v", "t", 3, 7, dt.datetime(2026, 11, 2), 0)],
                              "key binary, value binary, topic string, partition int, offset long, "
                              "timestamp timestamp, timestampType int")
    out = from_kafka(k)
    assert [(f.name, f.dataType) for f in out.schema.fields] == [(f.name, f.dataType) for f in RECORD_SCHEMA.fields]
    assert tuple(out.first()) == ("t", 3, 7, dt.datetime(2026, 11, 2), 0, b"k", b"v")


def test_upsert_stream_and_compaction_from_the_command_line(spark):
    from logtable.__main__ import main

    run = tempfile.mkdtemp(prefix="cli-upsert-")
    inbox, out, ckpt, compacted = (os.path.join(run, d) for d in ("inbox", "out", "ckpt", "compacted"))
    df = _records(spark)
    _land(df, inbox, 0, 120, 40)
    assert main(["upsert-stream", "--topic", inbox, "--output", out, "--checkpoint", ckpt]) == 0
    assert main(["compact", "--table", out, "--target", compacted]) == 0
    live = {tuple(r) for r in jobs.read_upsert_table(spark, out).collect()}
    assert live == {tuple(r) for r in jobs.read_upsert_table(spark, compacted).collect()}
    assert live == {tuple(r) for r in changelog.upsert_table(decode_records(df))
                    .select("key", "value", "partition", "offset").collect()}


def _forget_last_commit(ckpt):
    """Make the next start re-run the last micro-batch, as after a crash
    between writing the batch and committing it (files of this test only)."""
    commits = os.path.join(ckpt, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        path = os.path.join(commits, name)
        if os.path.exists(path):
            os.remove(path)
    return last


def test_replayed_micro_batch_changes_neither_table_nor_relay(spark):
    run = tempfile.mkdtemp(prefix="replay-")
    inbox = os.path.join(run, "inbox")
    df = _records(spark)
    _land(df, inbox, 0, 120, 30)
    starts = {
        "table": lambda s: jobs.start_upsert_table(s, os.path.join(run, "table"), os.path.join(run, "c1")),
        "relay": lambda s: jobs.start_relay(s, os.path.join(run, "relay"), os.path.join(run, "c2")),
    }
    for name, start in starts.items():
        q = start(read_topic_stream(spark, inbox, max_files_per_trigger=1))
        q.awaitTermination()
        replayed = _forget_last_commit(os.path.join(run, "c1" if name == "table" else "c2"))
        q = start(read_topic_stream(spark, inbox, max_files_per_trigger=1))
        q.awaitTermination()
        assert replayed in [p["batchId"] for p in q.recentProgress]
    table = {tuple(r) for r in jobs.read_upsert_table(spark, os.path.join(run, "table")).collect()}
    want = changelog.upsert_table(decode_records(df)).select("key", "value", "partition", "offset")
    assert table == {tuple(r) for r in want.collect()}
    relay = sorted((r.partition, r.offset) for r in spark.read.parquet(os.path.join(run, "relay")).collect())
    assert relay == sorted((r.partition, r.offset) for r in df.collect())


def test_listener_and_handler_streams_match_batch(spark):
    from logtable.operators import listener

    run = tempfile.mkdtemp(prefix="listener-")
    inbox = os.path.join(run, "inbox")
    df = _records(spark)
    _land(df, inbox, 0, 60, 20)
    for wave in range(2):
        q = jobs.start_tolerant_listener(read_topic_stream(spark, inbox, max_files_per_trigger=1),
                                         os.path.join(run, "ok"), os.path.join(run, "bad"), os.path.join(run, "c1"))
        q.awaitTermination()
        q = jobs.start_handler_dispatch(read_topic_stream(spark, inbox, max_files_per_trigger=1),
                                        lambda p, o, m: None, os.path.join(run, "receipts"), os.path.join(run, "c2"))
        q.awaitTermination()
        if wave == 0:
            _land(df, inbox, 60, 120, 20)
    rows = listener.listener_rows(df)
    for path, want in (("ok", listener.accepted(rows)), ("bad", listener.rejected(rows))):
        got = sorted(tuple(r) for r in read_published(spark, os.path.join(run, path)).drop("batch_id", "position").collect())
        assert got == sorted(tuple(r) for r in want.distinct().collect())
    receipts = read_published(spark, os.path.join(run, "receipts"))
    assert receipts.count() == df.where("value is not null").select("partition", "offset").distinct().count()
    assert read_published(spark, os.path.join(run, "bad")).where("value is null").count() == 0


def test_replayed_chunks_are_spread_over_the_task_slots(spark, tmp_path):
    from logtable.plans import stream_jobs

    spark.range(240_000).selectExpr("id AS offset").coalesce(1).write.parquet(str(tmp_path / "t"))
    captured = spark.read.parquet(str(tmp_path / "t"))
    chunks, files = stream_jobs._chunks(captured, "offset")
    assert files == min(4, spark.sparkContext.defaultParallelism)  # one file of input, still several tasks for each batch
    assert [c.count() for c in chunks] == [40_000] * 6
