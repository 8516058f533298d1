"""Versioned upsert tables, published topics and the streams built on them."""

import os
import random
import time

import pytest
from pyspark.sql import functions as F

from logtable.sinks import files, positions
from logtable.sinks.topics import last_published, publish_batch, read_published
from logtable.sources.records import RECORD_SCHEMA, decode_records
from logtable.operators import changelog
from logtable.plans.watch_jobs import RecordedAnswers
from logtable.streaming import jobs, upsert
from logtable.streaming.sources import read_topic_stream
from tests.test_streaming import _forget_last_commit, _land, _records

ROW = "key string, value string, partition int, offset long, deleted boolean"


def _rows(spark, rows):
    return spark.createDataFrame([(k, v, 0, o, v is None) for k, v, o in rows], ROW)


def test_merged_runs_hold_the_keys_and_not_the_history(spark, tmp_path):
    rng, path, want = random.Random(1), str(tmp_path / "t"), {}
    upsert.create_table(spark, path, _rows(spark, []).schema, ["key"], ["offset", "partition"])
    assert upsert.read_table(spark, path).count() == 0
    for batch in range(21):
        rows = [(k, rng.choice(["x", "y", None]), 10 * batch + i) for i, k in enumerate(rng.sample("abcdefgh", 4))]
        want |= {k: v for k, v, _ in rows}
        upsert.write_batch(_rows(spark, rows), path, batch)
        if batch % 5 == 0:
            assert {r["key"]: r["value"] for r in upsert.read_table(spark, path).collect()} == {k: v for k, v in want.items() if v}
    runs = upsert.latest_version(spark, path)["runs"]
    assert sorted(r["level"] for r in runs) == [0, 1, 2]
    largest = spark.read.parquet(f"{path}/{next(r['folder'] for r in runs if r['level'] == 2)}")
    assert largest.count() <= 8 and largest.where("deleted").count() == 0  # nothing older is left for a delete to hide


def test_a_reader_keeps_its_version_and_other_sessions_see_the_next(spark, tmp_path):
    path = str(tmp_path / "t")
    upsert.create_table(spark, path, _rows(spark, []).schema, ["key"], ["offset", "partition"])
    upsert.write_batch(_rows(spark, [("a", "1", 1), ("b", "2", 2)]), path, 0, name="named_for_test")
    begun, other = upsert.read_table(spark, path), spark.newSession()
    assert {tuple(r)[:2] for r in other.table("named_for_test").select("key", "value").collect()} == {("a", "1"), ("b", "2")}
    for batch in range(1, 6):  # merges take place meanwhile
        upsert.write_batch(_rows(spark, [("a", None if batch == 5 else str(batch), 10 + batch)]), path, batch, name="named_for_test")
        assert {r["key"] for r in other.table("named_for_test").collect()} == ({"b"} if batch == 5 else {"a", "b"})
    assert {(r["key"], r["value"]) for r in begun.collect()} == {("a", "1"), ("b", "2")}
    spark.sql("DROP VIEW named_for_test")


def test_an_unfinished_or_replayed_batch_is_not_in_the_topic(spark, tmp_path):
    topic = str(tmp_path / "topic")
    batch = _rows(spark, [("a", "1", 1), ("a", "3", 3), ("a", "2", 2), ("b", None, 4)]).drop("deleted")
    assert publish_batch(batch, topic, 0) and not publish_batch(batch, topic, 0)
    batch.withColumn("batch_id", F.lit(1)).write.parquet(f"{topic}/batches/000000000001-broken")  # as a lost writer leaves it
    got = read_published(spark, topic).orderBy("batch_id", "position").where("key = 'a'")
    assert [r["value"] for r in got.collect()] == ["1", "2", "3"]
    assert {tuple(r) for r in last_published(read_published(spark, topic)).collect()} == {("a", "3"), ("b", None)}
    with pytest.raises(FileNotFoundError):
        read_published(spark, topic, after=0)
    with pytest.raises(FileExistsError):
        files.write_text(spark, f"{topic}/published/000000000/{files.names(spark, f'{topic}/published/000000000')[0]}", "")


def _twice(spark, tmp_path, start):
    """Run over half of the records, forget the last commit, and go on with all."""
    inbox, df = str(tmp_path / "inbox"), _records(spark)
    for low, high in ((0, 30), (30, 120)):
        _land(df, inbox, low, high, 15)
        query = start(read_topic_stream(spark, inbox, max_files_per_trigger=1))
        query.awaitTermination()
        if low == 0:
            _forget_last_commit(str(tmp_path / "ckpt"))
    return df


def test_a_consumer_rebuilds_the_table_from_the_topic(spark, tmp_path):
    table, topic, ckpt = (str(tmp_path / d) for d in ("table", "topic", "ckpt"))
    df = _twice(spark, tmp_path, lambda s: jobs.start_table_publishing(s, table, topic, ckpt))
    records = read_published(spark, topic)
    held = {tuple(r) for r in last_published(records).collect()}
    want = {tuple(r) for r in changelog.upsert_table(decode_records(df)).select("key", "value").collect()}
    assert {r for r in held if r[1] is not None} == want == {tuple(r)[:2] for r in jobs.read_upsert_table(spark, table).collect()}
    assert {k for k, _ in held} == {r["key"] for r in decode_records(df).where("key is not null").collect()}
    assert records.groupBy("batch_id", "key").count().where("count > 1").count() == 0


def test_records_of_a_key_keep_their_order_in_the_sink(spark, tmp_path):
    topic, ckpt = str(tmp_path / "topic"), str(tmp_path / "ckpt")
    df = _twice(spark, tmp_path, lambda s: jobs.start_keyed_sink(s, topic, ckpt))
    rows = read_published(spark, topic).orderBy("batch_id", "position").collect()
    written, source = {}, {}
    for r in rows:
        written.setdefault(r["key"] and bytes(r["key"]), []).append(r["value"])
    for r in df.orderBy("offset", "partition").collect():
        source.setdefault(r["key"] and bytes(r["key"]), []).append(r["value"])
    assert written == source


def test_joined_prices_do_not_depend_on_how_the_topics_interleave(spark, tmp_path):
    rng = random.Random(4)
    stamp = _records(spark).first()["timestamp"]

    def topic(keys, values, n):
        return [("t", i % 3, i, stamp, 0, rng.choice(keys), rng.choice(values)) for i in range(n)]

    watch = topic([b"s1", b"s2", b"s3", b"s4", None], [b"A", b"B", b"a", b"Z", None], 40)
    price = topic([b"A", b"B", b"a"], [b"1", b"2", b"not a price", None], 40)
    last_watch, last_price = ({r[5]: r[6] for r in rows if r[5]} for rows in (watch, price))
    want = {(k.decode(), v.decode(), last_price.get(v) and last_price[v].decode()) for k, v in last_watch.items() if v}
    for name, order in {"prices late": [(0, 40, 0, 5), (0, 0, 5, 40)], "watches late": [(0, 3, 0, 40), (3, 40, 0, 0)], "mixed": [(0, 20, 20, 40), (20, 40, 0, 20)]}.items():
        run = str(tmp_path / name.replace(" ", "-"))
        for a, b, c, d in order:
            for side, rows in (("watch", watch[a:b]), ("price", price[c:d])):
                spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{run}/{side}")
            query = jobs.start_watchlist_prices(read_topic_stream(spark, f"{run}/watch"), read_topic_stream(spark, f"{run}/price"), f"{run}/table", f"{run}/ckpt")
            query.awaitTermination()
            if a == 0 and c == 0:
                _forget_last_commit(f"{run}/ckpt")
        assert {tuple(r) for r in jobs.read_watchlist_prices(spark, f"{run}/table").collect()} == want, name


def test_external_answers_are_stored_and_published(spark, tmp_path):
    table, topic, ckpt = (str(tmp_path / d) for d in ("table", "topic", "ckpt"))
    known = '{"fieldName":"seg1"}'
    df = _twice(spark, tmp_path, lambda s: jobs.start_external_enrichment(s, lambda: RecordedAnswers({known: "answer"}), table, topic, ckpt))
    want = {(r["key"], r["value"], "answer" if r["value"] == known else None) for r in changelog.upsert_table(decode_records(df)).collect()}
    assert {tuple(r)[:3] for r in jobs.read_market_table(spark, table).collect()} == want
    held = {r["key"]: r["value"] for r in last_published(read_published(spark, topic)).collect()}
    assert {k for k, v in held.items() if v} == {k for k, _, _ in want} and None in held.values()


def test_a_hung_call_fails_the_batch_in_time(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    _land(_records(spark), inbox, 0, 10, 10)
    started = time.time()
    query = jobs.start_external_enrichment(read_topic_stream(spark, inbox), lambda: lambda symbol: time.sleep(90), str(tmp_path / "t"),
                                           str(tmp_path / "topic"), str(tmp_path / "ckpt"), timeout_s=0.5)
    with pytest.raises(Exception, match="Timeout"):
        query.awaitTermination()
    assert time.time() - started < 60 and upsert.read_table(spark, str(tmp_path / "t")).count() == 0
    assert not os.path.exists(tmp_path / "topic")


def test_seen_positions_are_kept_as_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(positions, "BLOCK", 16)
    rng, seen, known = random.Random(2), positions.SeenPositions(spark, str(tmp_path / "seen")), set()
    for batch_id in range(6):
        batch = [(rng.randint(0, 1), rng.randint(12 * batch_id, 12 * batch_id + 25), "x") for _ in range(40)]
        fresh = seen.unseen(spark.createDataFrame(batch, "partition int, offset long, value string")).persist()
        got = sorted(tuple(r)[:2] for r in fresh.collect())
        assert got == sorted({b[:2] for b in batch} - known)
        known |= set(got)
        for _ in range(2):  # the second time as a replay
            seen.add(fresh, batch_id, "writer")
    ranges = [(r["partition"], x["low"], x["high"]) for r in seen.ranges().collect() for x in r["ranges"]]
    assert sorted((p, o) for p, low, high in ranges for o in range(low, high + 1)) == sorted(known)
    assert len(ranges) < len(known) / 2


def test_hot_keys_among_many_copies(spark, tmp_path):
    from logtable.plans import audit_jobs

    stamp = _records(spark).first()["timestamp"]
    rows = [("t", 0, i, stamp, 0, b"hot" if i % 50 == 0 else b"edge" if i % 100 == 1 else f"k{i}".encode(), None) for i in range(5000)]
    copies = [row for row in rows if row[2] % 97 == 0] * 30
    for table in audit_jobs.RECORD_TOPICS:
        spark.createDataFrame([(table, *row[1:]) for row in rows + copies], RECORD_SCHEMA).write.parquet(str(tmp_path / f"{table}.parquet"))
    got = {tuple(r) for r in audit_jobs.hot_keys_approx(spark, str(tmp_path)).collect()}
    assert got == {(table, key, n) for table in audit_jobs.RECORD_TOPICS for key, n in (("hot", 100), ("edge", 50))}
