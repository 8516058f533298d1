"""Streaming jobs with checkpoints.

Every job takes a streaming DataFrame from :mod:`logtable.streaming.sources`
and a checkpoint folder; restarting with the same checkpoint resumes where
the last committed micro-batch ended. Stateful jobs keep one aggregate per
key in the state store and pass each batch's changed keys, deletes
included, to an upsert table (:mod:`logtable.streaming.upsert`), whose
contents do not change when a batch is replayed after a failure. Topic folders
take each batch once; a Kafka topic may get a replayed batch twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logtable.operators import alerts, listener, nested_state
from logtable.operators.lookup import lookup_with_default, provider_lookup, with_derived_key
from logtable.operators.prices import with_tick_price
from logtable.sinks.handlers import call_provider, dispatch_to_handler
from logtable.sinks.positions import SeenPositions
from logtable.sinks.topics import publish_batch
from logtable.sources.records import record_text
from logtable.streaming import upsert
from logtable.streaming.sources import read_topic_stream

ARRIVAL = ("offset", "partition")
JOINED_PRICES = ("subscriber string, offset long, partition int, price_offset long, price_partition int, symbol string, "
                 "price_message string, deleted boolean")


def _latest_state(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str]) -> DataFrame:
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carry if c not in order])
    agg = df.groupBy(*keys).agg(F.max(packed).alias("_s"))
    fields = [c for c in list(order) + list(carry) if c not in keys]
    return agg.select(*keys, *[F.col("_s")[c].alias(c) for c in dict.fromkeys(fields)])


def _start(df: DataFrame, checkpoint: str, name: str, trigger: dict | None, sink,
           state_partitions: int | None = None) -> StreamingQuery:
    """Start the query. ``state_partitions`` sets how many partitions keyed
    state is spread over; Spark fixes that number in the checkpoint when the
    query first starts (later starts keep it), so it is applied only while
    the query starts and the session setting is restored after."""
    w = df.writeStream.option("checkpointLocation", checkpoint).queryName(name)
    w = w.trigger(**(trigger or {"availableNow": True}))
    if not state_partitions:
        return sink(w)
    conf = df.sparkSession.conf
    key = "spark.sql.shuffle.partitions"
    previous = conf.get(key)
    conf.set(key, str(int(state_partitions)))
    try:
        return sink(w)
    finally:
        conf.set(key, previous)


def _compute_skipped(batch: DataFrame, *written: bool) -> None:
    """Compute a batch that its table already has. Streaming state is stored only
    when every partition of a batch has been computed, also in a replay."""
    if not all(written):
        batch.count()


def _upsert(rows: DataFrame, table: str, checkpoint: str, keys: Sequence[str], order: Sequence[str], query: str,
            trigger: dict | None, state_partitions: int | None, name: str | None = None, also=None) -> StreamingQuery:
    """Feed each batch of changed rows to the upsert table at ``table`` and then to ``also``.
    The checkpoint identifies the writer, so a replayed batch adds nothing."""
    upsert.create_table(rows.sparkSession, table, rows.schema, keys, order)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _compute_skipped(batch, upsert.write_batch(batch, table, batch_id, checkpoint, name))
            if also:
                also(batch, batch_id)
        finally:
            batch.unpersist()

    def sink(w):
        return w.outputMode("update").foreachBatch(each_batch).start()
    return _start(rows, checkpoint, query, trigger, sink, state_partitions)


def _latest_records(records: DataFrame, key: str, value: str) -> DataFrame:
    """Running state of a change topic: the latest value per key text, null keys dropped, tombstones flagged."""
    t = records.select("partition", "offset", record_text("key").alias(key),
                       record_text("value").alias(value)).where(F.col(key).isNotNull())
    return _latest_state(t, [key], ARRIVAL, [value]).withColumn(upsert.DELETED, F.col(value).isNull())


def start_upsert_table(records: DataFrame, table: str, checkpoint: str, key: str = "key",
                       value: str = "value", trigger: dict | None = None, name: str | None = None,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Keep the upsert table of a record stream: latest value per key text,
    tombstones passed on as deletes, null keys dropped. With ``name``, the catalog
    shows the table under that name, as of the last batch."""
    return _upsert(_latest_records(records, key, value), table, checkpoint, [key], ARRIVAL, "upsert_table", trigger, state_partitions, name)


def read_upsert_table(spark, table: str, key: str = "key", value: str = "value") -> DataFrame:
    """Current contents of a table kept by :func:`start_upsert_table`."""
    return upsert.read_table(spark, table).select(key, value, "partition", "offset")


def start_table_publishing(records: DataFrame, table: str, topic: str, checkpoint: str, trigger: dict | None = None,
                           state_partitions: int | None = None) -> StreamingQuery:
    """Keep the upsert table of a record stream and publish its updates to ``topic``.

    Deletes are null values. Updates of a key within one batch are merged into
    the last; a key's updates stand in source order. A consumer that keeps the
    last value of every key holds the table, without any other input.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch.select("key", "value", *ARRIVAL), topic, batch_id)
    return _upsert(_latest_records(records, "key", "value"), table, checkpoint, ["key"], ARRIVAL, "table_publishing", trigger, state_partitions, also=publish)


def start_keyed_sink(records: DataFrame, topic: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write every record's key and value bytes to a topic folder. Each batch is
    published once, and the records of a key keep their offset order."""
    def sink(w):
        return w.foreachBatch(lambda b, i: publish_batch(b.select("key", "value", *ARRIVAL), topic, i)).start()
    return _start(records, checkpoint, "keyed_sink", trigger, sink)


def start_rekey_lookup(records: DataFrame, dictionary: DataFrame, field: str, table: str, checkpoint: str,
                       trigger: dict | None = None, state_partitions: int | None = None,
                       kafka_output: dict[str, str] | None = None) -> StreamingQuery:
    """Flagship stream: re-key keyed, non-deleted records by JSON member
    ``field``, look the derived key up with a default, and upsert one row per
    derived key (never retracted when a source key moves). With ``kafka_output``
    (``kafka.bootstrap.servers`` and ``topic``) each batch's rows are also
    published keyed by derived key."""
    t = records.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
        "partition", "offset", record_text("value").alias("value"))
    t = with_derived_key(t, "value", field).drop("value")
    t = lookup_with_default(t, dictionary, "derived_key", "lookup_value")
    rows = _latest_state(t, ["derived_key"], ARRIVAL, ["lookup_value"]).withColumn(upsert.DELETED, F.lit(False))

    def to_kafka(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.col("derived_key").cast("binary").alias("key"), F.col("lookup_value").cast("binary").alias("value")) \
            .write.format("kafka").options(**kafka_output).save()
    return _upsert(rows, table, checkpoint, ["derived_key"], ARRIVAL, "rekey_lookup", trigger, state_partitions,
                   also=to_kafka if kafka_output else None)


def read_rekey_table(spark, table: str) -> DataFrame:
    return upsert.read_table(spark, table).select("derived_key", "lookup_value")


def start_relay(records: DataFrame, target: str, checkpoint: str, trigger: dict | None = None,
                name: str = "relay") -> StreamingQuery:
    """Relay every record, bytes unchanged, to a topic folder. The file sink
    commits each batch once, so restarts neither lose nor repeat rows."""
    out = records.select("partition", "offset", F.col("key").alias("record_key"),
                         F.col("value").alias("record_value"))

    def sink(w):
        return w.format("parquet").outputMode("append").start(target)
    return _start(out, checkpoint, name, trigger, sink)


def start_person_state(updates: DataFrame, table: str, checkpoint: str,
                       trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Two-level person state from bulk list updates, kept in long form.

    Each update also contributes a marker row (inner key null) so an outer
    key exists even when its lists are empty or null.
    """
    rows = nested_state.with_markers(updates, nested_state.explode_bulk_updates(updates))
    state = _latest_state(rows, ["outer_key", "inner_key"], ("seq", "pos"), ["value"])
    state = state.withColumn(upsert.DELETED, F.lit(False))
    return _upsert(state, table, checkpoint, ["outer_key", "inner_key"], ("seq", "pos"), "person_state", trigger, state_partitions)


def read_person_state(spark, table: str) -> DataFrame:
    rows = upsert.read_table(spark, table)
    return nested_state.fold_entries(rows.select("outer_key", "inner_key", "value"))


def start_rule_matches(messages: DataFrame, conditions: DataFrame, target: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Append each (message, rule) match once to the topic folder ``target``.

    Every batch looks for a rule's candidates by the condition that is rarest in
    that batch, so that few messages are compared which don't match."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("message_id", "data").persist()
        try:
            rules = alerts.rules_from_conditions(conditions, batch)
            publish_batch(alerts.match_rules(batch, rules).select("message_id", "pref_id"), target, batch_id, order=())
        finally:
            batch.unpersist()

    def sink(w):
        return w.foreachBatch(each_batch).start()
    return _start(messages, checkpoint, "rule_matches", trigger, sink)


def start_market_enrichment(watch: DataFrame, market: DataFrame, table: str, topic: str,
                            checkpoint: str, trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Per subscriber, the latest watched symbol with the provider's answer.

    Each record is looked up by its value (tombstones find nothing); state
    keeps the latest per subscriber; every batch upserts the table and
    publishes its resolved rows (deletes as null symbols) to ``topic``.
    """
    w = watch.select("partition", "offset", record_text("key").alias("subscriber"),
                     record_text("value").alias("symbol")).where(F.col("subscriber").isNotNull())
    w = provider_lookup(w, market, "symbol")
    state = _latest_state(w, ["subscriber"], ARRIVAL, ["symbol", "payload", "provider_hit"])
    rows = state.withColumn(upsert.DELETED, F.col("symbol").isNull())
    return _upsert(rows, table, checkpoint, ["subscriber"], ARRIVAL, "market_enrichment", trigger, state_partitions, also=_answers_to(topic))


def _answers_to(topic: str):
    """Publish each resolved row of a batch as JSON, deletes as null values."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        message = F.when(~F.col(upsert.DELETED), F.to_json(F.struct("symbol", "payload", "provider_hit")))
        publish_batch(batch.select(F.col("subscriber").alias("key"), message.alias("value"), *ARRIVAL), topic, batch_id)
    return publish


def start_external_enrichment(watch: DataFrame, provider_factory: Callable[[], Callable[[str], object]], table: str, topic: str,
                              checkpoint: str, max_concurrency: int = 8, timeout_s: float = 30.0,
                              trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Per subscriber, the latest watched symbol with an external service's answer.

    Every batch asks the service once for each symbol among its updates,
    concurrently on the executors (see :func:`logtable.sinks.handlers.call_provider`),
    stores the answers and publishes them to ``topic``. Deletes make no call and
    are published as null values. A call that fails or exceeds ``timeout_s``
    fails the batch, which is retried from the checkpoint. Answers carry the
    position of their update, so one that comes late never replaces a newer one.
    """
    state = _latest_records(watch, "subscriber", "symbol")
    answer = "symbol string, payload string, provider_hit boolean"
    answered = state.select("*", F.lit("").alias("payload"), F.lit(True).alias("provider_hit"))
    upsert.create_table(watch.sparkSession, table, answered.schema, ["subscriber"], ARRIVAL)
    publish = _answers_to(topic)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        asked = batch.select("symbol").where(F.col("symbol").isNotNull()).distinct()
        answers = call_provider(asked, provider_factory, "symbol", answer, max_concurrency=max_concurrency, timeout_s=timeout_s)
        answered = batch.join(answers, "symbol", "left").withColumn("provider_hit", F.coalesce("provider_hit", F.lit(False))).persist()
        try:
            _compute_skipped(batch, upsert.write_batch(answered, table, batch_id, checkpoint))
            publish(answered, batch_id)
        finally:
            answered.unpersist()
            batch.unpersist()

    def sink(w):
        return w.outputMode("update").foreachBatch(each_batch).start()
    return _start(state, checkpoint, "external_enrichment", trigger, sink, state_partitions)


def read_market_table(spark, table: str) -> DataFrame:
    return upsert.read_table(spark, table).select("subscriber", "symbol", "payload", "provider_hit")


def start_watchlist_prices(watch: DataFrame, prices: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
                           state_partitions: int | None = None) -> StreamingQuery:
    """Every subscriber's watched symbol with that symbol's current price message.

    Both topics change: ``watch`` says which symbol a subscriber watches, ``prices``
    the message of a symbol. One query keeps the latest record of every key on
    either side. A batch first updates both sides' tables under ``table``; then
    subscribers that changed meet the current prices, and prices that changed meet
    the subscribers watching them. A joined row is ordered by the positions of the
    two records it comes from, so the result does not depend on how the topics
    interleave.
    """
    spark = watch.sparkSession
    sides = watch.select(F.lit("watch").alias("side"), "partition", "offset", record_text("key").alias("key"), record_text("value").alias("value")) \
        .union(prices.select(F.lit("price"), "partition", "offset", record_text("key"), record_text("value"))).where(F.col("key").isNotNull())
    state = _latest_state(sides, ["side", "key"], ARRIVAL, ["value"]).withColumn(upsert.DELETED, F.col("value").isNull())
    paths = {side: f"{table.rstrip('/')}/{side}" for side in ("watch", "price", "joined")}
    for side in ("watch", "price"):
        upsert.create_table(spark, paths[side], state.drop("side").schema, ["key"], ARRIVAL)
    order = ["offset", "partition", "price_offset", "price_partition"]
    upsert.create_table(spark, paths["joined"], T.StructType.fromDDL(JOINED_PRICES),
        ["subscriber"], order)

    def as_watch(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("key").alias("subscriber"), "offset", "partition", F.col("value").alias("symbol"))

    def as_price(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("key").alias("symbol"), F.col("offset").alias("price_offset"), F.col("partition").alias("price_partition"),
                           F.col("value").alias("price_message"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            changed = {side: batch.where(F.col("side") == side).drop("side") for side in ("watch", "price")}
            _compute_skipped(batch, *[upsert.write_batch(rows, paths[side], batch_id, checkpoint) for side, rows in changed.items()])
            subscribers = as_watch(changed["watch"]).join(as_price(upsert.read_table(spark, paths["price"])), "symbol", "left")
            repriced = as_watch(upsert.read_table(spark, paths["watch"])).join(as_price(changed["price"]), "symbol")
            joined = subscribers.unionByName(repriced).fillna(-1, ["price_offset", "price_partition"])
            upsert.write_batch(joined.withColumn(upsert.DELETED, F.col("symbol").isNull()), paths["joined"], batch_id, checkpoint)
        finally:
            batch.unpersist()

    def sink(w):
        return w.outputMode("update").foreachBatch(each_batch).start()
    return _start(state, checkpoint, "watchlist_prices", trigger, sink, state_partitions)


def read_watchlist_prices(spark, table: str) -> DataFrame:
    return upsert.read_table(spark, f"{table.rstrip('/')}/joined").select("subscriber", "symbol", "price_message")


def start_price_bars(ticks: DataFrame, target: str, checkpoint: str, lateness: str = "10 minutes",
                     trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Hourly OHLC bars per symbol with a lateness bound.

    An hour closes, and its bar is appended, when the newest create time seen
    is ``lateness`` past its end. Ticks of closed hours are dropped, late ticks
    of open hours count, and copies of a tick count once.
    """
    t = ticks.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
        "partition", "offset", "timestamp", record_text("key").alias("symbol"),
        record_text("value").alias("value"))
    t = with_tick_price(t).where(F.col("price").isNotNull()).drop("value")
    # Copies are told apart by hour, so a late tick counts as long as its hour is open.
    t = (t.withColumn("created", F.col("timestamp")).withWatermark("timestamp", lateness)
         .withColumn("w", F.window("timestamp", "1 hour")).drop("timestamp").dropDuplicates(["w", "partition", "offset"]))
    order = F.struct("created", "partition", "offset", F.col("price").alias("p"))
    bars = t.groupBy("w", "symbol").agg(
        F.min(order).alias("_first"), F.max(order).alias("_last"), F.max("price").alias("high"),
        F.min("price").alias("low"), F.count(F.lit(1)).alias("ticks"))
    out = bars.select("symbol", F.col("w.start").alias("hour"), F.col("_first.p").alias("open"), "high", "low",
                      F.col("_last.p").alias("close"), "ticks")

    def sink(w):
        return w.format("parquet").outputMode("append").start(target)
    return _start(out, checkpoint, "price_bars", trigger, sink, state_partitions)


def run_rekey_lookup_stream(spark, topic: str, dictionary: str | DataFrame, field: str, output: str,
                            checkpoint: str, fmt: str = "parquet", options: dict[str, str] | None = None,
                            **more) -> StreamingQuery:
    """The flagship as one call: read ``topic`` (key and value as bytes) and keep
    its table at ``output``, as :func:`start_rekey_lookup` does. ``dictionary`` is a
    path or a DataFrame with lookup_key and lookup_value."""
    d = spark.read.parquet(dictionary) if isinstance(dictionary, str) else dictionary
    return start_rekey_lookup(read_topic_stream(spark, topic, fmt=fmt, options=options), d, field, output, checkpoint, **more)


def start_tolerant_listener(records: DataFrame, accepted: str, rejected: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Consume JSON change records against the declared schema, past bad ones.

    Each micro-batch adds its accepted rows to one topic folder and its rejected
    records (raw bytes and the reason) to another. Redelivered records and
    replayed batches add nothing.
    """
    def take(fresh: DataFrame, batch_id: int) -> None:
        rows = listener.listener_rows(fresh).persist()
        try:
            publish_batch(listener.accepted(rows), accepted, batch_id, order=())
            publish_batch(listener.rejected(rows), rejected, batch_id, order=())
        finally:
            rows.unpersist()
    return _once_each(records, take, f"{accepted.rstrip('/')}-positions", checkpoint, "tolerant_listener", trigger)


def start_handler_dispatch(records: DataFrame, handler, receipts: str, checkpoint: str,
                           max_concurrency: int = 4, trigger: dict | None = None) -> StreamingQuery:
    """Hand every record with a value to ``handler(partition, offset, message)``
    on the executors and keep one receipt per record position in a topic folder.
    A handler failure fails the batch, which is retried from the checkpoint."""
    msgs = records.where(F.col("value").isNotNull()).select(
        "partition", "offset", record_text("value").alias("message"))

    def take(fresh: DataFrame, batch_id: int) -> None:
        publish_batch(dispatch_to_handler(fresh, handler, max_concurrency=max_concurrency), receipts, batch_id, order=())
    return _once_each(msgs, take, f"{receipts.rstrip('/')}-positions", checkpoint, "handler_dispatch", trigger)


def _once_each(records: DataFrame, take: Callable[[DataFrame, int], None], index: str, checkpoint: str, name: str,
               trigger: dict | None) -> StreamingQuery:
    """Give ``take`` each batch's records whose position is new, and remember them in the index of that path."""
    seen = SeenPositions(records.sparkSession, index)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = seen.unseen(batch).persist()
        try:
            take(fresh, batch_id)
            seen.add(fresh, batch_id, checkpoint)
        finally:
            fresh.unpersist()

    def sink(w):
        return w.foreachBatch(each_batch).start()
    return _start(records, checkpoint, name, trigger, sink)
