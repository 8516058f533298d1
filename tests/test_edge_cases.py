"""Small hand-built inputs for the behaviours that are easy to get wrong."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logtable.functions.json import string_member, with_members
from logtable.functions.text import escape_quotes, price_message, sorted_map_json
from logtable.operators import changelog, enrich, nested_state, sequences
from logtable.operators.lookup import lookup_with_default, with_derived_key

# Payload, key derived from member "f", and the symbol-style string member.
EXTRACTION = [
    ('{"f":"a"}', "a", "a"),
    ('{"f":""}', "", ""),
    ('{"f":12}', "12", None),
    ('{"f":"12"}', "12", "12"),
    ('{"f":1.50}', "1.5", None),
    ('{"f":1e3}', "1000.0", None),
    ('{"f":2.0}', "2.0", None),
    ('{"f":-7}', "-7", None),
    ('{"f":true}', "true", None),
    ('{"f":null}', "null", None),
    ('{"f":{"x":1}}', "", None),
    ('{"f":[1]}', "", None),
    ('{"f":"[1]"}', "[1]", "[1]"),
    ('{"f":"a","f":"b"}', "b", "b"),
    ('{"F":"a"}', "", None),
    ("{}", "", None),
    ('[{"f":"a"}]', "", None),
    ("{'f':'a'}", "", None),
    ('{"f":"a","g":', "", None),
    ("bad", "", None),
    ("", "", None),
    ('{"f":NaN}', "", None),
    ('{"f":"a"} x', "", None),
    (' {"f":"s\\u00e9g"} ', "s\u00e9g", "s\u00e9g"),
    ('{"g":{"h":1,"h":2},"f":"ok"}', "ok", "ok"),
]


def test_json_member_extraction(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _, _) in enumerate(EXTRACTION)], "i int, value string")
    out = with_derived_key(df, "value", "f")
    out = with_members(out, "value", ["f"], prefix="s_")
    out = out.select("i", "derived_key", string_member(F.col("s_f"), F.col("s_f_kind")).alias("text"))
    got = {r.i: (r.derived_key, r.text) for r in out.collect()}
    for i, (payload, key, text) in enumerate(EXTRACTION):
        assert got[i] == (key, text), payload


CHANGES = [
    (0, "a", '{"fieldName":"key1"}'),
    (1, "b", '{"fieldName":"key2"}'),
    (2, "a", '{"fieldName":"key9"}'),
    (3, None, '{"fieldName":"key3"}'),
    (4, "c", "bad"),
    (5, "b", None),
    (6, "d", '{"fieldName":"key2"}'),
]


@pytest.fixture
def change_log(spark):
    rows = [(0, off, k, v) for off, k, v in CHANGES]
    rows += [rows[1], rows[5]]  # redelivered copies change nothing
    return spark.createDataFrame(rows, "partition int, offset long, key string, value string")


def test_upsert_table_deletes_and_reduce_does_not(change_log):
    t = {r.key: r.offset for r in changelog.upsert_table(change_log).collect()}
    assert t == {"a": 2, "c": 4, "d": 6}
    a = {r.key: r.offset for r in changelog.reduce_latest(change_log).collect()}
    assert a == {"a": 2, "b": 1, "c": 4, "d": 6}


def test_changelog_per_record_and_merged(change_log):
    per = sorted(r.offset for r in changelog.table_to_changelog(change_log).collect())
    assert per == [0, 1, 2, 4, 5, 6]
    merged = changelog.merged_updates(change_log, 4).collect()
    assert sorted(r.offset for r in merged) == [1, 2, 4, 5, 6]


def test_rekey_keeps_every_derived_key(spark, change_log):
    keyed = change_log.where("key is not null and value is not null")
    d = with_derived_key(keyed, "value", "fieldName")
    latest = changelog.latest_by(d, ["derived_key"], changelog.ARRIVAL, [])
    dictionary = spark.createDataFrame([("key1", "value1"), ("key2", "value2"), ("key3", "value3")],
                                       "lookup_key string, lookup_value string")
    out = lookup_with_default(latest, dictionary, "derived_key", "lookup_value")
    got = {(r.derived_key, r.lookup_value, r.offset) for r in out.collect()}
    assert got == {("", "defaultLookupValue", 4), ("key1", "value1", 0), ("key2", "value2", 6),
                   ("key9", "defaultLookupValue", 2)}


def test_lookup_keeps_null_entries_and_defaults_absent_keys(spark):
    recs = spark.createDataFrame([("x",), ("y",), ("z",)], "k string")
    dictionary = spark.createDataFrame([("x", None), ("y", "Y")], "lookup_key string, lookup_value string")
    got = {r.k: r.v for r in lookup_with_default(recs, dictionary, "k", "v").collect()}
    assert got == {"x": None, "y": "Y", "z": "defaultLookupValue"}


# Operational messages made up for the test.
MESSAGES = [
    ("NEW ORDER 1", "order", True),
    ("PAYMENT 2", "payment", False),
    ("PAYMENT for ORDER 3", "order", True),
    ("new order 4", None, True),
    ("Purchase 5", None, True),
    ("BORDER", "order", True),
    ("heartbeat", None, False),
    (None, None, False),
    ("\uff2f\uff32\uff24\uff25\uff32", None, False),  # full-width letters
    ("OR\u00adDER", None, False),  # soft hyphen inside the word
]


def test_first_match_unmatched_and_keywords(spark):
    df = spark.createDataFrame([(i, m) for i, (m, _, _) in enumerate(MESSAGES)], "i int, message string")
    routed = enrich.first_match(df, enrich.default_enrichers(), on_unmatched="keep")
    got = {r.i: r.enricher for r in routed.collect()}
    assert got == {i: e for i, (_, e, _) in enumerate(MESSAGES)}
    quarantined = {r.i for r in enrich.unmatched(df, enrich.default_enrichers()).collect()}
    assert quarantined == {i for i, (_, e, _) in enumerate(MESSAGES) if e is None}
    kept = {r.i for r in enrich.keyword_filter(df).collect()}
    assert kept == {i for i, (_, _, k) in enumerate(MESSAGES) if k}


def test_unmatched_message_fails_by_default(spark):
    df = spark.createDataFrame([("heartbeat",)], "message string")
    with pytest.raises(Exception, match="No enricher found for the message"):
        enrich.first_match(df, enrich.default_enrichers()).collect()


def test_two_level_state_merges_and_keeps_nulls(spark):
    updates = spark.createDataFrame(
        [(0, "g1", [("p1", "a"), ("p2", "b"), ("p1", "c")]),
         (1, "g1", [("p2", None), None, (None, "x")]),
         (2, "g2", []),
         (3, "g3", None),
         (4, None, [("p9", "z")])],
        "seq long, outer_key string, persons array<struct<id:string, attributes:string>>")
    entries = nested_state.apply_single_updates(nested_state.explode_bulk_updates(updates))
    maps = nested_state.fold_to_maps(entries, nested_state.outer_keys(updates))
    got = {r.outer_key: r.persons for r in maps.collect()}
    assert got == {"g1": {"p1": "c", "p2": None}, "g2": {}, "g3": {}}
    payloads = {r.outer_key: r.payload for r in nested_state.export_payloads(maps).collect()}
    assert payloads["g1"] == '{"g1":{"p1":"c","p2":null}}'
    assert payloads["g2"] == '{"g2":{}}'


# An alert envelope made up for the test.
ENVELOPE = ('{"alert2": {"prefID": 808, "destinationType": "PAGER", "ruleTxt": '
            '"(\\"54\\" in data and data[\\"54\\"]==\\"2\\")"}}')


def test_export_formats(spark):
    maps = spark.createDataFrame([(1, {"b": "2", "a": "1"}), (2, {}), (3, None),
                                  (4, {"q": 'say "hi"\n', "s": None, "t": "it's \u00e9\\"})],
                                 "i int, m map<string,string>")
    got = {r.i: r.j for r in maps.select("i", sorted_map_json("m").alias("j")).collect()}
    assert got == {1: '{"a":"1","b":"2"}', 2: "{}", 3: "null",
                   4: '{"q":"say \\"hi\\"\\n","s":null,"t":"it\'s \u00e9\\\\"}'}
    txt = spark.createDataFrame([("{'a':\"it's\"}",)], "t string")
    assert txt.select(escape_quotes("t")).first()[0] == '{\\"a\\":\\"it\\"s\\"}'
    px = spark.createDataFrame([(5.0,), (0.125,), (1.005,), (-1.0,), (12.344999,)], "p double")
    got = [r[0] for r in px.select(price_message(F.lit("AAPL"), F.col("p"))).collect()]
    assert got == ['{"symbol": "AAPL", "price": "5.0"}', '{"symbol": "AAPL", "price": "0.13"}',
                   '{"symbol": "AAPL", "price": "1.0"}', '{"symbol": "AAPL", "price": "-1.0"}',
                   '{"symbol": "AAPL", "price": "12.34"}']


def test_gaps_and_lateness_cross_block_boundaries(spark):
    offsets = [0, 1, 2, 5, 6, 9, 10, 11, 20, 21]
    t0 = dt.datetime(2026, 11, 2)
    stamps = {0: 0, 1: 10, 2: 5, 5: 20, 6: 7, 9: 30, 10: 31, 11: 1, 20: 40, 21: 39}
    rows = [("t", 0, o, t0 + dt.timedelta(seconds=stamps[o])) for o in offsets]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")
    for block in (1, 3, 4, 1000):
        gaps = {(r.gap_start, r.gap_end, r.missing)
                for r in sequences.offset_gaps(df.select("topic", "partition", "offset"), block).collect()}
        assert gaps == {(3, 4, 2), (7, 8, 2), (12, 19, 8)}
        late = {(r.offset, r.lateness_us) for r in sequences.late_records(df, block=block).collect()}
        assert late == {(2, 5_000_000), (6, 13_000_000), (11, 30_000_000), (21, 1_000_000)}


def test_large_and_small_numbers_print_as_plain_decimals(spark):
    df = spark.createDataFrame([('{"f":1e7}',), ('{"f":-2.5E-5}',), ('{"f":12345678901}',)], "value string")
    got = [r.derived_key for r in with_derived_key(df, "value", "f").collect()]
    assert got == ["10000000.0", "-0.000025", "12345678901"]
    px = spark.createDataFrame([(12345678.904,)], "p double")
    assert px.select(price_message(F.lit("X"), F.col("p"))).first()[0] == '{"symbol": "X", "price": "12345678.9"}'


def test_text_after_a_json_object_is_not_json(spark):
    bad = ['{"a":"x"}}', '{"a":"x"}{"b":1}', '{"a":"x"} junk }', '{"a":"x"},{"a":"y"}', '{"a":"x"', '[{"a":"x"}]', "{'a':'x'}"]
    good = ['{"a":"x"}', ' {"a":"x"} \n', '{"b":[1],"a":"x"}']
    rows = spark.createDataFrame([(t,) for t in bad + good], "t string")
    got = {r.t: r.j_ok for r in with_members(rows, "t", ["a"]).select("t", "j_ok").collect()}
    assert got == {t: t in good for t in bad + good}


def test_large_prices_print_in_full(spark):
    rows = spark.createDataFrame([(1e18,), (-1e18,), (9e13,)], "p double")
    got = [r[0] for r in rows.select(price_message(F.lit("S"), F.col("p"))).collect()]
    assert [g.split('"')[7] for g in got] == ["1000000000000000000.0", "-1000000000000000000.0", "90000000000000.0"]


def test_listener_keeps_numbers_as_written(spark):
    from logtable.operators.listener import listener_rows

    values = ['{"fieldName":1.50,"op":1e3,"note":"7 \\"8\\" 9.0","amount":2.0}', '{"x":[1,-2.0],"fieldName":-0,"updatedBy":true,"fieldName":12345678901234567890.10}',
              '{"fieldName":"1.50","op":null}', '{"fieldName":1.50}}']
    df = spark.createDataFrame([(0, i, b"k", bytearray(v.encode())) for i, v in enumerate(values)],
                               "partition int, offset long, key binary, value binary")
    got = [(r.status, r.field_name, r.op, r.updated_by, r.note) for r in listener_rows(df).orderBy("offset").collect()]
    assert got == [("ok", "1.50", "1e3", None, '7 "8" 9.0'), ("ok", "12345678901234567890.10", None, "true", None),
                   ("ok", "1.50", None, None, None), ("rejected", None, None, None, None)]
