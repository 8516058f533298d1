"""As-of joins over any block size, rule texts, and the text of derived number keys."""

import datetime as dt
import random

import pytest
from logtable.operators.as_of import in_force
from logtable.operators.lookup import with_derived_key

T0 = dt.datetime(2026, 11, 2)


@pytest.mark.parametrize("block_rows", [1, 9, 1000])
def test_state_in_force_with_ties_and_a_hot_key(spark, block_rows):
    rng = random.Random(block_rows)
    keys = ["hot"] * 6 + ["a", "A", "a ", None]
    states = [(rng.choice(keys), T0 + dt.timedelta(seconds=rng.randint(5, 30)), rng.randint(0, 2), i, float(i)) for i in range(150)]
    events = [(i, rng.choice(keys + ["none"]), T0 + dt.timedelta(seconds=rng.randint(0, 40))) for i in range(120)]
    schema = "key string, timestamp timestamp, partition int, offset long, price double"
    got = in_force(spark.createDataFrame(events, "id int, key string, timestamp timestamp"), spark.createDataFrame(states, schema),
                   "key", ["price"], block_rows=block_rows).collect()
    want = {(i, k, t, max((s[1:] for s in states if k is not None and s[0] == k and s[1] <= t), default=(None,))[-1]) for i, k, t in events}
    assert len(got) == len(events) and {tuple(r) for r in got} == want
    nothing = in_force(spark.createDataFrame(events, "id int, key string, timestamp timestamp"), spark.createDataFrame([], schema), "key", ["price"])
    assert {r["price"] for r in nothing.collect()} == {None}


TEXTS = {
    '("55" in data and data["55"]=="XY")': {("55", "XY")},
    ' ( "a b" in data and data [ "a b" ] == "" )and("x" in data and data["x"]=="and (#)")\n': {("a b", ""), ("x", "and (#)")},
    '("a" in data and data["a"]=="1") and ("a" in data and data["a"]=="1")': {("a", "1")},
    '("a"in data and data["a"]=="1")': {("a", "1")},
    '("a" in data and data["b"]=="1")': None,
    '("a" IN data and data["a"]=="1")': None,
    '("a" in data and data["a"]=="1") or ("b" in data and data["b"]=="1")': None,
    '("a" in data and data["a"]=="1") a nd ("b" in data and data["b"]=="1")': None,
    'and ("a" in data and data["a"]=="1") ("b" in data and data["b"]=="1")': None,
    '("a" in data and data["a"]=="1") and': None,
    '# and ("a" in data and data["a"]=="1")': None,
    '#': None, '': None, '("a" in data and data["a"]=="\\"")': None, '(("a" in data and data["a"]=="1"))': None,
}


def test_derived_keys_of_numbers(spark):
    digits = "123456789012345678901234567890123456789012345"
    want = {"12345678901234567890.0": "12345678901234567000.0", digits: digits, f"-{digits}": f"-{digits}", "1.50": "1.5", "1e3": "1000.0",
            "-0": "0", "7": "7", "1e400": "1e400", "2.0": "2.0"}
    df = spark.createDataFrame([(n, '{"f": "x", "n": [1], "f": %s}' % n) for n in want], "n string, value string")
    assert {r["n"]: r["derived_key"] for r in with_derived_key(df, "value", "f").collect()} == want
