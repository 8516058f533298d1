"""Upsert and reduce against a plain dictionary replay, whatever the row order
and partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logtable.operators import changelog, nested_state

records = st.lists(
    st.tuples(st.integers(0, 2), st.sampled_from(["a", "b", "c", "A", "a ", None]),
              st.one_of(st.none(), st.text(max_size=3))),
    min_size=0, max_size=40)


def _replay(rows, deletes):
    table = {}
    for off, part, key, value in sorted(rows, key=lambda r: (r[0], r[1])):
        if key is None:
            continue
        if value is None:
            if deletes:
                table.pop(key, None)
            continue
        table[key] = (value, part, off)
    return {(k, v, p, o) for k, (v, p, o) in table.items()}


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=records, parts=st.integers(1, 5), seed=st.randoms())
def test_upsert_and_reduce_match_replay(spark, rows, parts, seed):
    data = [(off, part, key, value) for off, (part, key, value) in enumerate(rows)]
    data += [data[i] for i in range(0, len(data), 7)]  # redelivered copies
    seed.shuffle(data)
    df = spark.createDataFrame(data, "offset long, partition int, key string, value string").repartition(parts)
    up = {(r.key, r.value, r.partition, r.offset) for r in changelog.upsert_table(df).collect()}
    assert up == _replay(data, deletes=True)
    red = {(r.key, r.value, r.partition, r.offset) for r in changelog.reduce_latest(df).collect()}
    assert red == _replay(data, deletes=False)


updates = st.lists(st.tuples(st.sampled_from(["g1", "g2", None]),
                             st.one_of(st.none(), st.lists(st.one_of(st.none(), st.tuples(
                                 st.sampled_from(["p1", "p2", None]), st.one_of(st.none(), st.text(max_size=2)))),
                                 max_size=4))), max_size=12)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ups=updates, parts=st.integers(1, 4))
def test_person_state_matches_replay(spark, ups, parts):
    data = [(seq, g, items) for seq, (g, items) in enumerate(ups)]
    want = {}
    for seq, g, items in data:
        if g is None:
            continue
        m = want.setdefault(g, {})
        for it in items or []:
            if it is not None and it[0] is not None:
                m[it[0]] = it[1]
    df = spark.createDataFrame(data, "seq long, outer_key string, persons array<struct<id:string,attributes:string>>")
    df = df.repartition(parts)
    entries = nested_state.apply_single_updates(nested_state.explode_bulk_updates(df))
    got = {r.outer_key: r.persons for r in nested_state.fold_to_maps(entries, nested_state.outer_keys(df)).collect()}
    assert got == want
