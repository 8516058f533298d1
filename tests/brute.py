"""Plain-Python statements of what each job returns, record by record.

They read the same Parquet tables with pyarrow and follow the job
definitions directly, with Python's own JSON reader and dictionaries.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq

DEFAULT_LOOKUP = "defaultLookupValue"
CUT = datetime(2026, 11, 5, tzinfo=timezone.utc)


def rows(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def text(b):
    return None if b is None else b.decode("utf-8", "replace")


def _no_constants(x):
    raise ValueError(x)


def strict(s):
    """(object, True) for strict, complete JSON; repeated names keep the last."""
    if s is None:
        return None, False
    try:
        return json.loads(s, parse_constant=_no_constants), True
    except ValueError:
        return None, False


def obj(s):
    o, ok = strict(s)
    return o if ok and isinstance(o, dict) else None


def as_text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if v is None:
        return "null"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return repr(v)
    return ""


def derived_key(value, field="fieldName"):
    o = obj(value)
    if o is None or field not in o:
        return ""
    return as_text(o[field])


def distinct_records(base, name):
    seen = {}
    for r in rows(base, name):
        seen[(r["topic"], r["partition"], r["offset"])] = r
    return list(seen.values())


def latest(records, key_fn, order_fn):
    best = {}
    for r in records:
        k = key_fn(r)
        if k is None:
            continue
        if k not in best or order_fn(r) > order_fn(best[k]):
            best[k] = r
    return best


def arrival(r):
    return (r["offset"], r["partition"])


# --- change log -----------------------------------------------------------

def rekey_lookup_latest(base):
    lk = {r["lookup_key"]: r["lookup_value"] for r in rows(base, "lookup_entries")}
    out = {}
    for r in rows(base, "change_records"):
        if r["key"] is None or r["value"] is None:
            continue
        d = derived_key(text(r["value"]))
        out[d] = lk[d] if d in lk else DEFAULT_LOOKUP
    return {(k, v) for k, v in out.items()}


def rekey_by_json_field(base):
    return {(r["partition"], r["offset"], text(r["key"]), derived_key(text(r["value"])))
            for r in distinct_records(base, "change_records") if r["value"] is not None}


def lookup_with_default(base):
    lk = {r["lookup_key"]: r["lookup_value"] for r in rows(base, "lookup_entries")}
    out = set()
    for r in distinct_records(base, "change_records"):
        if r["key"] is None or r["value"] is None:
            continue
        d = derived_key(text(r["value"]))
        out.add((r["partition"], r["offset"], d, lk[d] if d in lk else DEFAULT_LOOKUP))
    return out


def _table(records, key="key"):
    best = latest([r for r in records if r["key"] is not None], lambda r: text(r["key"]), arrival)
    return best


def changelog_table(base):
    best = _table(rows(base, "change_records"))
    return {(k, text(r["value"]), r["partition"], r["offset"]) for k, r in best.items() if r["value"] is not None}


def reduce_latest(base):
    rs = [r for r in rows(base, "change_records") if r["key"] is not None and r["value"] is not None]
    best = latest(rs, lambda r: text(r["key"]), arrival)
    return {(k, text(r["value"]), r["partition"], r["offset"]) for k, r in best.items()}


def table_to_changelog(base):
    return {(text(r["key"]), text(r["value"]), r["partition"], r["offset"])
            for r in distinct_records(base, "change_records") if r["key"] is not None}


def changelog_merged_updates(base):
    rs = [r for r in rows(base, "change_records") if r["key"] is not None]
    best = latest(rs, lambda r: (text(r["key"]), r["offset"] // 10000), arrival)
    return {(k[0], k[1], text(r["value"]), r["partition"], r["offset"]) for k, r in best.items()}


def changelog_compaction(base):
    rs = [r for r in rows(base, "change_records") if r["key"] is not None]
    best = latest(rs, lambda r: r["key"], arrival)
    return {(k, r["value"], r["partition"], r["offset"]) for k, r in best.items()}


def escape_payload_quotes(base):
    return {(r["partition"], r["offset"], text(r["value"]).replace("'", '"').replace('"', '\\"'))
            for r in distinct_records(base, "change_records") if r["value"] is not None}


def peek_relay(base):
    out = []
    for r in rows(base, "change_records"):
        k = text(r["key"]) if r["key"] is not None else "null"
        v = text(r["value"]) if r["value"] is not None else "null"
        out.append((r["partition"], r["offset"], f"Processing key: {k}, value: {v}"))
    return sorted(out)


def derived_key_usage(base):
    lk = {r["lookup_key"] for r in rows(base, "lookup_entries")}
    recs, srcs = defaultdict(int), defaultdict(set)
    for r in distinct_records(base, "change_records"):
        if r["key"] is None or r["value"] is None:
            continue
        d = derived_key(text(r["value"]))
        recs[d] += 1
        srcs[d].add(text(r["key"]))
    return {(d, recs[d], len(srcs[d]), d in lk) for d in recs}


def source_key_moves(base):
    keys, last = defaultdict(set), {}
    for r in distinct_records(base, "change_records"):
        if r["key"] is None or r["value"] is None:
            continue
        k, d = text(r["key"]), derived_key(text(r["value"]))
        keys[k].add(d)
        if k not in last or arrival(r) > last[k][0]:
            last[k] = (arrival(r), d)
    return {(k, len(v), last[k][1]) for k, v in keys.items() if len(v) >= 2}


def tolerant_json_listener(base):
    out = set()
    for r in distinct_records(base, "change_records"):
        if r["value"] is None:
            out.add((r["partition"], r["offset"], "tombstone", None, None, None, None, None))
            continue
        o = obj(text(r["value"]))
        ok = o is not None
        if ok:
            for f in ("fieldName", "op", "updatedBy", "note"):
                if isinstance(o.get(f), (dict, list)):
                    ok = False
            a = o.get("amount")
            if a is not None and (isinstance(a, bool) or not isinstance(a, (int, float))):
                ok = False
        if not ok:
            out.add((r["partition"], r["offset"], "rejected", None, None, None, None, None))
            continue

        written = json.loads(text(r["value"]), parse_int=str, parse_float=str)

        def s(f):
            v = written.get(f)
            return None if v is None else as_text(v)
        a = o.get("amount")
        out.add((r["partition"], r["offset"], "ok", s("fieldName"), s("op"),
                 None if a is None else float(a), s("updatedBy"), s("note")))
    return out


# --- prices -------------------------------------------------------------

DECIMAL = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")


def tick_price(value):
    o = obj(value)
    if o is None or "price" not in o:
        return None
    p = o["price"]
    if isinstance(p, bool):
        return None
    if isinstance(p, (int, float)):
        x = float(p)
    elif isinstance(p, str) and DECIMAL.match(p):
        x = float(p)
    else:
        return None
    return x if math.isfinite(x) else None


def latest_price_table(base, cut=None):
    rs = [r for r in rows(base, "price_ticks") if cut is None or r["timestamp"] <= cut]
    best = _table(rs)
    return {(k, text(r["value"]), r["partition"], r["offset"]) for k, r in best.items() if r["value"] is not None}


def price_table_as_of(base):
    return latest_price_table(base, CUT)


def price_changelog(base):
    return {(text(r["key"]), text(r["value"]), r["partition"], r["offset"])
            for r in distinct_records(base, "price_ticks") if r["key"] is not None}


def price_tick_messages(base):
    out = set()
    for r in distinct_records(base, "price_ticks"):
        if r["key"] is None or r["value"] is None:
            continue
        x = tick_price(text(r["value"]))
        if x is None:
            continue
        p = repr(math.floor(x * 100 + 0.5) / 100)
        s = text(r["key"])
        out.add((r["partition"], r["offset"], s, '{"symbol": "' + s + '", "price": "' + p + '"}'))
    return out


def price_snapshot_diff(base):
    b = {k: v for k, v, _, _ in latest_price_table(base, CUT)}
    a = {k: v for k, v, _, _ in latest_price_table(base)}
    out = set()
    for k in set(a) | set(b):
        if k not in b:
            out.add((k, "insert", None, a[k]))
        elif k not in a:
            out.add((k, "delete", b[k], None))
        elif a[k] != b[k]:
            out.add((k, "update", b[k], a[k]))
    return out


def priced_ticks(base):
    out = []
    for r in distinct_records(base, "price_ticks"):
        if r["key"] is None or r["value"] is None:
            continue
        x = tick_price(text(r["value"]))
        if x is not None:
            out.append((text(r["key"]), r["timestamp"], r["partition"], r["offset"], x))
    return out


def price_bars_hourly(base):
    groups = defaultdict(list)
    for s, ts, p, o, x in priced_ticks(base):
        groups[(s, ts.replace(minute=0, second=0, microsecond=0))].append((ts, p, o, x))
    out = set()
    for (s, h), ticks in groups.items():
        ticks.sort()
        xs = [t[3] for t in ticks]
        out.add((s, h, ticks[0][3], max(xs), min(xs), ticks[-1][3], len(ticks)))
    return out


def price_key_mismatch(base):
    out = set()
    for r in distinct_records(base, "price_ticks"):
        if r["key"] is None or r["value"] is None:
            continue
        o = obj(text(r["value"]))
        if o is not None and isinstance(o.get("symbol"), str) and o["symbol"] != text(r["key"]):
            out.add((r["partition"], r["offset"], text(r["key"]), o["symbol"]))
    return out


def quote_symbol_tagging(base):
    out = set()
    for r in distinct_records(base, "quote_feed"):
        o = obj(text(r["value"]))
        s = o.get("mdsymbol") if o is not None else None
        out.add((r["partition"], r["offset"], s if isinstance(s, str) else "DefaultMDSymbol"))
    return out


def latest_quote_by_symbol(base):
    best = {}
    for r in distinct_records(base, "quote_feed"):
        o = obj(text(r["value"]))
        if o is None or not isinstance(o.get("mdsymbol"), str):
            continue
        p = o.get("price")
        if isinstance(p, bool) or not isinstance(p, (int, float)):
            continue
        k = o["mdsymbol"]
        order = (r["timestamp"], r["partition"], r["offset"])
        if k not in best or order > best[k][0]:
            best[k] = (order, float(p), r["partition"], r["offset"])
    return {(k, v[1], v[2], v[3]) for k, v in best.items()}


# --- watch --------------------------------------------------------------

def _watch(base):
    best = _table(rows(base, "watch_updates"))
    return {k: text(r["value"]) for k, r in best.items() if r["value"] is not None}


def market_data_enrichment(base):
    md = {r["symbol"]: r["payload"] for r in rows(base, "market_data")}
    return {(k, s, md.get(s), s in md) for k, s in _watch(base).items()}


def async_lookup_enrich(base):
    md = {r["symbol"]: r["payload"] for r in rows(base, "market_data")}
    out = set()
    for r in distinct_records(base, "watch_updates"):
        if r["key"] is None or r["value"] is None:
            continue
        s = text(r["value"])
        out.add((r["partition"], r["offset"], text(r["key"]), s, md.get(s), s in md))
    return out


def watch_subscribers_per_symbol(base):
    md = {r["symbol"] for r in rows(base, "market_data")}
    n = defaultdict(int)
    for s in _watch(base).values():
        n[s] += 1
    return {(s, c, s in md) for s, c in n.items()}


# --- messages -----------------------------------------------------------

def _messages(base):
    return [(r["partition"], r["offset"], text(r["value"])) for r in distinct_records(base, "text_messages")]


def contains_filter(base):
    return {(p, o, m) for p, o, m in _messages(base) if m is not None and "ORDER" in m}


def keyword_filter(base):
    return {(p, o, m) for p, o, m in _messages(base)
            if m is not None and any(k in m.lower() for k in ("order", "purchase", "transaction"))}


def first_match_enrichment(base):
    out = set()
    for p, o, m in _messages(base):
        if m is None:
            continue
        if "ORDER" in m:
            out.add((p, o, "order", "Enriched Order Message"))
        elif "PAYMENT" in m:
            out.add((p, o, "payment", "Enriched Payment Message"))
    return out


def unmatched_messages(base):
    return {(p, o, m, "No enricher found for the message") for p, o, m in _messages(base)
            if m is None or ("ORDER" not in m and "PAYMENT" not in m)}


def message_handler_dispatch(base):
    return {(p, o, m) for p, o, m in _messages(base) if m is not None}


# --- envelopes and alerts -----------------------------------------------

def _alerts(base):
    out = []
    for r in distinct_records(base, "envelopes"):
        o = obj(text(r["value"]))
        if o is None or not isinstance(o.get("alert2"), dict):
            continue
        a = o["alert2"]
        p = a.get("prefID")
        if p is None:
            pref = 0
        elif isinstance(p, bool):
            pref = None
        elif isinstance(p, int):
            pref = p if -2**31 <= p < 2**31 else None
        elif isinstance(p, str) and re.fullmatch(r"-?[0-9]+", p) and -2**31 <= int(p) < 2**31:
            pref = int(p)
        else:
            pref = None
        d, t = a.get("destinationType"), a.get("ruleTxt")
        out.append((r["partition"], r["offset"], r["timestamp"], pref,
                    d if isinstance(d, str) else None, t if isinstance(t, str) else None))
    return out


def alert_envelope_load(base):
    return {(p, o, pref, d, t) for p, o, _, pref, d, t in _alerts(base)}


def _orders(base):
    out = set()
    for r in distinct_records(base, "envelopes"):
        o = obj(text(r["value"]))
        if o is None or not isinstance(o.get("order"), dict):
            continue
        d = o["order"]

        def s(f):
            return d.get(f) if isinstance(d.get(f), str) else None
        q = d.get("qty")
        out.add((r["partition"], r["offset"], s("orderId"), s("symbol"),
                 q if isinstance(q, int) and not isinstance(q, bool) else None, s("side")))
    return out


def envelope_orders(base):
    return _orders(base)


def envelope_order_totals(base):
    n, q = defaultdict(int), defaultdict(list)
    for _, _, _, s, qty, side in _orders(base):
        n[(s, side)] += 1
        if qty is not None:
            q[(s, side)].append(qty)
    return {(s, side, c, sum(q[(s, side)]) if q[(s, side)] else None) for (s, side), c in n.items()}


def _definitions(base):
    best = {}
    for p, o, ts, pref, d, t in _alerts(base):
        if pref is None or pref == 0:
            continue
        if pref not in best or (ts, p, o) > best[pref][0]:
            best[pref] = ((ts, p, o), d, t)
    return best


def alert_definitions_latest(base):
    return {(k, v[1], v[2]) for k, v in _definitions(base).items()}


def alert_rule_match(base):
    rules = defaultdict(set)
    for c in rows(base, "alert_conditions"):
        rules[c["pref_id"]].add((c["tag"], c["expected"]))
    out = set()
    for m in rows(base, "tag_messages"):
        data = dict(m["data"] or [])
        for pid, conds in rules.items():
            if all(data.get(t) is not None and data.get(t) == e for t, e in conds):
                out.add((m["message_id"], pid))
    return out


def alert_notifications(base):
    d = _definitions(base)
    return {(m, p, d[p][1]) for m, p in alert_rule_match(base) if p in d}


# --- two-level state ----------------------------------------------------

def _person_entries(base):
    ups = sorted((r for r in rows(base, "person_updates") if r["outer_key"] is not None), key=lambda r: r["seq"])
    state = {}
    for u in ups:
        m = state.setdefault(u["outer_key"], {})
        for item in u["persons"] or []:
            if item is None or item["id"] is None:
                continue
            m[item["id"]] = item["attributes"]
    return state


def attribute_upsert(base):
    return {(k, i, v) for k, m in _person_entries(base).items() for i, v in m.items()}


def person_attribute_store(base):
    return {(k, tuple(sorted(m.items()))) for k, m in _person_entries(base).items()}


def nested_map_export(base):
    out = set()
    for k, m in _person_entries(base).items():
        inner = json.dumps(dict(sorted(m.items())), ensure_ascii=False, separators=(",", ":"))
        out.add((k, "{" + json.dumps(k, ensure_ascii=False) + ":" + inner + "}"))
    return out


def map_message_publish(base):
    out = set()
    for r in rows(base, "map_messages"):
        v = r["value"]
        payload = "null" if v is None else json.dumps(dict(sorted(v)), ensure_ascii=False, separators=(",", ":"))
        out.add((r["msg_id"], r["topic"], r["key"], payload))
    return out


def publish_audit(base):
    n = defaultdict(int)
    for r in rows(base, "map_messages"):
        n[r["topic"]] += 1
    return {(t, c, "ok") for t, c in n.items()}


# --- capture audits -----------------------------------------------------

TOPICS = ("change_records", "price_ticks", "quote_feed", "watch_updates", "envelopes", "text_messages")


def _all(base, tables=TOPICS):
    out = []
    for t in tables:
        out += rows(base, t)
    return out


def _all_distinct(base, tables=TOPICS):
    seen = {}
    for r in _all(base, tables):
        seen[(r["topic"], r["partition"], r["offset"])] = r
    return list(seen.values())


def topic_partition_summary(base):
    n_rows = defaultdict(int)
    for r in _all(base):
        n_rows[(r["topic"], r["partition"])] += 1
    g = defaultdict(list)
    for r in _all_distinct(base):
        g[(r["topic"], r["partition"])].append(r)
    out = set()
    for (t, p), rs in g.items():
        offs = [r["offset"] for r in rs]
        out.add((t, p, len(rs), n_rows[(t, p)] - len(rs), min(offs), max(offs), max(offs) - min(offs) + 1 - len(rs),
                 sum(r["value"] is None for r in rs), sum(r["key"] is None for r in rs)))
    return out


def redelivered_records(base):
    n = defaultdict(int)
    for r in _all(base):
        n[(r["topic"], r["partition"], r["offset"])] += 1
    return {(t, p, o, c) for (t, p, o), c in n.items() if c > 1}


def offset_gaps(base):
    g = defaultdict(set)
    for r in _all(base):
        g[(r["topic"], r["partition"])].add(r["offset"])
    out = set()
    for (t, p), offs in g.items():
        s = sorted(offs)
        for a, b in zip(s, s[1:]):
            if b - a > 1:
                out.add((t, p, a + 1, b - 1, b - a - 1))
    return out


def late_records(base):
    g = defaultdict(list)
    for r in _all_distinct(base):
        g[(r["topic"], r["partition"])].append(r)
    out = set()
    for (t, p), rs in g.items():
        rs.sort(key=lambda r: r["offset"])
        m = None
        for r in rs:
            if m is not None and r["timestamp"] < m:
                d = m - r["timestamp"]
                out.add((t, p, r["offset"], r["timestamp"], (d.days * 86400 + d.seconds) * 10**6 + d.microseconds))
            m = r["timestamp"] if m is None else max(m, r["timestamp"])
    return out


def _key_counts(base):
    n = defaultdict(int)
    for r in _all_distinct(base):
        if r["key"] is not None:
            n[(r["topic"], text(r["key"]))] += 1
    return n


def key_activity_top(base):
    per = defaultdict(list)
    for (t, k), c in _key_counts(base).items():
        per[t].append((-c, k.encode("utf-8"), k, c))
    out = set()
    for t, items in per.items():
        items.sort()
        for i, (_, _, k, c) in enumerate(items[:20], 1):
            out.add((t, i, k, c))
    return out


def hot_keys_exact(base):
    n = _key_counts(base)
    tot = defaultdict(int)
    for (t, _), c in n.items():
        tot[t] += c
    return n, tot


def message_volume_hourly(base):
    g = defaultdict(lambda: [0, 0, set()])
    for r in _all_distinct(base):
        h = r["timestamp"].replace(minute=0, second=0, microsecond=0)
        e = g[(r["topic"], h)]
        e[0] += 1
        e[1] += r["value"] is None
        if r["key"] is not None:
            e[2].add(text(r["key"]))
    return {(t, h, e[0], e[1], len(e[2])) for (t, h), e in g.items()}


def distinct_keys_exact(base):
    g = defaultdict(set)
    for r in _all(base):
        if r["key"] is not None:
            g[(r["topic"], r["timestamp"].replace(minute=0, second=0, microsecond=0))].add(text(r["key"]))
    return {k: len(v) for k, v in g.items()}


def _valid_utf8(b):
    try:
        b.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def payload_validity_summary(base):
    g = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in _all_distinct(base):
        e = g[r["topic"]]
        e[0] += 1
        e[1] += r["value"] is None
        e[2] += r["key"] is None
        e[3] += r["key"] is not None and not _valid_utf8(r["key"])
        e[4] += r["value"] is not None and not _valid_utf8(r["value"])
    return {(t, *e) for t, e in g.items()}


JSON_TOPICS = ("change_records", "price_ticks", "quote_feed", "envelopes")


def _kind(v):
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    if isinstance(v, str):
        return "string"
    if isinstance(v, (int, float)):
        return "number"
    return "object" if isinstance(v, dict) else "array"


def payload_field_profile(base):
    n = defaultdict(int)
    for r in _all_distinct(base, JSON_TOPICS):
        o = obj(text(r["value"]))
        if o is None:
            continue
        for f, v in o.items():
            n[(r["topic"], f, _kind(v))] += 1
    return {(*k, c) for k, c in n.items()}


def bad_payload_quarantine(base):
    out = set()
    for r in _all_distinct(base, JSON_TOPICS):
        if r["value"] is None:
            continue
        t = text(r["value"])
        if not _valid_utf8(r["value"]):
            reason = "invalid_utf8"
        else:
            o, ok = strict(t)
            reason = "not_json" if not ok else (None if isinstance(o, dict) else "not_object")
        if reason:
            out.add((r["topic"], r["partition"], r["offset"], reason, t))
    return out


def lookup_key_conflicts(base):
    import unicodedata
    g = defaultdict(list)
    for r in rows(base, "lookup_entries"):
        g[unicodedata.normalize("NFC", r["lookup_key"].strip().lower())].append(r["lookup_key"])
    return {(k, len(v), tuple(sorted(v, key=lambda s: s.encode("utf-8")))) for k, v in g.items() if len(v) >= 2}


def key_lifecycle(base):
    g = defaultdict(list)
    for r in distinct_records(base, "change_records"):
        if r["key"] is not None:
            g[text(r["key"])].append(r)
    out = set()
    for k, rs in g.items():
        rs.sort(key=arrival)
        out.add((k, len(rs), sum(r["value"] is None for r in rs), rs[0]["partition"], rs[0]["offset"],
                 rs[-1]["partition"], rs[-1]["offset"], rs[-1]["value"] is not None))
    return out


def key_recreations(base):
    g = defaultdict(list)
    for r in distinct_records(base, "change_records"):
        if r["key"] is not None:
            g[text(r["key"])].append(r)
    out = set()
    for k, rs in g.items():
        rs.sort(key=arrival)
        n = sum(1 for a, b in zip(rs, rs[1:]) if a["value"] is None and b["value"] is not None)
        if n:
            out.add((k, n))
    return out


def tombstone_only_keys(base):
    return {(k, n, lp, lo) for k, n, d, _, _, lp, lo, _ in key_lifecycle(base) if n == d}


def order_market_price(base):
    ticks = defaultdict(list)
    for s, ts, p, o, x in priced_ticks(base):
        ticks[s].append((ts, p, o, x))
    created = {(r["partition"], r["offset"]): r["timestamp"] for r in rows(base, "envelopes")}
    out = set()
    for p, o, order_id, symbol, qty, _ in _orders(base):
        last = max((t for t in ticks[symbol] if t[0] <= created[p, o]), default=(None,) * 4)
        out.add((p, o, order_id, symbol, qty, last[3], last[0]))
    return out


RULE_TOKEN = re.compile(r'\s*(?:("[^"\\]*")|(\w+)|(==|[()\[\]]))')


def rule_terms(rule):
    """The (tag, expected) pairs of a rule text, read token by token; empty if it can't be read."""
    at, tokens = 0, []
    while at < len(rule or "") and rule[at:].strip():
        m = RULE_TOKEN.match(rule, at)
        if not m:
            return set()
        tokens.append(m.group().strip() if not m.group(1) else m.group(1))
        at = m.end()
    out = set()
    while True:
        term, tokens = tokens[:12], tokens[12:]
        if len(term) < 12 or not (term[1][0] == term[10][0] == '"') \
                or term != ["(", term[1], "in", "data", "and", "data", "[", term[1], "]", "==", term[10], ")"]:
            return set()
        out.add((term[1][1:-1], term[10][1:-1]))
        if not tokens:
            return out
        if tokens.pop(0) != "and":
            return set()


def alert_rule_text_load(base):
    return {(pref, tag, expected) for pref, (_, _, rule) in _definitions(base).items() for tag, expected in rule_terms(rule)}
