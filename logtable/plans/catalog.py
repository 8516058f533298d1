"""Names of the batch jobs, for the command line."""

from __future__ import annotations

from logtable.plans import (alert_jobs, audit_jobs, changelog_jobs, message_jobs, price_jobs,
                            publish_jobs, state_jobs, watch_jobs)

_MODULES = (changelog_jobs, price_jobs, watch_jobs, message_jobs, alert_jobs, state_jobs,
            publish_jobs, audit_jobs)
_HELPERS = {"rekey_lookup", "alert_rows", "order_rows", "load_rule_texts", "rule_matches", "definitions", "person_state", "map_payloads",
            "all_records", "watch_records", "watch_table", "enrich_latest", "external_lookup", "recorded_answers",
            "normalized_key", "run_map_publish"}


def batch_jobs() -> dict:
    """Every public ``(spark, base)`` job of the plan modules, by name."""
    jobs = {}
    for m in _MODULES:
        for name in dir(m):
            fn = getattr(m, name)
            if (callable(fn) and not isinstance(fn, type) and not name.startswith("_") and getattr(fn, "__module__", "") == m.__name__
                    and name not in _HELPERS and name[0].islower()):
                jobs[name.removesuffix("_job")] = fn
    return jobs


INPUT_TABLES = ("change_records", "price_ticks", "quote_feed", "watch_updates", "envelopes",
                "text_messages", "tag_messages", "person_updates", "map_messages", "lookup_entries",
                "market_data", "alert_conditions")


def register_views(spark, base: str, jobs: list[str] | None = None) -> list[str]:
    """Register the input tables under ``base`` and the batch jobs as temporary
    views, so they can be queried with Spark SQL by name. Views are lazy:
    a job runs only when a query reads its view. Jobs that write outputs
    are left out unless named.
    Returns the registered names."""
    from pyspark.errors import AnalysisException

    from logtable.sources.records import read_table

    names = []
    for t in INPUT_TABLES:
        try:
            read_table(spark, base, t).createOrReplaceTempView(t)
        except AnalysisException:  # a table this folder does not hold
            continue
        names.append(t)
    side_effects = {"alert_rule_text_load", "external_market_lookup", "order_market_price", "publish_audit", "broker_topic_publish", "message_handler_dispatch"}
    for name, fn in batch_jobs().items():
        if (jobs is None and name not in side_effects) or (jobs is not None and name in jobs):
            fn(spark, base).createOrReplaceTempView(name)
            names.append(name)
    return names
