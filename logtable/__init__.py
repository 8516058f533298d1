"""logtable: keyed message logs as Spark tables.

Turns topic captures (Kafka-style keyed records) into latest-value tables and
change streams, re-keys and reshapes JSON payloads, enriches records from lookup
tables, providers and ordered rules, keeps two-level keyed state, and publishes
results, in batch and with Structured Streaming. Every operator is a plain
function from DataFrame to DataFrame built on Spark's public API.
"""

__all__ = ["session", "sources", "sinks", "functions", "operators", "plans", "streaming"]
