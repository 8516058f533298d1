"""Structured Streaming forms of the jobs: topic streams in, upsert tables and topics out."""
