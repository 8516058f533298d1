"""Readers for topic captures, live topics and reference tables."""

from logtable.sources.records import (
    RECORD_SCHEMA, decode_records, read_capture, read_table, record_text,
)
