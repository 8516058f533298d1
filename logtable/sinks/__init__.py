"""Writers: topics and files, upsert tables, user handlers and delivery audits."""
