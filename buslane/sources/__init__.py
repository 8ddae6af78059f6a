"""Sources and sinks: delivered tables, CSV exports and catalog tables."""

from buslane.sources.raw import read_delivered_csv, read_raw, read_raw_tables, with_null_tokens

__all__ = ["read_delivered_csv", "read_raw", "read_raw_tables", "with_null_tokens"]
