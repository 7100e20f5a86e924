"""Scans, sources and sinks: raw fetch tables, the NDJSON landing zone, Bronze date partitions,
rule tables and materialised warehouse tables."""
