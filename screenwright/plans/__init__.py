"""Warehouse plans composed from the operators: staging, Silver, metrics, scoring, marts, reports,
analysis queries, data-quality checks and the gated build jobs."""
