"""Reusable DataFrame operators: deduplication, distributed ranks and
quantiles, rule checks, slowly-changing dimensions, upserts, time series,
filters and paging, and table profiles."""
