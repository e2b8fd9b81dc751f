"""Reusable warehouse operators: surrogate keys, SCD2 merge, dedup, ranking, quantiles, checks, storage."""
