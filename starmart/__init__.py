"""starmart: a Spark-native e-commerce order warehouse.

The package lands raw marketplace extracts, types and validates them, keeps a
star schema of six history-keeping (type-2) dimensions plus an append-only
sales fact, and answers sales questions with rollups, cubes, rankings,
month-over-month trends and dashboard tables. Everything is expressed as
DataFrame transformations so that Catalyst plans it and the work spreads over
the cluster.

Layout:
    functions/  column expressions (cleaning, strict typing, dates, money)
    sources/    Parquet and CSV readers and writers for the raw extracts
    operators/  reusable warehouse operators (surrogate keys, SCD2, ranking,
                exact quantiles, checked broadcast, data-quality checks,
                run storage)
    plans/      the jobs: import, dimensions, fact, refresh, reports,
                dashboards, analytics, approximate aggregates, planning
                insights and the monthly backfill
    streaming/  Structured Streaming variants of the loads
    jobs.py     one entry point per job, taking (spark, source_dir)
    __main__    the command line (python -m starmart --list)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
