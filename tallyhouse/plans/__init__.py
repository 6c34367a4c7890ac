"""Table-level pipelines: Bronze, Silver, Gold, checks, marts and profiles.

Each module has *transforms* (DataFrames in, DataFrame out) and *queries*
(``(spark, source_dir, ...) -> DataFrame``) that read the raw feeds and run the
whole chain lazily.
"""
