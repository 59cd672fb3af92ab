"""liftlab: conversion-funnel and controlled-experiment analytics on Spark.

The package turns the raw tables of an online shop (experiment catalog,
shopper profiles, arm assignments, behavioural events and checkout orders)
into per-shopper outcome rows, funnel and revenue summaries, data-quality
findings and per-experiment statistics (lift, z-test, Wald interval,
sample-ratio test, power) and a ship-or-hold decision. Every job is a lazy
DataFrame plan, so any number of experiments and segments run in one job.

Layout:
    functions  column expressions (time parsing, exact rounding, normal tails)
    sources    schemas, table loading, CSV/JSON/Parquet sinks and upserts
    operators  DataFrame -> DataFrame building blocks
    plans      whole jobs: one function of (spark, data_dir) per report
    streaming  Structured Streaming versions of the ingest and outcome jobs
"""

__version__ = "0.1.0"
