"""paylens: trip-pay analytics on Spark.

Reads monthly ride-hail trip records under one canonical schema, builds trip
panels with latency, minimum-pay, pay-ratio and take-rate columns from a
parameterised pay rule, and runs the analyses on top of them: zone, hour, day
and borough aggregates with exact quantiles, bunching shares at and around the
pay floor, modal-bin bunching over time, ratio distributions, decile profiles,
implied-rate estimation, incremental series upkeep and data audits.

Layout:
    sources/    canonical schemas, table readers, parquet/CSV sinks
    functions/  Column builders: numeric semantics and pay-rule columns
    operators/  reusable grouped operators (quantiles, histograms, bunching,
                distributed ntile, least squares, pivots)
    plans/      the panels and the named analyses, one function per query
    streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"
