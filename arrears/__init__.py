"""arrears: data-quality, canonicalisation and recovery analytics for collections data on Spark.

The library turns raw, messy debt-collection extracts (borrowers, accounts, agents, calls,
payments and their satellite sources) into trusted golden tables, audit tables, KPIs,
attribution and experiment readouts. Every step is a lazy DataFrame transformation that
Catalyst plans; nothing is collected to the driver.

Layout:
    sources    reading raw tables with exact source order, declared schemas, sinks
    functions  column expressions (strict time-zone conversion, validity, ratios, parsing)
    operators  reusable DataFrame operators (dedup, survivorship, links, as-of join)
    plans      business compositions: golden and clean layers, audits, profiling,
               metrics, attribution, features, experiments, monitoring, incremental work
    streaming  Structured Streaming maintenance of golden tables
    jobs       one function per named job, taking (spark, table_root)
"""

__version__ = "0.1.0"
