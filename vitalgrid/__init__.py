"""vitalgrid: entity-by-measure health analytics on Spark.

The library turns landed county health-measure records and census
demographic payloads into a ranked, segmented star schema (a county
dimension and a county x measure fact) and offers parameterised analyses,
data-quality reports, extracts and incremental/streaming refreshes over it.
Every step is a DataFrame transformation, so Catalyst plans the whole chain
and the work is spread over the cluster.

Layout:

* ``functions``  scalar column expressions (parsing, padding, rounding, bands)
* ``sources``    readers of landed data and writers of tables and extracts
* ``operators``  reusable distributed building blocks (dedup, ranks, ordered
                 positions, equal-count buckets, summaries, checks)
* ``plans``      the county-health models, analyses, reports and jobs
* ``streaming``  Structured Streaming ingest, upsert and running counts
"""

__version__ = "0.1.0"
