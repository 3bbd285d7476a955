"""Time-series alignment and pair-similarity search on Spark.

Raw, gappy observations (daily stock quotes, hourly page-view shards) become
regular series on a shared day calendar; the series are packed into vectors,
and the search finds every target series whose cosine similarity with the
element-wise average, minimum or maximum of a *pair* of candidate series is
above a threshold.

Sub-packages:

* ``sources``   -- fixed-schema readers and writers (parquet, headerless CSV).
* ``functions`` -- Column expressions: strict date parsing, vector arithmetic,
  SQL-callable vector functions, title canonicalisation.
* ``operators`` -- DataFrame -> DataFrame building blocks: cleaning, calendar,
  alignment, filling, vectors, pairs and the tiled pair search.
* ``plans``     -- end-to-end jobs over a folder of tables.
* ``streaming`` -- incremental and Structured Streaming versions of the jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
