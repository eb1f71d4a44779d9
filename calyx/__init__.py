"""calyx: profiling and clustering of numeric measurement tables on Spark.

The package turns delivered measurement records into clean, current
readings, profiles them (counts, moments, exact and approximate quantiles,
correlation), scales them, fits and applies k-means models, and evaluates
clusterings by silhouette and against known labels. Every job is a Spark
DataFrame plan; only model-sized values (a few centres, bounds or
statistics) ever reach the driver.

Layout:

* ``calyx.sources``    readers: parquet tables, delimited text, raw upload lines
* ``calyx.functions``  column expressions: validity, distances, label cleaning
* ``calyx.operators``  reusable DataFrame operators (dedup, profiling,
                       scaling, clustering, evaluation, quality checks)
* ``calyx.plans``      the named jobs over the survey tables, one function
                       of ``(spark, data_dir)`` each
* ``calyx.streaming``  Structured Streaming versions of the delivery jobs
"""

__version__ = "0.1.0"
