"""tripyard: monthly taxi-trip lake jobs on Apache Spark.

The package turns raw monthly trip deliveries into a layered lake (Bronze,
Silver, Gold), profiles their quality, aggregates demand marts, keeps a
catalog of the layers and replaces months in warehouse tables. Everything
is expressed with the DataFrame and Spark SQL APIs so that Catalyst plans
the work and it scales out with the cluster.

Layout:

* ``functions``  column expressions (casts, calendar, predicates, text)
* ``operators``  DataFrame -> DataFrame building blocks
* ``sources``    table readers, the lake's storage layout and listings
* ``plans``      jobs over a folder of tables, each ``(spark, root) -> DataFrame``
* ``streaming``  Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
