"""quadrant: ratings, partitioning and spatio-temporal analytics as Spark DataFrame jobs.

Sub-packages:

* ``sources``   typed readers for the stored tables and parsers for the raw text feeds
* ``functions`` reusable column expressions (strict number and time parsing, spatial
                predicates, bucket rules) and SQL function registration
* ``operators`` DataFrame-in, DataFrame-out building blocks
* ``plans``     whole jobs that read a table folder, run operators and write results
* ``streaming`` Structured Streaming versions of the ingest and counting jobs
"""

__version__ = "0.1.0"
