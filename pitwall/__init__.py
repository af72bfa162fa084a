"""pitwall: motor-racing podium analytics on Apache Spark.

The package turns raw timing feeds (race calendar, result deliveries, laps and
weather samples) into one row per driver per race, keeps that table current,
derives rolling form, standings and circuit-history features with window
functions, and trains and applies MLlib classifiers that rank the likely podium
finishers of a coming race.

Layout:

- ``sources``   declared schemas, table readers and writers
- ``functions`` column expressions shared by the operators
- ``operators`` ``DataFrame -> DataFrame`` building blocks
- ``plans``     end-to-end jobs that read tables from a folder and run operators
- ``streaming`` incremental ingestion of landed races with Structured Streaming
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
