"""rainfare: trip-duration-versus-weather analytics on Spark.

The package loads taxi trip records and daily weather observations, cleans and
deduplicates both, joins them by day and produces daily statistics, report
datasets and data-quality reports. Every job is a DataFrame function, so
Catalyst plans each query end to end.

Layout:

* ``schemas``    declared table schemas and the WMO weather code table
* ``functions``  column expressions (dates, durations, rounding, code decoding)
* ``operators``  DataFrame -> DataFrame building blocks (dedup, joins, upserts)
* ``sources``    readers, writers and table layouts
* ``plans``      the models, loads, reports and analyses built from operators
* ``streaming``  incremental versions of the trip load, daily stats and weather ingest
"""

__all__ = ["schemas", "functions", "operators", "sources", "plans", "streaming"]
