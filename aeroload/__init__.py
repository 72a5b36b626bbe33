"""aeroload: airborne-allergen monitoring as composable Spark DataFrame jobs.

The package extracts paginated JSON from a monitoring service, assembles report
headers with their detail readings, normalises names, coordinates and dates,
checks keys and loads a small warehouse incrementally, then classifies each
day's measurements against per-allergen thresholds for map and table reports.

Subpackages:

* ``functions`` - Column -> Column building blocks (text, parsing, banding, time).
* ``operators`` - DataFrame -> DataFrame operators (projection, joins, checks,
  batching, page handling, statistics).
* ``sources`` - readers and writers: files, JDBC, the REST fetch and the
  warehouse store with restartable appends.
* ``plans`` - the load specifications, the warehouse refresh and the reports.
* ``streaming`` - Structured Streaming jobs over landed pages.
* ``jobs`` - one entry point per job, taking a SparkSession and the folder
  holding the raw tables.
"""

__version__ = "0.1.0"
