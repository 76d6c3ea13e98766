"""tripmart: trip-record analytics on Spark.

Loads monthly taxi and for-hire-vehicle files into accumulated tables without
duplicating rows on a rerun, cleans and deduplicates trips, joins them to the
zone lookup, computes revenue, fare-percentile and travel-time reports, and runs
data-quality checks. Everything is expressed with the DataFrame, Spark SQL and
Structured Streaming APIs so Catalyst plans the work.

Subpackages:

* ``sources``   - readers and writers for the raw files, lakes and tables
* ``functions`` - column expressions (keys, codes, bands, date helpers)
* ``operators`` - reusable DataFrame operators (dedup, joins, quantiles, merge)
* ``plans``     - the models, reports, loads and checks, one job per report
* ``streaming`` - incremental file loading with Structured Streaming
"""

__version__ = "0.1.0"
