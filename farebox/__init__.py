"""farebox: trip-record analytics on Spark.

Load trip feeds from Parquet, CSV or delivered line tables; stage, type and
deduplicate them; stack the services and attach zones; compute monthly and
hourly revenue; run data-quality suites; and store results as partitioned,
appended, merged, managed or JDBC tables.

Every public function is a plain DataFrame or Column transformation, so Spark
plans and runs the work; nothing passes rows through the Python driver.
"""

__version__ = "0.1.0"
