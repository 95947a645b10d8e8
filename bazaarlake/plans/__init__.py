"""Named jobs.  Each takes a Spark session and the folder holding the
catalog's Parquet tables and returns the job's result DataFrame.  Where a
result can be stated exactly in SQL, the module carries that statement as a
DuckDB reference query over the same tables, used by the test suite."""
