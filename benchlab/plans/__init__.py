"""Named jobs: each function takes (spark, tables_dir), reads the tables it
needs from that folder and returns the job's result as a DataFrame. Where a
job's result can be stated in SQL, the module also holds that SQL (for
DuckDB over the same tables, registered as views under their names); the
tests compare the two."""
