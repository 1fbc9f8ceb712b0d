"""Named jobs.  Each takes ``(spark, root)`` where ``root`` is a folder of
Parquet tables, and returns a DataFrame; parameters are keyword arguments
with the defaults the jobs are documented with."""
