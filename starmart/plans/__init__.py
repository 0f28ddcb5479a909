"""Jobs and named queries: each query function takes ``(spark, folder)``,
reads the extract tables of that folder and returns a DataFrame.  Where a
query's result can be stated in SQL, a DuckDB statement of it sits beside the
function as a constant, over views named after the extract tables."""
