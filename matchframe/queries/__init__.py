"""All jobs and reports as ``(spark, data_dir)`` functions, where ``data_dir`` holds the standard tables.

Jobs write to a new scratch directory and return their main result. Where a result can be expressed
in plain SQL, the function is followed by a ``*_SQL`` reference query in DuckDB's dialect. It is written
from the specification, independently of the Spark implementation, and the tests compare the two.
"""
