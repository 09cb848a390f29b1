"""Jobs over a folder of tables.

Each job is a function ``(spark, root) -> DataFrame``: ``root`` is the folder
holding the input tables as ``<name>.parquet``. Jobs that store layers
(landing, Silver, Gold, warehouse) write below a fresh folder of the
session's shared work folder and return what they stored, read back.

Where a result can be stated in plain SQL, the statement sits beside the
job as a ``*_SQL`` constant (DuckDB dialect, over views named like the
tables); the tests run both and compare.
"""
