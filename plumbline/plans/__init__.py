"""The warehouse jobs, each a function of ``(spark, folder)`` returning a DataFrame.

``folder`` holds one Parquet file per raw extract.  Jobs that write tables put
them in a fresh folder under ``spark.sql.warehouse.dir`` and return what they
wrote.
"""
