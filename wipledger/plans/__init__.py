"""Jobs: each reads the working-set tables under a data folder and returns its result DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet table
per name (``costs.parquet``, ``contracts.parquet``, ...). Jobs that also
write tables take an optional ``out_dir``.
"""
