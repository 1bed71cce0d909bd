"""Named jobs. Each takes ``(spark, folder)``, where ``folder`` holds the
tables as ``<name>.parquet``, and returns a DataFrame."""
