"""Reports and jobs. Functions named after a report take ``(spark, source_dir)`` where
``source_dir`` holds the raw feeds as ``<name>.parquet``, and return a lazy DataFrame."""
