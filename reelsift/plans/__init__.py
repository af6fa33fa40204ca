"""End-to-end jobs.  Functions named ``run_*`` take ``(spark, tables_dir)``
and read the Parquet tables under that folder; the others take DataFrames."""
