"""Reports over a directory of tables. Each report is a function taking ``(spark, data_dir)``."""
