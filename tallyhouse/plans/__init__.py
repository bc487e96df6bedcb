"""Business jobs and reports. Any function taking ``(spark, data_dir)`` is a runnable query."""
