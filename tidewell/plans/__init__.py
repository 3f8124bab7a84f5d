"""Named jobs: functions of ``(spark, tables_dir)`` that return a DataFrame."""
