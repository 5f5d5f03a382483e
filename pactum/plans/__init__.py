"""Jobs: functions of ``(spark, data_dir)`` that read the stored tables of
``data_dir`` and return one result DataFrame. Jobs that must persist
tables write them below the session's shared checkpoint folder."""
