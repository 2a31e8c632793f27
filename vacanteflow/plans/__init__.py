"""Jobs: functions of (spark, location) that read the stored tables and run one query or load."""
