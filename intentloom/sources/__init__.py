"""Sources and sinks: CSV and Parquet datasets, topics, lakehouse tables and the retraining inbox."""
