"""Data sources and sinks: Kafka topics, Parquet directories, databases and report files."""
