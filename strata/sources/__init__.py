"""Sources and sinks: Parquet layers, landed CSV text and CSV exports."""
