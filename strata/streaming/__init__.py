"""Structured Streaming jobs: landed records to Silver, and landed CSV to Bronze."""
