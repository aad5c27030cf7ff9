"""Table sinks: plain Parquet directories whose writes can be safely interrupted and retried."""
