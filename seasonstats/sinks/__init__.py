"""Output sinks: versioned Parquet tables and the document store built on them."""
