"""Writers: versioned Parquet tables and write reports."""
