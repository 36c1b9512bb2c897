"""Writers for Parquet directories, catalog tables and relational databases."""
