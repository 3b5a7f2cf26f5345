"""The Parquet warehouse, the end-to-end pipeline and ready-made jobs."""
