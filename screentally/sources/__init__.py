"""Readers for the initial dump (CSV files or Parquet tables) and the weekly incremental deliveries."""
