"""Readers and writers for the four source sheets: Parquet or CSV bundles, workbook folders and databases."""
