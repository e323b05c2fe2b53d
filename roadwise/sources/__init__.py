"""Readers and writers: Parquet tables, CSV, Avro landing files, JDBC and catalog tables."""
