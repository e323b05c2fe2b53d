"""Continuous and incremental ingest of export lines."""
