"""Ingestion into the bronze layer, which stores unmodified source values with lineage metadata."""
