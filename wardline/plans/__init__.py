"""Ingestion, transformation, incremental updates and export for the raw (bronze) and derived (silver) layers."""
