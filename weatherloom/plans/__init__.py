"""Composed jobs: the whole collector, ingestion and appends, written as tables."""
