"""Scan ingestion: parsing and validating reports, and merging them into the warehouse tables."""
