"""Spark ML models trained on the warehouse tables.

Each job publishes its model to an output directory and uses the saved version for scoring.
"""
