"""Lightweight models trained with Spark on the help desk tables."""
