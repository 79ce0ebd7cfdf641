"""Spark jobs that match network flows to quota records and total usage per day."""
