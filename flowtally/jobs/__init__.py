"""Stateful jobs: cursors, partition writes and run logs."""
