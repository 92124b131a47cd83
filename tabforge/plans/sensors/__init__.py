"""Wrist-sensor readings: partitioned storage, row numbering and per-participant statistics."""
