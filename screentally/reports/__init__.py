"""Exact reports. Each takes the eight tables and returns a DataFrame; thresholds and limits are parameters."""
