"""Approximate queries with known error, computed from bounded-size sketches or from a sample."""
