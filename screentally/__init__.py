"""Load, clean, audit and analyse a movie rating service's data with PySpark."""

__version__ = "0.1.0"
