"""Transform the six raw tables into eight cleaned, normalised tables."""
