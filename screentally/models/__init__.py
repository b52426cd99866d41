"""Similarity, duplicate detection, clustering and prediction on the cleaned tables."""
