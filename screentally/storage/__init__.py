"""Storage backends: versioned folders, the warehouse, CSV files, relational databases and scratch space."""
