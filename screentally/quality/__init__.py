"""Data quality profiles, audits and rejects: jobs that count or list violations of database-style constraints."""
