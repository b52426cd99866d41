"""End-to-end batch jobs composed from the sources, cleaning, quality, storage and reports packages."""
