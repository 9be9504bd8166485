"""Feature engineering transforms that are fitted once, optionally saved, and then applied row by row."""
