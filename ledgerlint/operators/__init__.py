"""DataFrame-to-DataFrame operators: keys, cleaning, dedup, extraction, drift, linking."""
