"""The core DataFrame operators: building sequences, scoring patterns, indexing and mining."""
