"""Column-level building blocks: text cleaning, HTML parsing, number formatting."""
