"""Table-level operators: tokenising, weighting, matching, ranking, numbering."""
