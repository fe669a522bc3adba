"""DataFrame-in, DataFrame-out operators: merges, history views, skew handling, sketches."""
