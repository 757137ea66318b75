"""DataFrame-in, DataFrame-out operators: cleaning, aggregation, scoring."""
