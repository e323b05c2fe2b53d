"""DataFrame-to-DataFrame operators: cleaning, checks, aggregations and profiles."""
