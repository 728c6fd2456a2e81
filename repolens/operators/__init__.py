"""DataFrame-to-DataFrame operators: normalize, lookback, merge, join, aggregate, rank."""
