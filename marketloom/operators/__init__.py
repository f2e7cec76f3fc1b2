"""DataFrame transformations that process all tickers at once."""
