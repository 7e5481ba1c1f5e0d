"""Analytics jobs for observations."""
