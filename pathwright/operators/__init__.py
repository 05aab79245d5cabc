"""DataFrame steps: each takes a DataFrame (and parameters) and returns a lazy DataFrame."""
