"""DataFrame-to-DataFrame operators the extracts are composed of."""
