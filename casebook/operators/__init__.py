"""DataFrame operators used by the studies."""
