"""DataFrame operators: panel analytics, normalisation, keys, ranking, graph walks, checks."""
