"""DataFrame -> DataFrame steps of the results, features, serving, scoring and metrics jobs."""
