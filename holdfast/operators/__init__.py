"""DataFrame transformations. Operators do not read sources or write results."""
