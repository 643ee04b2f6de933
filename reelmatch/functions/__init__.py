"""Column functions: expressions to use in `select`, `where` and `groupBy`."""
