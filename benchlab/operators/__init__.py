"""DataFrame operators: each takes DataFrames (and plain arguments) and returns
a lazily planned DataFrame, so callers compose them into one Spark plan."""
