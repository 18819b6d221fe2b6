"""DataFrame transformations. All seasons are processed in a single query plan."""
