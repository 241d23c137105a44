"""DataFrame transformations, each with documented handling of invalid rows."""
