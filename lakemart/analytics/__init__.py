"""Reports on top of the star schema. Each takes a catalog, so it runs on exports or on a stored warehouse."""
