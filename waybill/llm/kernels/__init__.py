"""Array code that tasks run on one bounded slice of rows at a time."""
