"""DataFrame transformations. They do not read the system clock or modify stored tables."""
