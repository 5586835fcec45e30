"""DataFrame transformations that make up the daily loads."""
