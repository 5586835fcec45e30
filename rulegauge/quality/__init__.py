"""Data quality checks for malformed log input and silent data loss in the loads."""
