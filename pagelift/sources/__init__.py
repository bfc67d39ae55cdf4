"""Data sources: stored tables, export files, and the paginated API (live or recorded)."""
