"""Data sources: landing tables, the watchlist file and message topics."""
