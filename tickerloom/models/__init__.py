"""Statistical models fitted to financial statements and returns."""
