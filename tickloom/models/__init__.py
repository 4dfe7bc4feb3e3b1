"""Statistical models of accounts and trades."""
