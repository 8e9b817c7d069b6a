"""Machine learning models trained on fund portfolios and flows."""
