"""Machine learning models trained across all games."""
