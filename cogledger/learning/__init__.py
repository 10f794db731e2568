"""Machine learning models trained on the latest import of each game."""
