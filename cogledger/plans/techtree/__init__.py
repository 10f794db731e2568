"""Graph analysis of the games' tech trees."""
