"""Named views over each game's latest import, plus the four balance views."""
