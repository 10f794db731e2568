"""Stock levels per force."""
