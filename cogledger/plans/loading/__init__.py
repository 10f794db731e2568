"""Load and export jobs that each write to a new store and read the result back."""
