"""Research progress and unlocks per force."""
