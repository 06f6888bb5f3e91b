"""Convert conversations in various layouts to training text with a loss mask."""
