"""Score documents, select training data and determine how often each document is sampled."""
