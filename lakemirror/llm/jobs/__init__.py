"""Jobs that run the operators on a corpus directory with production settings."""
