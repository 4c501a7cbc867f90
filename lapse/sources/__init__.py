"""Reading, normalising and writing the input and output tables."""
