"""Training-data operators on text corpora and embedding tables."""
