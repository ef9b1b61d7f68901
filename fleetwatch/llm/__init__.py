"""Training-data operations on document and embedding tables."""
