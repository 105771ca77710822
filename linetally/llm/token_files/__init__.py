"""Compressed storage for token ids: a context-mixing model, a range coder, and the file format."""
