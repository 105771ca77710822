"""Exact reports on logs and text. Each takes lines or hits and returns a DataFrame without writing output."""
