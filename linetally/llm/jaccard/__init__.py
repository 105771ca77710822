"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with token combinations."""
