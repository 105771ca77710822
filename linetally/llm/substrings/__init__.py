"""Exact substring deduplication that streams a corpus through suffix automata."""
