"""Detect license texts and notices by text matching."""
