"""Shared operator utilities: word and token arrays, and helpers for running vectorized code in Spark tasks."""
