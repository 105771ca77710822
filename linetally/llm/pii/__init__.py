"""Finding and redacting personal data, in built-in functions alone and without a shuffle.

Loose patterns propose overlapping spans. Boosted trees, compiled to one SQL expression, score each span from its format
and its context, and a threshold calibrated for each kind decides.
"""
