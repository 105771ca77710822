"""Storage for intermediate results and incremental job state."""
