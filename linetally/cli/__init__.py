"""Command-line interface. Each command runs one job, reading input paths and writing to an output directory."""
