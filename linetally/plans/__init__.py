"""End-to-end batch jobs that compute and publish results.

Rerunnable jobs write to named subdirectories of their output directory and overwrite only those, leaving the rest
of the directory untouched.
"""
