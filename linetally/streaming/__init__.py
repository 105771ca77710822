"""Structured Streaming jobs that update their results incrementally.

Each job takes a streaming DataFrame and an output directory for its tables and checkpoint. Without an ``interval``
it processes all available data and returns the result; with one, such as ``"1 minute"``, it runs until stopped.
Restarting with the same directory resumes from the checkpoint without data loss or duplicates.

No job sets a watermark, so late data is always counted and duplicate deliveries are always detected. State
therefore grows with the number of keys, and is kept on disk in RocksDB rather than on the heap.
"""
