"""Writers for delimited text, per-source outputs, typed tables and SequenceFiles."""
