"""An n-gram language model, trained in Spark and memory-mapped by workers for scoring."""
