"""Machine learning models trained on hits, words and links."""
