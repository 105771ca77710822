"""Algorithms that treat ``key,value`` pairs as a directed graph. All expect deduplicated ``[src, dst]`` links."""
