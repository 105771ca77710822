"""Bounded-size sketches that approximate aggregations whose exact results would require tracking every key."""
