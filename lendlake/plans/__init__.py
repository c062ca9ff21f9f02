"""Batch jobs by business area: transformations and the entry points that persist their output."""
