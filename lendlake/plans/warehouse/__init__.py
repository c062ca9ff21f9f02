"""Data lifecycle management: warehouse export, archiving and erasure."""
