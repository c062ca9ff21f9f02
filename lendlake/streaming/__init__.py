"""Structured Streaming jobs. Late-arriving rows must never be lost to a watermark."""
