"""Structured Streaming jobs. None sets a watermark, so late data is never dropped."""
