"""Structured Streaming jobs over arriving purchase rows and tid-led lines."""
