"""Structured Streaming jobs that keep clean bars, truth, feed statistics and prediction
counts current as files land."""
