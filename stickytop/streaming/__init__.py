"""Structured Streaming jobs over the metric event stream and archive folders."""
