"""Structured Streaming jobs over the ad-click feed and the arriving action log."""
