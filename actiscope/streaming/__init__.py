"""Structured Streaming jobs over the activity feed and the device pings."""
