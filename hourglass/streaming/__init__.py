"""Running totals over time-entry files arriving as a stream (Structured Streaming)."""
