"""The reports kept current as trip records arrive (Structured Streaming)."""
