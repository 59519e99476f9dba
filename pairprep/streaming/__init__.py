"""The feature job and line counters as Structured Streaming queries."""
