"""Structured Streaming versions of the incremental results (per-policy losses, age mart, issue counts)."""
