"""Structured Streaming monitors over append-only governance logs."""
