"""Structured Streaming jobs. Each keeps its progress in a checkpoint folder, so a
stopped query restarts where it left off without losing or repeating input."""
