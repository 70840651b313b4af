"""Structured Streaming loads over landing folders of arriving extract files."""
