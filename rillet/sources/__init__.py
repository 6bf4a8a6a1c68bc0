"""Readers for recorded tables and stream sources for live or replayed input."""
