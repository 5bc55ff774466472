"""Structured Streaming topic consumers and incrementally updated live views."""
