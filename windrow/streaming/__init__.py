"""Structured Streaming jobs that apply the batch operators to incoming data."""
