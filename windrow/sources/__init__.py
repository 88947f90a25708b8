"""Readers for input tables and files, and storage for the intermediate tables shared between jobs."""
