"""Batch jobs. Each reads input tables or an upstream job's output and writes its results to a workspace."""
