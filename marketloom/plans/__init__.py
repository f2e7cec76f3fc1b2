"""Runnable queries and jobs. Each reads a directory of input tables and returns a DataFrame."""
