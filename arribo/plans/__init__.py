"""Runnable jobs: each reads the warehouse tables from a folder, runs one
plan end to end and returns its result as a DataFrame."""
