"""Batch operators of the warehouse: checks, dimensions, loads, deletes, reports."""
