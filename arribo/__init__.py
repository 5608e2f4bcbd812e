"""arribo: a Spark warehouse of yearly tourist arrivals.

The package loads flat arrival records into a continent -> region -> country
hierarchy with a year dimension and a fact table, keeps the keys and checks of
that schema, and reports yearly totals and averages by continent and by
transport mode.  Every job is a DataFrame plan; nothing passes through the
Spark driver except small scalars and the plans themselves.
"""

from arribo.sources.warehouse import Star, read_star, write_star, empty_star

__all__ = ["Star", "read_star", "write_star", "empty_star"]
