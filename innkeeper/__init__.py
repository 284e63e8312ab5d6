"""innkeeper: dimensional warehouse building blocks on Spark DataFrames.

The package stages change extracts with data-quality rules, maintains type 1
and type 2 dimensions, loads facts with point-in-time surrogate-key lookups,
builds a calendar dimension, audits every load and computes reporting marts.
Every operator is a function from DataFrames to DataFrames; reading and
writing happen at the edges (``innkeeper.sources``), runs are composed in
``innkeeper.plans`` and ``innkeeper.streaming``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "hotel"]
