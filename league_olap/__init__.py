"""league_olap: a Spark-native analytics engine for a federated football league store.

The package lands JSON feeds, CSV alias files and relational exports, reconciles team
names through alias lookups, builds a star schema of matches and team results, and
computes league tables, cubes, subtotals, pivots, running totals and distribution
statistics. Results are written as tables or as paged JSON collections.

Every operator takes and returns DataFrames and runs as ordinary Spark jobs, so the
same code serves a laptop and a large cluster.
"""

__version__ = "0.1.0"
