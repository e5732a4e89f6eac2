"""shelfcut: retail markdown planning on Apache Spark.

Given weekly snapshots of items by store (stock, prices, price elasticity and a
markdown calendar), shelfcut scores every permitted sequence of price cuts,
picks the one that earns the most, builds what-if scenarios around it,
projects weekly sales, margin and stock, and rolls the results up the product
hierarchy into current-position, weekly and per-markdown reports.

Every step is a DataFrame -> DataFrame function; see ``shelfcut.plans.jobs``
for the runnable jobs that read the input tables from a folder.
"""

from shelfcut.config import ModelConfig, DEFAULT_CONFIG

__all__ = ["ModelConfig", "DEFAULT_CONFIG"]
