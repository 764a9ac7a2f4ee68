"""txnrisk: transaction risk and data-quality analytics on Spark.

The package loads financial transactions from databases, JSON files and
message topics; cleans, converts and risk-labels them; profiles the entities
behind them; and publishes fact tables, trends and alerts, with quality gates,
change history and an audit trail along the way.

Every operator is a DataFrame-to-DataFrame function built from Spark's own
expressions, so Catalyst can push filters into scans, prune columns and pick
join strategies. I/O lives at the edges (``txnrisk.sources``), end-to-end jobs
in ``txnrisk.plans`` and streaming jobs in ``txnrisk.streaming``.
"""

from txnrisk.context import Policy, RunContext

__all__ = ["Policy", "RunContext"]
