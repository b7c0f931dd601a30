"""Account-takeover screening for mobile login events, built on Spark.

Broker messages become a bronze table (parsed, pseudonymized, dated), bronze
becomes a cleaned silver table, and silver becomes per-account daily features
with a rule-based risk flag (gold). Around that core sit stream ingestion,
table upkeep, data-quality and broker reports, behavioural detectors and a
synthetic event generator. Everything is expressed with DataFrame and SQL
operators so that Catalyst plans it and the work spreads over the cluster.
"""

__all__ = ["config", "schemas"]
