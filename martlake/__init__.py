"""martlake: a Spark-native retail data warehouse.

Raw feeds (customer CSV, product JSON, order lines, stock snapshots, web
events) go through bronze and silver layers into a star schema with Type 2
dimensions and sales, inventory, customer-activity and web facts, and on to
reporting views and BI measures. Every transformation is a lazy
``DataFrame -> DataFrame`` function built from Spark's own operators.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
