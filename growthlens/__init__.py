"""Growth analytics for an online shop, built on Spark DataFrames.

The package turns a web clickstream, order exports, customer accounts, ad spend
reports and experiment assignments into a tested star schema (sessions, orders,
customers, daily marketing) plus the analyses a growth team reads from it:
attribution, acquisition cost, return on ad spend, funnels, segments and A/B
significance.  Every operator is a function over DataFrames made of Spark's
built-in expressions, so the same code runs on a laptop or a cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
