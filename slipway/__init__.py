"""slipway: a Spark-native marina warehouse.

Raw operational tables (slip bookings, vendor work orders, subscription events and a
service-category lookup) are cleaned, loaded incrementally, resolved into canonical owners
and boats, summarized into an executive KPI mart and gated by data-quality checks. Every
job is a DataFrame plan built from Spark's own functions.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
