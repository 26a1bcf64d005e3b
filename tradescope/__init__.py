"""tradescope: monthly import-trade statistics on Spark.

Turns stored report pages and a CSV lake into typed fact tables, joins them
into an enriched monthly mart and answers the dashboard and data-quality
questions over it, all as DataFrame plans.
"""

__version__ = "0.1.0"
