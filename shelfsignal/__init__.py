"""Retail promotion analytics on Spark.

Loads weekly point-of-sale extracts in each retailer's own layout, conforms them into shared marts
and infers promotion weeks from price drops.
"""

__version__ = "0.1.0"
