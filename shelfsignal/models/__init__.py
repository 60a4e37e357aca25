"""Statistical estimates and trained models built on the data marts.

Each model is fitted from sums or counts that Spark aggregates in a single pass, so training never
iterates over the full dataset and results do not depend on partitioning.
"""
