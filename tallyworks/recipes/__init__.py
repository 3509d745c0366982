"""Short example reports, each demonstrating one building block on full source tables.

Use them as starting points for ad hoc queries. Like jobs, recipes are functions that take ``(spark, data_dir)``.
"""
