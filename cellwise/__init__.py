"""Validate and publish spreadsheet returns at scale on Spark.

Workbooks are flattened into one table of cells; datasets are located inside
free-form sheets by anchor texts; every extracted value is checked against
declarative rules; results are reported and datasets published as tables.
"""
