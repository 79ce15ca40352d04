"""Predefined queries over a data directory containing the lender's tables.

Each query takes a Spark session and the data directory, and returns a DataFrame. `catalog` lists
the queries, and `outputs` defines the output locations for those that write tables.
"""
