"""A dimensional warehouse of companies, share prices and regional unemployment on PySpark."""

__version__ = "0.1.0"
