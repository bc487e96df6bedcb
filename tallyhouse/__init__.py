"""Workforce analytics and an e-commerce data warehouse built on PySpark."""
