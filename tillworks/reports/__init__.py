"""Batch reports on sales, customers, products and payments.

Each module defines its reports as DataFrame transformations, followed by the named queries that run
them on a directory of shop tables.
"""
