"""Core transformations: data cleaning, the fact table and the maintenance KPIs.

All transformations take and return DataFrames; file I/O is handled by ``millwright.jobs``.
"""
