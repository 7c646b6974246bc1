"""Shelfgap audits a retail stock allocator with PySpark and reports what it failed to ship."""

__version__ = "0.2.0"
