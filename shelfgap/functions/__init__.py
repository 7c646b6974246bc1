"""Column expressions that use only built-in Spark functions.

Arguments of type `str` are SQL expressions, usually just a column name.
"""
