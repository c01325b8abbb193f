"""Whole jobs. Each takes a session and a data folder, and returns its result as a DataFrame.

A job that stores something also takes an ``output`` folder, and uses a scratch folder without one.
Beside a module, ``<module>_sql`` states the same results as plain DuckDB SQL for the tests.
"""
