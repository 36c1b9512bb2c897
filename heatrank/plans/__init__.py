"""Weather queries that return a DataFrame without writing any tables.

Each ``*_sql`` module implements the corresponding module's queries in DuckDB SQL, for the tests.
"""
