"""Batch jobs that load, publish and maintain stored tables.

Each ``*_sql`` module provides the DuckDB reference queries used to test the matching job module.
"""
