"""Rank cities by how often they are hotter than the national baseline, using Apache Spark."""

__version__ = "0.1.0"
