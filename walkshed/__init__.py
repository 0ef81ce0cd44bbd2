"""Gym accessibility and site selection on Apache Spark.

The jobs in this package use area boundaries, census tables and points of interest to score local
demand, measure gym accessibility in each area and rank candidate sites for new gyms.
"""

__version__ = "0.1.0"
