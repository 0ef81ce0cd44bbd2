"""Geometry jobs: area boundary analysis and point-in-polygon assignment of places."""
