"""Distances between areas and facilities, and the supply metrics derived from them."""
