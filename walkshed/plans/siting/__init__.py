"""Gym location planning: what-if analyses, opportunity zones, gym clusters and site selection."""
