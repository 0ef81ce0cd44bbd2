"""Build, store and refresh the mart at city, market and national level."""
