"""The six models that every other job builds on, from staged sources to the mart."""
