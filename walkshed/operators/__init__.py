"""Generic DataFrame operators for points, shapes and keys, with no gym-specific logic."""
