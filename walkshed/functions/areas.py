"""Expressions for the census hierarchy, whose codes are prefixes of the area ID."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr, lit, substring

from walkshed.config import AREA_ID

CODE_LENGTHS = {"tract": 11, "county": 5, "state": 2}


def level_code(level: str, area_id_col: str = AREA_ID) -> Column:
    """Extract the tract, county or state code from the area ID, aliased as ``<level>_code``."""
    return substring(area_id_col, 1, CODE_LENGTHS[level]).alias(f"{level}_code")


def enclosing_levels(level: str) -> Column:
    """Explode ``<level>_code`` into ``(level, code)`` rows for this level and its ancestors."""
    level_structs = [
        f"named_struct('level', '{name}', 'code', left({level}_code, {length}))"
        for name, length in CODE_LENGTHS.items()
        if length <= CODE_LENGTHS[level]
    ]
    return expr(
        f"inline(array({', '.join(level_structs)}, named_struct('level', 'all', 'code', 'all')))"
    )


def state_rollup_codes() -> Column:
    """Explode each area into two ``state_code`` rows: its state and the ``all`` rollup."""
    return explode(array(level_code("state"), lit("all"))).alias("state_code")
