"""Compute a locality-preserving sort key: each point's index on a global Hilbert curve.

Any contiguous range of the curve covers a compact region. Sorting by the key and splitting into
equal partitions therefore gives small bounding boxes in dense areas and large ones in sparse areas.
Unlike a Z-order curve, the Hilbert curve has no discontinuities.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, shiftright

# Bits per axis: in total (giving 30 cm cells) and per step of the computation.
BITS, _STEP_BITS = 27, 3
_SWAPPED, _MIRRORED = 1, 2


def with_hilbert_key(points: DataFrame, output_col: str, bits: int = BITS) -> DataFrame:
    """Add the Hilbert index of each point. Expects non-null ``longitude`` and ``latitude``."""
    if bits % _STEP_BITS or not 0 < bits <= 30:
        raise ValueError(f"the bits must be a multiple of {_STEP_BITS}, up to 30")
    grid_size = 1 << bits
    df = points.withColumns(
        {
            "_x": expr(
                f"least(floor((longitude + 180) / 360 * {grid_size}), {grid_size - 1})"
            ),
            "_y": expr(
                f"least(floor((latitude + 90) / 180 * {grid_size}), {grid_size - 1})"
            ),
            output_col: lit(0).cast("long"),
        }
    )
    # While the key is being built, its two lowest bits hold the orientation of the current cell.
    transitions = f"array({', '.join(map(str, _build_transition_table()))})"
    subgrid_size = 1 << _STEP_BITS
    for shift in range(bits - _STEP_BITS, -1, -_STEP_BITS):
        x, y = (
            f"(shiftright({axis}, {shift}) & {subgrid_size - 1})"
            for axis in ("_x", "_y")
        )
        entry = f"{transitions}[int((({output_col} & 3) * {subgrid_size} + {x}) * {subgrid_size} + {y})]"
        df = df.withColumn(
            output_col,
            expr(
                f"shiftright({output_col}, 2) * {4 * subgrid_size * subgrid_size} + {entry}"
            ),
        )
    return df.withColumn(output_col, shiftright(output_col, 2)).drop("_x", "_y")


def _build_transition_table() -> list[int]:
    """Map each cell orientation and subcell to that subcell's Hilbert index and orientation."""
    transitions = []
    for orientation, x, y in product(range(4), *[range(1 << _STEP_BITS)] * 2):
        index = 0
        for bit in reversed(range(_STEP_BITS)):
            east, north = (
                (axis >> bit & 1) ^ bool(orientation & _MIRRORED) for axis in (x, y)
            )
            if orientation & _SWAPPED:
                east, north = north, east
            # The curve visits the quadrants in a U shape and is reoriented in the southern two.
            index = 4 * index + [[0, 1], [3, 2]][east][north]
            orientation ^= 0 if north else _SWAPPED + _MIRRORED * east
        transitions.append(4 * index + orientation)
    return transitions
