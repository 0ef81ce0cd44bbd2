"""Linear colour ramps."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise


def ramp_position(value: str, low: float | None, high: float | None) -> str:
    """Min-max scale ``value`` and clamp it to [0, 1]. Return 0 if ``low`` equals ``high``."""
    if low == high:
        return f"0D * {value}"
    scaled = f"({value} - ({low!r}D)) / {high - low!r}D"
    return f"IF({value} IS NULL, NULL, least(1D, greatest(0D, {scaled})))"


def interpolate_colour(position: str, stops: Sequence[str]) -> str:
    """Interpolate the hex colour at ``position`` (0 to 1) along evenly spaced ``#rrggbb`` stops."""
    num_segments = len(stops) - 1

    def interpolate_channel(hex_slice: slice) -> str:
        values = [int(stop[hex_slice], 16) for stop in stops]
        deltas = (
            f"({end - start}) * least(1D, greatest(0D, {position} * {num_segments} - {n}))"
            for n, (start, end) in enumerate(pairwise(values))
            if start != end
        )
        return f"lpad(hex(int({' + '.join([f'{values[0]}.5D', *deltas])})), 2, '0')"

    channels = ", ".join(interpolate_channel(slice(i, i + 2)) for i in (1, 3, 5))
    return f"IF({position} IS NULL, NULL, lower(concat('#', {channels})))"
