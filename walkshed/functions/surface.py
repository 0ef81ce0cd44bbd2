"""The size and centre of shapes on the sphere, with built-in expressions.

Edges are the shorter great-circle arcs, so longitude 180 and the poles are places like any other. A
ring's size is the sum of the signed triangles that its edges span with one apex (Van Oosterom and
Strackee, 1983). Its moment, the surface integral of the position vector, is by Stokes' theorem half
the sum of each edge's length times its unit normal.

Around a city block those terms cancel to a millionth of their size, which in Earth-centred
coordinates would cost metres. So every ring is measured in a frame at its own first position, with
axes east, north and up, where the terms that cancel can be left out beforehand.
"""

from __future__ import annotations

import math

from walkshed.functions.expressions import let
from walkshed.functions.sphere import EARTH_RADIUS_M

KM2_PER_STERADIAN = (EARTH_RADIUS_M / 1000) ** 2
MEASURES = ("size", "x", "y", "z")
# A size below this share of its triangles' sizes is what rounding leaves of an exact zero.
_ROUNDING_TOLERANCE = 1e-13
# A unit vector in no special direction: the apex for rings that come near their start's antipode.
_FALLBACK_APEX = (0.48, 0.6, 0.64)


def measure(parts: str) -> str:
    """A shape's ``size`` and moment ``x``, ``y``, ``z`` on the unit sphere; null for no shape.

    A ring encloses its smaller side. Outer rings add and holes subtract, whichever way they wind.
    The measures of several shapes can simply be added up.
    """
    signed = _named_struct(
        {name: f"m.{name} * IF(ring_no = 0, 1, -1)" for name in MEASURES}
    )
    ring = let("m", _ring_measure("ring"), signed)
    rings = f"flatten(transform({parts}, part -> transform(part, (ring, ring_no) -> {ring})))"
    terms = {name: f"term.{name}" for name in MEASURES} | {"gross": "abs(term.size)"}
    size = f"IF(abs(whole.size) > {_ROUNDING_TOLERANCE}D * whole.gross, whole.size, 0D)"
    whole = {name: f"whole.{name}" for name in MEASURES} | {"size": size}
    return _aggregate_sums(rings, terms, "whole", _named_struct(whole))


def centre(measured: str) -> list[str]:
    """The ``longitude`` and ``latitude`` that a moment points at; null without a positive size."""
    size, x, y, z = (f"{measured}.{name}" for name in MEASURES)
    return [
        f"IF({size} > 0, degrees(atan2({y}, {x})), NULL) AS longitude",
        f"IF({size} > 0, degrees(atan2({z}, hypot({x}, {y}))), NULL) AS latitude",
    ]


def _ring_measure(ring: str) -> str:
    """The measures of a ring's smaller side."""
    edge = _edge_terms("points[i]", "b")
    edges = f"transform(slice(points, 2, size(points) - 1), (b, i) -> {edge})"
    terms = {name: f"term.{name}" for name in ("size", "east", "north", "up")}
    summed = _aggregate_sums(
        edges, terms | {"gross": "abs(term.size)"}, "sums", _to_earth_centred(ring)
    )
    far = let("is_vast", "exists(points, p -> p.dip > 1.5D)", summed)
    return let("points", let("origin", f"{ring}[0]", _to_local_frame(ring)), far)


def _to_local_frame(ring: str) -> str:
    """Each position as seen from ``origin``: how far east, north and below the horizon."""
    lat = "radians(p[1])"
    origin_lat = "radians(origin[1])"
    rise = "radians(p[1] - origin[1])"
    bend = f"2 * cos({lat}) * pow(sin(turn / 2), 2)"
    position = {
        "east": f"cos({lat}) * sin(turn)",
        "north": f"sin({rise}) + sin({origin_lat}) * {bend}",
        "dip": f"2 * pow(sin({rise} / 2), 2) + cos({origin_lat}) * {bend}",
    }
    turn = "radians(p[0] - origin[0] - 360 * rint((p[0] - origin[0]) / 360))"
    return f"transform({ring}, p -> {let('turn', turn, _named_struct(position))})"


def _edge_terms(a: str, b: str) -> str:
    """What an edge adds to its ring's size and moment.

    Two components of its normal start with a plain difference of coordinates. Over a closed ring
    those add up to nothing, so only their ``stretch``, from the chord's sine to the arc, is kept.
    """
    lean = {
        "east": (
            f"({a}.north - {b}.north)",
            f"({a}.dip * {b}.north - {a}.north * {b}.dip)",
        ),
        "north": (
            f"({b}.east - {a}.east)",
            f"({a}.east * {b}.dip - {a}.dip * {b}.east)",
        ),
        "up": ("0D", f"({a}.east * {b}.north - {a}.north * {b}.east)"),
    }
    normal = {axis: f"{plain} + {rest}" for axis, (plain, rest) in lean.items()}
    chord = " + ".join(
        f"pow({a}.{axis} - {b}.{axis}, 2)" for axis in ("east", "north", "dip")
    )
    sine = "sqrt(n.east * n.east + n.north * n.north + n.up * n.up)"
    series = "arc * arc * (1 / 6 + arc * arc * (7 / 360 + arc * arc * 31 / 15120))"
    exact = f"coalesce(try_divide(arc, {sine}), 1) - 1"
    stretch = let(
        "arc", f"atan2({sine}, n.cosine)", f"IF(arc < 0.02D, {series}, {exact})"
    )

    def toward_apex(*vector: str) -> str:
        return " + ".join(
            f"{weight}D * ({part})" for weight, part in zip(_FALLBACK_APEX, vector)
        )

    ends = toward_apex(
        f"{a}.east + {b}.east", f"{a}.north + {b}.north", f"2 - {a}.dip - {b}.dip"
    )
    size = f"""2 * IF(is_vast,
        atan2({toward_apex("n.east", "n.north", "n.up")}, 1 + n.cosine + {ends}),
        atan2(n.up, 3 + n.cosine - {a}.dip - {b}.dip))"""
    moment = {
        axis: f"({rest} + stretch * n.{axis}) / 2" for axis, (_, rest) in lean.items()
    }
    terms = let("stretch", stretch, _named_struct({"size": size, **moment}))
    return let("n", _named_struct(normal | {"cosine": f"1 - ({chord}) / 2"}), terms)


def _to_earth_centred(ring: str) -> str:
    """The ``sums`` of a ring, turned out of its frame and signed so that the size is positive."""
    lon, lat = (f"radians({ring}[0][{axis}])" for axis in (0, 1))
    outward = f"(sums.up * cos({lat}) - sums.north * sin({lat}))"
    measures = {
        "size": "smaller",
        "x": f"{outward} * cos({lon}) - sums.east * sin({lon})",
        "y": f"{outward} * sin({lon}) + sums.east * cos({lon})",
        "z": f"sums.up * sin({lat}) + sums.north * cos({lat})",
    }
    sign = (
        f"IF(abs(smaller) > {_ROUNDING_TOLERANCE}D * sums.gross, signum(smaller), 0D)"
    )
    smaller = f"sums.size - {4 * math.pi}D * rint(sums.size / {4 * math.pi}D)"
    return let(
        "smaller",
        smaller,
        _named_struct({m: f"{sign} * ({v})" for m, v in measures.items()}),
    )


def _aggregate_sums(items: str, terms: dict[str, str], name: str, result: str) -> str:
    """The ``result``, in which ``name`` holds the sums of some expressions of each ``term``."""
    added = _named_struct({key: f"total.{key} + {term}" for key, term in terms.items()})
    zeros = _named_struct(dict.fromkeys(terms, "0D"))
    return f"aggregate({items}, {zeros}, (total, term) -> {added}, {name} -> {result})"


def _named_struct(members: dict[str, str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{key}', {value}" for key, value in members.items())
        + ")"
    )
