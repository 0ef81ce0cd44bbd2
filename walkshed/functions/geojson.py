"""Reading, measuring and writing GeoJSON boundaries with built-in expressions.

A parsed boundary, or geography, is ``struct<type, coordinates>``. Its coordinates always nest as
part, ring, position, ``[lon, lat]``; a Polygon has one part. The first ring of a part is its outer
ring and the others are holes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from walkshed.functions.expressions import let

# Square degrees below which a shape has no area, and below which a ring's size is rounding noise.
MIN_AREA_DEG2 = 1e-12
_ROUNDING_TOLERANCE = 1e-14


def _parse_geometry_as(text: str, kind: str) -> str:
    """The geography in ``text`` if it is strict JSON of this kind, else null."""
    depth, parts = (3, "array({})") if kind == "Polygon" else (4, "{}")
    nesting = "array<" * depth + "double" + ">" * depth
    # The text is parsed between two marks that it cannot contain, its own hash. They come out as
    # its only neighbours just if it is one value with nothing after it.
    mark = f"string(xxhash64({text}))"
    document = f"""from_json(
        concat('{{"items":[{{"type":"', {mark}, '"}},', {text}, ',{{"type":"', {mark}, '"}}]}}'),
        'items array<struct<type: string, coordinates: {nesting}>>, fault string',
        map('columnNameOfCorruptRecord', 'fault',
            'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""
    coordinates = parts.format("doc.items[1].coordinates")
    geography = f"""
        IF(doc.fault IS NULL AND doc.items.type = array({mark}, '{kind}', {mark}),
           named_struct('type', '{kind}', 'coordinates', {coordinates}), NULL)"""
    # Unless it uses escapes, a text of this kind spells out the kind's name.
    named = rf"""contains({text}, '"{kind}"') OR contains({text}, '\\')"""
    return f"IF({named}, {let('doc', document, geography)}, NULL)"


def parse_geometry(text: str) -> str:
    """The Polygon or MultiPolygon in ``text``, with its rings unchecked; null for anything else."""
    return f"coalesce({_parse_geometry_as(text, 'Polygon')}, {_parse_geometry_as(text, 'MultiPolygon')})"


def _array_sum(terms: str) -> str:
    return f"aggregate({terms}, 0D, (total, term) -> total + term)"


def ring_moments(ring: str) -> str:
    """Shoelace sums of a ring: its signed ``size``, and moments ``x`` and ``y`` about its start.

    Measuring from a position of the ring keeps the digits that a city block would lose to a
    longitude in the hundreds.
    """
    x, y = (
        f"transform(crosses, (c, i) -> c * ({v}[i] + {v}[i + 1]))" for v in ("xs", "ys")
    )
    result = f"""named_struct(
        'size', {_array_sum("crosses")} / 2, 'x', {_array_sum(x)} / 6, 'y', {_array_sum(y)} / 6)"""
    crosses = (
        "transform(slice(xs, 2, size(xs) - 1), (x, i) -> xs[i] * ys[i + 1] - x * ys[i])"
    )
    xs, ys = (
        let("start", f"{ring}[0][{axis}]", f"transform({ring}, p -> p[{axis}] - start)")
        for axis in (0, 1)
    )
    return f"zip_with(array({xs}), array({ys}), (xs, ys) -> {let('crosses', crosses, result)})[0]"


def _area_and_centroid(parts: str) -> str:
    """Size and centroid of a shape: outer rings add, holes subtract, whichever way they wind."""
    anchor = f"{parts}[0][0][0]"
    weighed = f"""named_struct(
        'sign', IF(abs(m.size) < {_ROUNDING_TOLERANCE}D, 0D, signum(m.size)) * IF(ring_no = 0, 1, -1),
        'size', m.size,
        'x', m.x + m.size * (ring[0][0] - {anchor}[0]),
        'y', m.y + m.size * (ring[0][1] - {anchor}[1]))"""
    ring = let("m", ring_moments("ring"), weighed)
    return f"""aggregate(
        flatten(transform({parts}, part -> transform(part, (ring, ring_no) -> {ring}))),
        named_struct('size', 0D, 'x', 0D, 'y', 0D),
        (total, r) -> named_struct(
            'size', total.size + r.sign * r.size,
            'x', total.x + r.sign * r.x,
            'y', total.y + r.sign * r.y),
        total -> named_struct(
            'size', total.size,
            'lon', {anchor}[0] + try_divide(total.x, total.size),
            'lat', {anchor}[1] + try_divide(total.y, total.size)))"""


def _validation_error(text: str, parts: str) -> str:
    """Why a shape cannot be measured; null if it can."""

    def all_rings(test: str) -> str:
        return f"(forall({parts}, part -> forall(part, ring -> {test})) IS TRUE)"

    closed = "size(ring) >= 4 AND get(ring, 0) = get(ring, size(ring) - 1)"
    return f"""CASE
        WHEN {text} IS NULL OR {text} = '' THEN 'missing'
        WHEN NOT {all_rings("forall(ring, p -> size(p) = 2 AND isnotnull(get(p, 0) + get(p, 1)))")}
            THEN 'unreadable'
        WHEN size({parts}) = 0 OR exists({parts}, part -> size(part) = 0)
            OR NOT {all_rings(closed)} THEN 'bad_ring'
        WHEN NOT {all_rings("forall(ring, p -> abs(p[0]) <= 180 AND abs(p[1]) <= 90)")}
            THEN 'out_of_range'
        END"""


def parse_boundary(text: str) -> str:
    """Parse GeoJSON into ``struct<status, geography, size_deg2, longitude, latitude>``.

    The status is ``missing``, ``unreadable``, ``bad_ring``, ``out_of_range``, ``no_area`` or
    ``valid``; the other fields are null unless it is ``valid``. Size and centroid are taken in the
    plane of the written degrees. No text makes this fail.
    """
    valid = f"mass.size >= {MIN_AREA_DEG2}D"
    result = f"""named_struct(
        'status', coalesce(fault, IF({valid}, 'valid', 'no_area')),
        'geography', IF({valid}, shape, NULL),
        'size_deg2', IF({valid}, mass.size, NULL),
        'longitude', IF({valid}, mass.lon, NULL),
        'latitude', IF({valid}, mass.lat, NULL))"""
    measured = let(
        "mass",
        f"IF(fault IS NULL, {_area_and_centroid('shape.coordinates')}, NULL)",
        result,
    )
    checked = let("fault", _validation_error(text, "shape.coordinates"), measured)
    return let("shape", parse_geometry(text), checked)


def clip_to_box(parts: str, west: str, east: str, south: str, north: str) -> str:
    """Coordinates that hold just the points which ``parts`` holds inside a box.

    Each ring is cut by one side after the other (Sutherland and Hodgman, 1974). Where it left the
    box, it now runs along the side.
    """
    ring = "ring"
    for axis, keeps, bound in (
        (0, ">=", west),
        (0, "<=", east),
        (1, ">=", south),
        (1, "<=", north),
    ):
        other, before = 1 - axis, "r[greatest(i - 1, 0)]"
        slope = f"({before}[{other}] - p[{other}]) / ({before}[{axis}] - p[{axis}])"
        crossing = [bound, f"p[{other}] + ({bound} - p[{axis}]) * {slope}"][
            :: 1 - 2 * axis
        ]
        is_in, was_in = (
            f"({position}[{axis}] {keeps} {bound})" for position in ("p", before)
        )
        kept = f"""flatten(transform(r, (p, i) -> concat(
            IF({is_in} != {was_in}, array(array({", ".join(crossing)})), array()),
            IF({is_in} AND i > 0, array(p), array()))))"""
        ring = let("r", ring, let("kept", kept, "concat(kept, slice(kept, 1, 1))"))
    cut = f"transform({parts}, part -> transform(part, ring -> {ring}))"
    left = f"filter({cut}, part -> size(part[0]) > 3)"
    return f"transform({left}, part -> filter(part, ring -> size(ring) > 3))"


def to_geojson(geography: str = "geography") -> Column:
    """GeoJSON text with the type and positions that were parsed; null for a null geography."""
    return expr(f"""
        IF({geography}.type = 'Polygon',
           to_json(named_struct('type', 'Polygon', 'coordinates', {geography}.coordinates[0])),
           to_json({geography}))""")


def vertex_count(geography: str = "geography") -> Column:
    """The number of positions in all rings, closing ones included."""
    return expr(
        f"aggregate(flatten({geography}.coordinates), 0L, (n, ring) -> n + size(ring))"
    )


def outline(geography: str = "geography") -> Column:
    """What a map draws: the outer ring of the first part, as ``[latitude, longitude]`` pairs."""
    return expr(f"transform({geography}.coordinates[0][0], p -> array(p[1], p[0]))")
