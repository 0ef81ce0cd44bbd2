"""Points in the usual encodings, read with built-in expressions."""

from __future__ import annotations

from walkshed.functions.json_fields import parse_typed_value

_NUMBER = r"([-+]?(?:\d+\.?\d*|\.\d+)(?:e[-+]?\d+)?)"
_POSITION = rf"{_NUMBER}\s+{_NUMBER}(?:\s+{_NUMBER})*"
_WKT = rf"(?i)^\s*(?:SRID=4326;)?POINT\s*Z?M?\s*\(\s*{_POSITION}\s*\)\s*$"
# Well-known binary in hexadecimal: the byte order, the type Point with or without the reference
# system 4326, and two doubles.
_WKB = r"(?i)^(?:0101000000|0000000001|0101000020E6100000|0020000001000010E6)\p{XDigit}{32}\z"
_JSON = r"^\s*\{"


def detect_encoding(text: str) -> str:
    """Which of ``geojson``, ``wkt`` and ``wkb`` a text looks like; null for none of them."""
    return f"""CASE WHEN {text} RLIKE r'{_JSON}' THEN 'geojson'
                    WHEN {text} RLIKE r'{_WKT}' THEN 'wkt'
                    WHEN {text} RLIKE r'{_WKB}' THEN 'wkb' END"""


def parse_point(text: str) -> str:
    """``struct<lon, lat>`` from text in any ``encoding``, or from JSON with these two keys.

    No digit is lost, and a text that is no point gives null.
    """
    wkt = (f"double(regexp_extract({text}, r'{_WKT}', {group}))" for group in (1, 2))
    wkb = (
        _hex_to_double(f"substring({text}, {at}, 16)", f"startswith({text}, '01')")
        for at in (-32, -16)
    )
    members = (
        "struct<type: string, coordinates: array<double>, lon: double, lat: double>"
    )
    json = f"""transform(
        array({parse_typed_value(text, members)}),
        p -> IF(coalesce(p.lon, p.lat) IS NULL,
                {from_geojson("p")}, {_point_struct("p.lon", "p.lat")}))[0]"""
    return f"""CASE WHEN {text} RLIKE r'{_JSON}' THEN {json}
                    WHEN {text} RLIKE r'{_WKT}' THEN {_point_struct(*wkt)}
                    WHEN {text} RLIKE r'{_WKB}' THEN {_point_struct(*wkb)} END"""


def from_geojson(point: str) -> str:
    """``struct<lon, lat>`` from a struct with a ``type`` and ``coordinates``; null if no Point."""
    lon, lat = (f"double(get({point}.coordinates, {axis}))" for axis in (0, 1))
    return f"IF({point}.type = 'Point' AND isnotnull({lon} + {lat}), {_point_struct(lon, lat)}, NULL)"


def _point_struct(lon: str, lat: str) -> str:
    return f"named_struct('lon', {lon}, 'lat', {lat})"


def _hex_to_double(digits: str, is_little_endian: str) -> str:
    """The double in 16 hexadecimal digits: 12 bits of sign and exponent, 52 of fraction."""
    turned = f"regexp_replace({digits}, '{'(..)' * 8}', '$8$7$6$5$4$3$2$1')"
    head = "int(conv(left(bits, 3), 16, 10))"
    fraction = "double(conv(right(bits, 13), 16, 10))"
    exponent = f"nullif({head} % 2048, 2047)"
    value = f"""IF({head} >= 2048, -1D, 1D) * ({fraction} + sign({exponent}) * pow(2, 52))
        * pow(2, greatest({exponent}, 1) - 1075)"""
    return f"transform(array(IF({is_little_endian}, {turned}, {digits})), bits -> {value})[0]"
