"""Geohash cell centres as a Spark expression.

A geohash is valid when it is non-empty and, lower-cased, uses only the base-32 alphabet below.
Each character carries 5 bits, high bit first; bits alternate between the axes, longitude
first. If an axis receives k bits forming the integer v, the cell centre on that axis is
``low + (v + 0.5) * span / 2^k`` over -90..90 (latitude) or -180..180 (longitude). Any length
decodes. Unusable values (null, empty, invalid) take a default point.

The decode uses compiled built-ins only. Text of up to 12 characters (60 bits) becomes one
64-bit integer (``translate`` maps the alphabet onto the ordinary base-32 digits, ``conv``
reads them), and each axis is pulled out of it with the shift-and-mask steps of a Morton
(bit-interleave) decode. Longer text is turned into its bit string character by character,
two ``regexp_replace`` calls pick the longitude (odd) and latitude (even) bits, and an axis
keeps its first 60 bits, far below double precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The base-32 geohash alphabet (digits, then letters without a, i, l, o).
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# Ordinary base-32 digits that ``conv`` reads, position for position with ALPHABET.
BASE32_DIGITS = "0123456789abcdefghijklmnopqrstuv"

# Point used for cells that cannot be decoded (latitude, longitude).
DEFAULT_POINT = (12.9716, 77.5946)

# Longest text converted in one ``conv`` call (60 bits fit in a 64-bit integer).
_SHORT_MAX = 12
_AXIS_BITS_MAX = 60

_VALID = "^[" + ALPHABET + r"]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid(geohash) -> Column:
    """True for a usable cell text, false otherwise (also for null)."""
    return F.coalesce(F.lower(_col(geohash)).rlike(_VALID), F.lit(False))


def bit_string(geohash) -> Column:
    """The 5·length bit string of a valid cell text."""
    g = F.lower(_col(geohash))
    short = F.lpad(F.conv(F.translate(g, ALPHABET, BASE32_DIGITS), 32, 2), F.length(g) * 5, "0")
    per_char = F.array_join(F.transform(
        F.split(g, ""), lambda ch: F.lpad(F.conv(F.translate(ch, ALPHABET, BASE32_DIGITS), 32, 2), 5, "0")), "")
    return F.when(F.length(g) <= _SHORT_MAX, short).otherwise(per_char)


def _axis(bits: Column, low: float, span: float) -> Column:
    k = F.length(bits)
    head = F.substring(bits, 1, _AXIS_BITS_MAX)
    v = F.coalesce(F.conv(head, 2, 10).cast("double"), F.lit(0.0))
    frac = v / F.pow(F.lit(2.0), F.length(head))
    return F.lit(low) + (frac + F.pow(F.lit(2.0), -(k + 1))) * F.lit(span)


# Masks of the Morton decode: gather every second bit into a contiguous integer.
_COMPACT_STEPS = ((0, 0x5555555555555555), (1, 0x3333333333333333), (2, 0x0F0F0F0F0F0F0F0F),
                  (4, 0x00FF00FF00FF00FF), (8, 0x0000FFFF0000FFFF), (16, 0x00000000FFFFFFFF))


def _compact(x: Column) -> Column:
    """The bits of ``x`` at even positions (0, 2, 4, ...) packed together."""
    for shift, mask in _COMPACT_STEPS:
        if shift:
            x = x.bitwiseOR(F.shiftright(x, shift))
        x = x.bitwiseAND(F.lit(mask))
    return x


def _short_axes(geohash) -> tuple[Column, Column]:
    """(latitude, longitude) of valid text of at most 12 characters, by integer arithmetic."""
    g = F.lower(_col(geohash))
    n_bits = F.length(g) * 5
    v = F.conv(F.translate(g, ALPHABET, BASE32_DIGITS), 32, 10).cast("long")
    even = (n_bits % 2) == 0
    lon_v = _compact(F.when(even, F.shiftright(v, 1)).otherwise(v))
    lat_v = _compact(F.when(even, v).otherwise(F.shiftright(v, 1)))
    lon_k = (n_bits + 1) / 2
    lat_k = F.floor(n_bits / 2)

    def axis(val: Column, k: Column, low: float, span: float) -> Column:
        return F.lit(low) + (val.cast("double") + F.lit(0.5)) * F.lit(span) / F.pow(F.lit(2.0), F.floor(k))

    return axis(lat_v, lat_k, -90.0, 180.0), axis(lon_v, lon_k, -180.0, 360.0)


def centre(geohash, default=DEFAULT_POINT) -> tuple[Column, Column]:
    """(latitude, longitude) of the cell centre, or the default point when unusable."""
    bits = bit_string(geohash)
    lon_bits = F.regexp_replace(bits, "(.).?", "$1")
    lat_bits = F.regexp_replace(bits, ".(.?)", "$1")
    ok = is_valid(geohash)
    short = F.length(_col(geohash)) <= _SHORT_MAX
    s_lat, s_lon = _short_axes(geohash)
    return (F.when(ok & short, s_lat).when(ok, _axis(lat_bits, -90.0, 180.0)).otherwise(F.lit(float(default[0]))),
            F.when(ok & short, s_lon).when(ok, _axis(lon_bits, -180.0, 360.0)).otherwise(F.lit(float(default[1]))))


def with_coordinates(df, geohash_col: str = "geohash", default=DEFAULT_POINT,
                     lat_name: str = "latitude", lon_name: str = "longitude"):
    """Adds the cell centre. The bit strings are separate projections, so each is computed
    once per row rather than once per use."""
    ok = is_valid(geohash_col)
    short = F.length(F.col(geohash_col)) <= _SHORT_MAX
    out = df.withColumns({"__gh_short": ok & short, "__gh_long": ok & ~short})
    g = F.lower(F.col(geohash_col))
    n_bits = F.length(g) * 5
    v = F.when(F.col("__gh_short"), F.conv(F.translate(g, ALPHABET, BASE32_DIGITS), 32, 10).cast("long"))
    out = out.withColumns({"__gh_v": v, "__gh_even": (n_bits % 2) == 0,
                           "__gh_bits": F.when(F.col("__gh_long"), bit_string(geohash_col))})
    vv = F.col("__gh_v")
    out = out.withColumns({"__gh_lonv": F.when(F.col("__gh_even"), F.shiftright(vv, 1)).otherwise(vv),
                           "__gh_latv": F.when(F.col("__gh_even"), vv).otherwise(F.shiftright(vv, 1))})
    for shift, mask in _COMPACT_STEPS:
        steps = {}
        for name in ("__gh_lonv", "__gh_latv"):
            x = F.col(name)
            if shift:
                x = x.bitwiseOR(F.shiftright(x, shift))
            steps[name] = x.bitwiseAND(F.lit(mask))
        out = out.withColumns(steps)
    lon_v, lat_v = F.col("__gh_lonv"), F.col("__gh_latv")
    lon_k = F.floor((n_bits + 1) / 2)
    lat_k = F.floor(n_bits / 2)
    half = F.lit(0.5)
    short_lat = F.lit(-90.0) + (lat_v.cast("double") + half) * F.lit(180.0) / F.pow(F.lit(2.0), lat_k)
    short_lon = F.lit(-180.0) + (lon_v.cast("double") + half) * F.lit(360.0) / F.pow(F.lit(2.0), lon_k)
    long_lat = _axis(F.regexp_replace("__gh_bits", ".(.?)", "$1"), -90.0, 180.0)
    long_lon = _axis(F.regexp_replace("__gh_bits", "(.).?", "$1"), -180.0, 360.0)
    out = out.withColumns({
        lat_name: F.when(F.col("__gh_short"), short_lat).when(F.col("__gh_long"), long_lat)
        .otherwise(F.lit(float(default[0]))),
        lon_name: F.when(F.col("__gh_short"), short_lon).when(F.col("__gh_long"), long_lon)
        .otherwise(F.lit(float(default[1]))),
    })
    return out.drop("__gh_short", "__gh_long", "__gh_v", "__gh_even", "__gh_bits", "__gh_lonv", "__gh_latv")
