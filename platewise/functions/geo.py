"""Point expressions: WKB decoding and encoding, rounding, great-circle distance and the
3-D cube cells used to turn a distance predicate into an equi-join.

Points are ``struct<lon: double, lat: double>`` in WGS84 degrees. WKB values are 21-byte
two-dimensional points. Coordinates move between bytes and doubles through their IEEE-754
bit patterns with integer and power-of-two arithmetic only, so every finite double
round-trips bit for bit and the expressions stay inside whole-stage code generation.

The DataFrame helpers :func:`with_points_from_wkb` and :func:`with_wkb_from_points` compute
the bit patterns as intermediate columns first, so each expression references a plain
column and the generated code stays small; the Column functions :func:`wkb_to_point` and
:func:`point_to_wkb` give the same values as single expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sphere radius in metres used for every distance (the mean Earth radius).
EARTH_RADIUS_M = 6371008.8

WKB_POINT_LE_HEADER = "0101000000"  # byte order 1 (little-endian), geometry type 1
WKB_POINT_BE_HEADER = "0000000001"  # byte order 0 (big-endian), geometry type 1

_TWO_52 = 4503599627370496.0  # 2**52
_MANTISSA_MASK = (1 << 52) - 1
_MIN_NORMAL = 2.2250738585072014e-308  # smallest positive normal double


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _swap_bytes(hex16: Column) -> Column:
    """Reverse the byte order of a 16-character hex string (8 bytes)."""
    return F.concat(*[F.substring(hex16, 15 - 2 * i, 2) for i in range(8)])


def is_wkb_point(c) -> Column:
    """True when a binary value is a 21-byte 2-D WKB point, in either byte order."""
    b = _col(c)
    head = F.hex(F.substring(b, 1, 5))
    return (F.octet_length(b) == 21) & head.isin(WKB_POINT_LE_HEADER, WKB_POINT_BE_HEADER)


def wkb_coordinate_bits(c, offset: int) -> Column:
    """IEEE-754 bits (as bigint) of the double at byte ``offset`` (6 for x, 14 for y) of a
    WKB point, honouring its byte-order flag."""
    b = _col(c)
    raw = F.hex(F.substring(b, offset, 8))
    little = F.substring(b, 1, 1) == F.unhex(F.lit("01"))
    return F.conv(F.when(little, _swap_bytes(raw)).otherwise(raw), 16, -10).cast("bigint")


def bits_to_double(bits) -> Column:
    """The double whose IEEE-754 bit pattern is ``bits``: sign x (mantissa + implicit bit)
    x 2^(exponent - 1075), with subnormals, infinities and NaN."""
    x = _col(bits)
    exponent = F.shiftright(x, 52).bitwiseAND(F.lit(0x7FF))
    mantissa = x.bitwiseAND(F.lit(_MANTISSA_MASK)).cast("double")
    sign = F.when(x < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    finite = sign * (mantissa + F.lit(_TWO_52) * F.signum(exponent)) * F.pow(F.lit(2.0), F.greatest(exponent, F.lit(1)) - 1075)
    special = F.when(mantissa == 0, sign * F.lit(float("inf"))).otherwise(F.lit(float("nan")))
    return F.when(exponent == 0x7FF, special).otherwise(finite)


def binary_exponent(v) -> Column:
    """floor(log2(|v|)) computed exactly (log2 can be off by one next to a power of two)."""
    a = F.abs(_col(v))
    guess = F.floor(F.log2(F.greatest(a, F.lit(_MIN_NORMAL)))).cast("int")
    return (guess - F.when(F.pow(F.lit(2.0), guess) > a, 1).otherwise(0)
            + F.when(F.pow(F.lit(2.0), guess + 1) <= a, 1).otherwise(0))


def double_to_hex(v, exponent) -> Column:
    """Big-endian IEEE-754 hex (16 characters) of a finite double ``v`` whose exact binary
    exponent is ``exponent`` (see :func:`binary_exponent`)."""
    v, e = _col(v), _col(exponent)
    a = F.abs(v)
    negative = F.when((v < 0) | ((v == 0) & v.cast("string").startswith("-")), 2048).otherwise(0)  # keeps -0.0
    normal = a >= F.lit(_MIN_NORMAL)
    biased = F.when(normal, e + 1023).otherwise(0)
    scaled = F.when(normal, a / F.pow(F.lit(2.0), e) - 1.0).otherwise(a * F.pow(F.lit(2.0), F.lit(1022)))
    mantissa = (scaled * F.lit(_TWO_52)).cast("bigint")
    return F.concat(
        F.lpad(F.conv((biased + negative).cast("string"), 10, 16), 3, "0"),
        F.lpad(F.conv(mantissa.cast("string"), 10, 16), 13, "0"),
    )


def wkb_to_point(c) -> Column:
    """Decode a WKB point into ``struct<lon, lat>``; NULL for NULL or non-point input."""
    b = _col(c)
    point = F.struct(bits_to_double(wkb_coordinate_bits(b, 6)).alias("lon"),
                     bits_to_double(wkb_coordinate_bits(b, 14)).alias("lat"))
    return F.when(is_wkb_point(b), point)


def point_to_wkb(c) -> Column:
    """Encode ``struct<lon, lat>`` as 21-byte little-endian WKB: an exact identity of the
    point, used as a grouping and join key. NULL for a NULL point or coordinate."""
    p = _col(c)
    lon, lat = p["lon"], p["lat"]
    body = F.concat(F.lit(WKB_POINT_LE_HEADER), _swap_bytes(double_to_hex(lon, binary_exponent(lon))),
                    _swap_bytes(double_to_hex(lat, binary_exponent(lat))))
    return F.when(lon.isNotNull() & lat.isNotNull(), F.unhex(body))


def with_points_from_wkb(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace or add point columns decoded from WKB columns (``{target: source}``)."""
    bits = {}
    for target, source in columns.items():
        bits[f"_{target}_ok"] = is_wkb_point(source)
        bits[f"_{target}_x"] = wkb_coordinate_bits(source, 6)
        bits[f"_{target}_y"] = wkb_coordinate_bits(source, 14)
    staged = df.withColumns(bits)
    points = {
        target: F.when(F.col(f"_{target}_ok"), F.struct(bits_to_double(f"_{target}_x").alias("lon"),
                                                         bits_to_double(f"_{target}_y").alias("lat")))
        for target in columns
    }
    return staged.withColumns(points).drop(*bits)


def with_wkb_from_points(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add little-endian WKB columns encoding point columns (``{target: source}``)."""
    exps = {}
    for target, source in columns.items():
        exps[f"_{target}_ex"] = binary_exponent(F.col(source)["lon"])
        exps[f"_{target}_ey"] = binary_exponent(F.col(source)["lat"])
    staged = df.withColumns(exps)
    hexes = {}
    for target, source in columns.items():
        hexes[f"_{target}_hx"] = double_to_hex(F.col(source)["lon"], f"_{target}_ex")
        hexes[f"_{target}_hy"] = double_to_hex(F.col(source)["lat"], f"_{target}_ey")
    staged = staged.withColumns(hexes)
    out = {
        target: F.when(
            F.col(source)["lon"].isNotNull() & F.col(source)["lat"].isNotNull(),
            F.unhex(F.concat(F.lit(WKB_POINT_LE_HEADER), _swap_bytes(F.col(f"_{target}_hx")),
                             _swap_bytes(F.col(f"_{target}_hy")))),
        )
        for target, source in columns.items()
    }
    return staged.withColumns(out).drop(*exps, *hexes)


def make_point(lon, lat) -> Column:
    return F.struct(_col(lon).cast("double").alias("lon"), _col(lat).cast("double").alias("lat"))


def rounded_latitude(c, digits: int = 4) -> Column:
    return F.round(_col(c)["lat"], digits)


def rounded_longitude(c, digits: int = 4) -> Column:
    return F.round(_col(c)["lon"], digits)


def haversine_m(p1, p2, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points, by the haversine formula."""
    a_, b_ = _col(p1), _col(p2)
    phi1, phi2 = F.radians(a_["lat"]), F.radians(b_["lat"])
    dphi = phi2 - phi1
    dlam = F.radians(b_["lon"]) - F.radians(a_["lon"])
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlam / 2), 2)
    return 2 * F.lit(radius) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def to_cartesian(c, radius: float = EARTH_RADIUS_M) -> tuple[Column, Column, Column]:
    """Earth-centred x, y, z in metres on the sphere."""
    p = _col(c)
    phi, lam = F.radians(p["lat"]), F.radians(p["lon"])
    r = F.lit(radius)
    return r * F.cos(phi) * F.cos(lam), r * F.cos(phi) * F.sin(lam), r * F.sin(phi)


def home_cell(c, side_m: float) -> Column:
    """The cube of side ``side_m`` that holds the point, as ``struct<cx, cy, cz>``."""
    x, y, z = to_cartesian(c)
    return F.struct(
        F.floor(x / side_m).alias("cx"), F.floor(y / side_m).alias("cy"), F.floor(z / side_m).alias("cz")
    )


def reach_cells(c, side_m: float, reach_m: float) -> Column:
    """Every cube that a ball of radius ``reach_m`` around the point touches, as an array
    of ``struct<cx, cy, cz>`` (at most 8 when ``side_m >= 2 * reach_m``).

    A chord is never longer than its arc, so any point within great-circle distance
    ``reach_m`` lies in one of these cubes."""
    return reach_cells_xyz(*to_cartesian(c), side_m, reach_m)


def reach_cells_xyz(x: Column, y: Column, z: Column, side_m: float, reach_m: float) -> Column:
    """:func:`reach_cells` from earth-centred coordinates in metres."""

    def span(v):
        return F.sequence(F.floor((v - reach_m) / side_m), F.floor((v + reach_m) / side_m))

    return F.flatten(
        F.transform(
            span(x),
            lambda cx: F.flatten(
                F.transform(
                    span(y),
                    lambda cy: F.transform(span(z), lambda cz: F.struct(cx.alias("cx"), cy.alias("cy"), cz.alias("cz"))),
                )
            ),
        )
    )
