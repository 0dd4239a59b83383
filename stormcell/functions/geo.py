"""Great-circle distance and the spatial cells used to prune distance joins."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormcell.functions.scoring import round_half_even

EARTH_RADIUS_KM = 6371.0
# Default watch location (Wichita, Kansas) and radius in km.
DEFAULT_POINT = (37.6872, -97.3301)
DEFAULT_RADIUS_KM = 200.0
# Cell size, in degrees, of the latitude/longitude grid used to prune distance joins.
CELL_DEG = 1.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else (c if isinstance(c, Column) else F.lit(c))


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km; NULL in gives NULL out."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def rounded_km(distance) -> Column:
    """Distance rounded half-even to 0.1 km, the precision alerts compare at."""
    return round_half_even(_col(distance), 1)


def lat_cell(lat) -> Column:
    return F.floor(_col(lat) / CELL_DEG).cast("int")


def lon_cell(lon) -> Column:
    n = int(round(360 / CELL_DEG))
    return F.pmod(F.floor((_col(lon) + 180.0) / CELL_DEG).cast("int"), F.lit(n))


def covering_cells(lat, lon, radius_km) -> Column:
    """Array of (lat_cell, lon_cell) structs covering every point within ``radius_km``.

    The latitude span is exact (radius over earth radius, in degrees).  The
    longitude span uses the widest parallel of the cap, and a cap that
    reaches a pole covers every longitude.  A margin of 0.1 km absorbs the
    rounding of distances to 0.1 km, so the cover never loses a match.
    """
    n_lon = int(round(360 / CELL_DEG))
    la, lo = _col(lat), _col(lon)
    r = F.greatest(_col(radius_km), F.lit(0.0)) + F.lit(0.1)
    ang = r / F.lit(EARTH_RADIUS_KM)  # radians
    dlat = F.degrees(ang)
    lat_lo = F.greatest(la - dlat, F.lit(-90.0))
    lat_hi = F.least(la + dlat, F.lit(90.0))
    # Highest absolute latitude reached by the cap.
    polar = (F.abs(la) + dlat) >= F.lit(90.0)
    sin_ratio = F.sin(ang) / F.cos(F.radians(F.abs(la)))
    dlon = F.when(polar | (sin_ratio >= 1.0) | (ang >= F.lit(math.pi / 2)), F.lit(180.0)) \
        .otherwise(F.degrees(F.asin(F.least(sin_ratio, F.lit(1.0)))))
    full = dlon >= F.lit(180.0)
    lon_first = F.floor((lo - dlon + 180.0) / CELL_DEG).cast("int")
    lon_last = F.floor((lo + dlon + 180.0) / CELL_DEG).cast("int")
    lon_cells = F.when(full, F.sequence(F.lit(0), F.lit(n_lon - 1))) \
        .otherwise(F.transform(F.sequence(lon_first, F.greatest(lon_last, lon_first)),
                               lambda x: F.pmod(x, F.lit(n_lon))))
    lat_cells = F.sequence(F.floor(lat_lo / CELL_DEG).cast("int"),
                           F.floor(lat_hi / CELL_DEG).cast("int"))
    return F.array_distinct(F.flatten(F.transform(
        lat_cells, lambda a: F.transform(lon_cells, lambda b: F.struct(a.alias("lat_cell"), b.alias("lon_cell"))))))
