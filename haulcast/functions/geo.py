"""Great-circle distances and a spatial grid index for proximity searches.

The grid uses 3D Cartesian cells rather than latitude and longitude, so the poles and the
antimeridian need no special handling.
"""

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check that latitude and longitude are in range."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the haversine distance between two points in kilometers."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def grid_cell(lat: Column, lon: Column, radius_km: Column) -> Column:
    """Return a point's cell ID in the grid sized for a search radius of ``radius_km``."""
    return F.xxhash64(
        *[F.floor(coord) for coord in _grid_position(lat, lon, radius_km)]
    )


def neighbor_cells(lat: Column, lon: Column, radius_km: Column) -> Column:
    """Return the IDs of the eight cells that cover everything within ``radius_km`` of a point."""
    min_corner = [F.floor(coord - 0.5) for coord in _grid_position(lat, lon, radius_km)]
    cell_ids = [
        F.xxhash64(*[coord + offset for coord, offset in zip(min_corner, offsets)])
        for offsets in product((0, 1), repeat=3)
    ]
    return F.array(*cell_ids)


def _grid_position(lat: Column, lon: Column, radius_km: Column) -> list[Column]:
    """Return Cartesian coordinates in units of cell width, just over twice the search radius."""
    scaled_earth_radius = EARTH_RADIUS_KM / (radius_km * 2.001)
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    return [
        scaled_earth_radius * F.cos(lat_rad) * F.cos(lon_rad),
        scaled_earth_radius * F.cos(lat_rad) * F.sin(lon_rad),
        scaled_earth_radius * F.sin(lat_rad),
    ]
