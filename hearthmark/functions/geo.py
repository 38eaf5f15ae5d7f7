"""Coordinates as points on the unit sphere, where Euclidean and great-circle distance give the same ordering."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asin, cos, least, lit, radians, sin

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lon: Column, lat: Column) -> Column:
    """Check that the longitude and latitude, in degrees, are within range."""
    return (F.abs(lon) <= 180) & (F.abs(lat) <= 90)


def unit_vector(lon: Column, lat: Column) -> Column:
    """Convert longitude and latitude to a unit vector, as an (x, y, z) array."""
    lon_rad, lat_rad = radians(lon), radians(lat)
    return array(cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad))


def chord_to_km(chord_length: Column) -> Column:
    """Convert the chord length between two unit vectors to great-circle distance in kilometres."""
    return 2 * EARTH_RADIUS_KM * asin(least(chord_length / 2, lit(1.0)))
