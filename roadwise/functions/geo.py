"""Geodetic position to Earth-centred, Earth-fixed (ECEF) coordinates on WGS84."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 semi-major axis in metres and first eccentricity squared.
WGS84_A = 6378137.0
WGS84_E2 = 6.6943799901413165e-3


def ecef_columns(lat: Column, lng: Column) -> dict[str, Column]:
    """``ecef_x, ecef_y, ecef_z`` in metres for a point at height 0."""
    phi = F.radians(lat)
    lam = F.radians(lng)
    sin_phi = F.sin(phi)
    n = F.lit(WGS84_A) / F.sqrt(F.lit(1.0) - F.lit(WGS84_E2) * sin_phi * sin_phi)
    return {
        "ecef_x": n * F.cos(phi) * F.cos(lam),
        "ecef_y": n * F.cos(phi) * F.sin(lam),
        "ecef_z": n * F.lit(1.0 - WGS84_E2) * sin_phi,
    }
