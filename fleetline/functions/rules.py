"""Business rules of the fleet model, as Spark Column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetline.functions.expressions import ColumnLike, _col, _date_lit, days_between

# Fuel names, as staged, that mark each kind of drive.
ELECTRIC_FUELS = ("Elektriciteit",)
HYDROGEN_FUELS = ("Waterstof",)
COMBUSTION_FUELS = ("Benzine", "Diesel", "Lpg", "Cng", "Alcohol")
ACCEPTED_FUEL_TYPES = ("Benzine", "Diesel", "Elektriciteit", "Lpg", "Cng", "Alcohol", "Waterstof")

# Powertrain classes, in the order the rule tests them.
POWERTRAIN_CLASSES = ("FCEV", "BEV", "Hybrid / PHEV", "ICE", "Unknown")

# Brand size tiers and the fleet size from which each starts.
BRAND_TIERS = (("volume", 10000), ("mainstream", 1000), ("niche", 50))
BRAND_TIER_FLOOR = "marginal"

IMPORT_LAG_DAYS = 60


def year_range(col: ColumnLike, as_of: dt.date, first: int = 2010) -> Column:
    """Years from ``first`` to the year of ``as_of``, both included."""
    return _col(col).between(first, as_of.year)


def powertrain_class(hydrogen: ColumnLike, electric: ColumnLike, combustion: ColumnLike) -> Column:
    """First match wins: hydrogen FCEV; electric only BEV; both Hybrid / PHEV; combustion ICE."""
    h, e, c = _col(hydrogen), _col(electric), _col(combustion)
    return (
        F.when(h, F.lit("FCEV"))
        .when(e & ~c, F.lit("BEV"))
        .when(e & c, F.lit("Hybrid / PHEV"))
        .when(c, F.lit("ICE"))
        .otherwise(F.lit("Unknown"))
    )


def is_import(admitted: ColumnLike, registered: ColumnLike, days: int = IMPORT_LAG_DAYS) -> Column:
    """Registered in NL more than ``days`` after first admission; NULL if a date is missing."""
    return days_between(admitted, registered) > F.lit(days)


def apk_expired(expiry: ColumnLike, as_of: dt.date | ColumnLike) -> Column:
    """Inspection expired strictly before ``as_of``; NULL stays NULL."""
    return _col(expiry) < _date_lit(as_of)


def is_exported(indicator: ColumnLike) -> Column:
    """Cleaned export indicator says yes ('JA'); NULL stays NULL."""
    return _col(indicator) == F.lit("JA")


def brand_tier(n: ColumnLike, bounds=BRAND_TIERS, floor: str = BRAND_TIER_FLOOR) -> Column:
    """Size tier from the number of vehicles of a brand."""
    c = _col(n)
    expr = None
    for name, lower in bounds:
        expr = F.when(c >= F.lit(lower), F.lit(name)) if expr is None else expr.when(c >= F.lit(lower), F.lit(name))
    return expr.otherwise(F.lit(floor))
