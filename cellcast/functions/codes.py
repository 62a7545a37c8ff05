"""Fixed numeric codes of the four categorical attributes. Text matches exactly (case and white
space matter); null and unlisted values take the fallback code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Binary attributes: the value coded 1; anything else, null included, is 0.
LARGE_VEHICLES_YES = "Allowed"
LANDMARKS_YES = "Yes"

# Ordinal codes; values not listed take the fallback code.
ROAD_CODES = {"Residential": 0, "Street": 1, "Highway": 2}
ROAD_OTHER = 3
WEATHER_CODES = {"Sunny": 0, "Foggy": 1, "Rainy": 2, "Snowy": 3}
WEATHER_OTHER = 4

CATEGORY_COLUMNS = ("LargeVehicles", "Landmarks", "RoadType", "Weather")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def binary_code(c, yes: str) -> Column:
    return F.coalesce((_col(c) == F.lit(yes)).cast("int"), F.lit(0))


def ordinal_code(c, codes: dict[str, int], other: int) -> Column:
    expr = None
    for value, code in codes.items():
        expr = (F.when(_col(c) == F.lit(value), F.lit(code)) if expr is None
                else expr.when(_col(c) == F.lit(value), F.lit(code)))
    return expr.otherwise(F.lit(other))


def code_of(column_name: str, c=None) -> Column:
    """The code expression for one of the four categorical attributes."""
    c = column_name if c is None else c
    if column_name == "LargeVehicles":
        return binary_code(c, LARGE_VEHICLES_YES)
    if column_name == "Landmarks":
        return binary_code(c, LANDMARKS_YES)
    if column_name == "RoadType":
        return ordinal_code(c, ROAD_CODES, ROAD_OTHER)
    if column_name == "Weather":
        return ordinal_code(c, WEATHER_CODES, WEATHER_OTHER)
    raise ValueError(f"not a categorical attribute: {column_name}")


def encoded_columns() -> dict[str, Column]:
    return {f"{name}_encoded": code_of(name) for name in CATEGORY_COLUMNS}
