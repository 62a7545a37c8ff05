"""Bringing labelled observations into their documented value domains.

Features match text exactly, so ``highway `` or a padded cell would count as unknown in training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions import geohash as gh
from cellcast.session import fresh_subdir
from cellcast.sources.tables import OBSERVATION_COLUMNS, observations, read_table, table_path

SPELLINGS = {
    "RoadType": ("Residential", "Street", "Highway"),
    "LargeVehicles": ("Allowed", "Not Allowed"),
    "Landmarks": ("Yes", "No"),
    "Weather": ("Sunny", "Rainy", "Foggy", "Snowy"),
}
TEMPERATURES = (-10.0, 50.0)

# A row outside of these can't be mended and is set aside.
REQUIRED = {"demand": (0.0, 1.0), "NumberofLanes": (1, 5)}

_CLOCK = r"(?s)^[0-9]{1,2}:[0-9]{1,2}(?::.*)?\z"


def clean_values() -> dict[str, Column]:
    """The columns that can be mended. Text loses white space at both ends and is read in any case;
    what then doesn't fit its domain becomes null."""
    def text(name: str) -> Column:
        return F.lower(F.btrim(F.col(name), F.lit(" \t\r\n")))

    fields = F.split(text("timestamp"), ":")
    hour, minute = (F.get(fields, i).try_cast("int") for i in (0, 1))
    time = F.when(text("timestamp").rlike(_CLOCK) & (hour <= 23) & (minute <= 59),
                  F.concat(hour.cast("string"), F.lit(":"), minute.cast("string")))
    named = {name: F.try_element_at(F.create_map(*[F.lit(x) for value in values for x in (value.lower(), value)]), text(name))
             for name, values in SPELLINGS.items()}
    return {"geohash": F.when(gh.is_valid(text("geohash")), text("geohash")), "timestamp": time, **named,
            "Temperature": F.when(F.col("Temperature").between(*TEMPERATURES), F.col("Temperature"))}


def faults() -> Column:
    """Names of the required columns outside their range, joined by commas; empty for a usable row."""
    return F.concat_ws(",", *[F.when(~F.coalesce(F.col(name).between(*span), F.lit(False)), F.lit(name))
                              for name, span in REQUIRED.items()])


def clean_observations(obs: DataFrame) -> DataFrame:
    """Mended rows with ``changed``, the columns whose value is no longer the same, in table order.
    Rows with ``faults`` are left out. Cleaning the result again changes nothing."""
    values = clean_values()
    mended = obs.where(faults() == "").select(
        F.struct(*OBSERVATION_COLUMNS).alias("old"), F.struct(*[values.get(c, F.col(c)).alias(c) for c in OBSERVATION_COLUMNS]).alias("new"))
    changed = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in OBSERVATION_COLUMNS]))
    return mended.select("new.*", changed.alias("changed"))


def write_clean_tables(obs: DataFrame, folder: str) -> None:
    """Writes a new table folder that training can read, with the rows set aside and the reason in a
    table of their own, ``set_aside``."""
    clean_observations(obs).write.parquet(table_path(folder, "demand_obs"))
    obs.withColumn("reason", faults()).where("reason <> ''").write.parquet(table_path(folder, "set_aside"))


def clean_observations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned observations, stored as a table folder below the work folder."""
    folder = fresh_subdir(spark, "clean")
    write_clean_tables(observations(spark, base_dir, nan_as_null=False), folder)
    return read_table(spark, folder, "demand_obs")
