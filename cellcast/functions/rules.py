"""The published rule score, its demand tier and the fixed contribution weights.

The rule is the fallback when no trained model can score a request. Text matches exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellcast.functions.timeslot import hour_of, rush_hour

# Rule score terms: base, road bonus, per-lane step, bad-weather, rush-hour and landmark bonus.
RULE_BASE = 0.03
RULE_ROAD_BONUS = {"Highway": 0.05, "Street": 0.02}
RULE_PER_LANE = 0.015
RULE_BAD_WEATHER = ("Rainy", "Foggy")
RULE_WEATHER_BONUS = 0.03
RULE_RUSH_BONUS = 0.08
RULE_LANDMARK_BONUS = 0.02

# Tier bands: Low below 0.05, Moderate below 0.15, High otherwise.
TIER_LOW_BELOW = 0.05
TIER_MODERATE_BELOW = 0.15

# Raw contribution weights of the four feature groups, before scaling to sum to 1.
TIME_WEIGHT_RUSH, TIME_WEIGHT_OTHER = 0.35, 0.15
ROAD_WEIGHT_HIGHWAY, ROAD_WEIGHT_OTHER = 0.25, 0.15
LOCATION_WEIGHT = 0.40
WEATHER_WEIGHT_BAD, WEATHER_WEIGHT_OTHER = 0.10, 0.02


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp01(x) -> Column:
    """Clamp to [0, 1]; null stays null and NaN becomes null."""
    v = F.nanvl(_col(x), F.lit(None).cast("double"))
    return F.when(v < 0, F.lit(0.0)).when(v > 1, F.lit(1.0)).otherwise(v)


def rule_score(road="RoadType", lanes="NumberofLanes", weather="Weather",
               timestamp="timestamp", landmarks="Landmarks") -> Column:
    """Rule score clamped to [0, 1]; null when the lane count is null.

    Terms are added in decimal, then converted, so 0.045 stays exactly 0.045 for the tier bands.
    """
    road_c, weather_c = _col(road), _col(weather)
    road_bonus = F.lit(0).cast("decimal(10,4)")
    for value, bonus in RULE_ROAD_BONUS.items():
        road_bonus = F.when(road_c == F.lit(value), F.lit(bonus).cast("decimal(10,4)")).otherwise(road_bonus)
    road_bonus = F.coalesce(road_bonus, F.lit(0).cast("decimal(10,4)"))

    def bonus(cond: Column, value: float) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(value).cast("decimal(10,4)")) \
            .otherwise(F.lit(0).cast("decimal(10,4)"))

    total = (F.lit(RULE_BASE).cast("decimal(10,4)")
             + road_bonus
             + _col(lanes).cast("decimal(10,0)") * F.lit(RULE_PER_LANE).cast("decimal(10,4)")
             + bonus(weather_c.isin(*RULE_BAD_WEATHER), RULE_WEATHER_BONUS)
             + bonus(rush_hour(hour_of(timestamp)) == 1, RULE_RUSH_BONUS)
             + bonus(_col(landmarks) == F.lit("Yes"), RULE_LANDMARK_BONUS))
    return clamp01(total.cast("double"))


def demand_tier(x) -> Column:
    """Low, Moderate or High; null stays null."""
    v = _col(x)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(v < F.lit(TIER_LOW_BELOW), F.lit("Low"))
            .when(v < F.lit(TIER_MODERATE_BELOW), F.lit("Moderate"))
            .otherwise(F.lit("High")))


def contribution_shares(timestamp="timestamp", road="RoadType", weather="Weather") -> dict[str, Column]:
    """The four group weights divided by their sum."""
    rush = rush_hour(hour_of(timestamp)) == 1
    time_w = F.when(rush, F.lit(TIME_WEIGHT_RUSH)).otherwise(F.lit(TIME_WEIGHT_OTHER))
    road_w = F.when(F.coalesce(_col(road) == F.lit("Highway"), F.lit(False)),
                    F.lit(ROAD_WEIGHT_HIGHWAY)).otherwise(F.lit(ROAD_WEIGHT_OTHER))
    loc_w = F.lit(LOCATION_WEIGHT)
    weather_w = F.when(F.coalesce(_col(weather).isin(*RULE_BAD_WEATHER), F.lit(False)),
                       F.lit(WEATHER_WEIGHT_BAD)).otherwise(F.lit(WEATHER_WEIGHT_OTHER))
    total = time_w + road_w + loc_w + weather_w
    return {
        "time_share": time_w / total,
        "road_share": road_w / total,
        "location_share": loc_w / total,
        "weather_share": weather_w / total,
    }
