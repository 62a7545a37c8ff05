"""The time-slot rule: reading ``H:M`` slot text into hour and minute, and the features built on it.

Rule: the text is split at ``:``; when its first two fields are integers (optional sign,
surrounding white space allowed) they are the hour and minute, unchecked, and a third field is
ignored. Otherwise, or for null text, the slot counts as 12:00. So ``08:00`` and ``8:0:30`` read
as 8:00, ``25:99`` stays 25 and 99, and ``13`` or ``bad`` become 12:00.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rush-hour ranges of whole hours, both ends included: 8 to 11 and 17 to 20.
PEAK_HOURS = ((8, 11), (17, 20))

# Hour and minute used when the slot text cannot be read.
DEFAULT_HOUR = 12
DEFAULT_MINUTE = 0

_INT_TEXT = r"^\s*[+-]?[0-9]+\s*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _field_int(text: Column) -> Column:
    return F.when(text.rlike(_INT_TEXT), text.try_cast("int"))


def slot_ok(ts) -> Column:
    """True when the slot text gives an hour and a minute."""
    parts = F.split(_col(ts), ":")
    return F.coalesce(_field_int(F.get(parts, 0)).isNotNull()
                      & _field_int(F.get(parts, 1)).isNotNull(), F.lit(False))


def hour_of(ts) -> Column:
    parts = F.split(_col(ts), ":")
    return F.when(slot_ok(ts), _field_int(F.get(parts, 0))).otherwise(F.lit(DEFAULT_HOUR))


def minute_of(ts) -> Column:
    parts = F.split(_col(ts), ":")
    return F.when(slot_ok(ts), _field_int(F.get(parts, 1))).otherwise(F.lit(DEFAULT_MINUTE))


def day_fraction(hour, minute) -> Column:
    """Hours since midnight as a decimal: ``hour + minute / 60``."""
    return _col(hour).cast("double") + _col(minute).cast("double") / F.lit(60.0)


def sin_time(fraction) -> Column:
    return F.sin(F.lit(2.0 * math.pi) * _col(fraction) / F.lit(24.0))


def cos_time(fraction) -> Column:
    return F.cos(F.lit(2.0 * math.pi) * _col(fraction) / F.lit(24.0))


def rush_hour(hour, peaks=PEAK_HOURS) -> Column:
    """1 when the whole hour lies in one of the peak ranges, else 0."""
    h = _col(hour)
    cond = F.lit(False)
    for lo, hi in peaks:
        cond = cond | h.between(lo, hi)
    return F.coalesce(cond, F.lit(False)).cast("int")


def slot_columns(ts, peaks=PEAK_HOURS) -> dict[str, Column]:
    """The six slot features of one text column, in feature order."""
    hour = hour_of(ts)
    minute = minute_of(ts)
    frac = day_fraction(hour, minute)
    return {
        "hour": hour,
        "minute": minute,
        "time_of_day_fraction": frac,
        "sin_time": sin_time(frac),
        "cos_time": cos_time(frac),
        "is_rush_hour": rush_hour(hour, peaks),
    }


def with_slot_features(df, ts_col: str = "timestamp", peaks=PEAK_HOURS):
    """Adds hour, minute, fraction, sine, cosine and the rush-hour flag.

    hour and minute are materialised first so the later columns reuse them.
    """
    out = df.withColumns({"hour": hour_of(ts_col), "minute": minute_of(ts_col)})
    frac = day_fraction("hour", "minute")
    return out.withColumns({
        "time_of_day_fraction": frac,
        "sin_time": sin_time(frac),
        "cos_time": cos_time(frac),
        "is_rush_hour": rush_hour("hour", peaks),
    })


def minute_of_day(ts) -> Column:
    """Minutes since midnight; null where the text gives no time from 0:00 to 23:59."""
    hour, minute = hour_of(ts), minute_of(ts)
    return F.when(slot_ok(ts) & hour.between(0, 23) & minute.between(0, 59), hour * 60 + minute)


def slot_text(minutes) -> Column:
    """Minutes since midnight as unpadded ``H:M``."""
    return F.concat(F.floor(_col(minutes) / 60).cast("string"), F.lit(":"), (_col(minutes) % 60).cast("string"))
