"""Column expressions shared by the operators. All are native Spark expressions."""

from ledgerhawk.functions.columns import (
    EVENT_TIME_REGEX,
    amount_is_round,
    amount_log,
    clean_double,
    day_of_week,
    flag,
    hour_cos,
    hour_of_day,
    hour_sin,
    hours_between,
    is_night,
    is_weekend,
    parse_event_time,
)
from ledgerhawk.functions.hashing import uniform_hash
from ledgerhawk.functions.risk import (
    DEFAULT_CUTS,
    HEURISTIC_WEIGHTS,
    NO_FACTOR_TEXT,
    REASON_TEXTS,
    contributing_factors,
    heuristic_risk,
    risk_level,
)

__all__ = [
    "DEFAULT_CUTS",
    "EVENT_TIME_REGEX",
    "HEURISTIC_WEIGHTS",
    "NO_FACTOR_TEXT",
    "REASON_TEXTS",
    "amount_is_round",
    "amount_log",
    "clean_double",
    "contributing_factors",
    "day_of_week",
    "flag",
    "heuristic_risk",
    "hour_cos",
    "hour_of_day",
    "hour_sin",
    "hours_between",
    "is_night",
    "is_weekend",
    "parse_event_time",
    "risk_level",
    "uniform_hash",
]
