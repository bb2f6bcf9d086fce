"""Risk levels, the rule-based risk score and readable reasons, as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score cuts, each named after the level it starts; a score on a cut takes the higher level.
DEFAULT_CUTS = {"medium": 0.3, "high": 0.5, "critical": 0.7}

# Weights of the rule-based score; the sum is capped at 1.
HEURISTIC_WEIGHTS = {
    "is_night_transaction": 0.15,
    "amount_above_p95": 0.25,
    "amount_is_round": 0.10,
    "is_new_location": 0.20,
    "rapid_succession": 0.15,
    "high_amount_night": 0.15,
}

# Reason texts, in the order they are listed, keyed by the 0/1 flag that triggers them.
REASON_TEXTS = [
    ("is_night_transaction", "Night-time transaction"),
    ("amount_above_p95", "Unusually high amount"),
    ("is_new_location", "New geographic location"),
    ("amount_is_round", "Round transaction amount"),
    ("rapid_succession", "Rapid transaction succession"),
    ("high_amount_night", "High amount during night hours"),
]
DEVIATION_TEXT = "Amount deviation from customer mean (%+.1f sigma)"
RATIO_TEXT = "Amount %.1fx category average"
NO_FACTOR_TEXT = "No significant risk factors identified"


def risk_level(score, cuts: dict | None = None) -> Column:
    """'critical' / 'high' / 'medium' / 'low' from a score; NULL score gives NULL."""
    cuts = {**DEFAULT_CUTS, **(cuts or {})}
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s >= F.lit(cuts["critical"]), F.lit("critical"))
            .when(s >= F.lit(cuts["high"]), F.lit("high"))
            .when(s >= F.lit(cuts["medium"]), F.lit("medium"))
            .when(s.isNotNull(), F.lit("low")))


def heuristic_risk(flags: dict[str, Column] | None = None) -> Column:
    """min(1, weighted sum of the six 0/1 flags); an absent flag counts 0."""
    flags = flags or {name: F.col(name) for name in HEURISTIC_WEIGHTS}
    total = F.lit(0.0)
    for name, weight in HEURISTIC_WEIGHTS.items():
        value = flags.get(name)
        if value is not None:
            total = total + F.coalesce(value, F.lit(0)).cast("double") * F.lit(weight)
    return F.least(F.lit(1.0), total)


def contributing_factors(deviation: str = "amount_deviation",
                         ratio: str = "amount_ratio_to_category_mean",
                         flags: list[str] | None = None) -> Column:
    """Ordered, never-empty array of reasons built from the flag and ratio columns."""
    present = set(flags) if flags is not None else {name for name, _ in REASON_TEXTS}
    items = [F.when(F.col(name) == 1, F.lit(text)) for name, text in REASON_TEXTS if name in present]
    dev = F.col(deviation)
    items.append(F.when(F.abs(dev) > 2, F.format_string(DEVIATION_TEXT, dev)))
    rat = F.col(ratio)
    items.append(F.when(rat > 3, F.format_string(RATIO_TEXT, rat)))
    reasons = F.array_compact(F.array(*items))
    return F.when(F.size(reasons) > 0, reasons).otherwise(F.array(F.lit(NO_FACTOR_TEXT)))
