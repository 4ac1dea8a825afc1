"""Traffic measures shared by all dashboards. Arguments are SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from humpyard.model import TOTAL_TONNES

MEASURES = ("shipments", "volume", "tariff", "wagon_km")
_TOTAL_TONNES_SQL_TYPE = TOTAL_TONNES.simpleString()


def measure_aggregates() -> list[Column]:
    """Return the row count and exact sums over shipments. A sum with no non-null input is null."""
    return [
        count("*").alias("shipments"),
        *(F.sum(name).alias(name) for name in MEASURES[1:]),
    ]


def rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up the same measures from pre-aggregated rows."""
    return [
        F.sum("shipments").alias("shipments"),
        F.sum("volume").cast(_TOTAL_TONNES_SQL_TYPE).alias("volume"),
        F.sum("tariff").alias("tariff"),
        F.sum("wagon_km").alias("wagon_km"),
    ]


def tonnes_or_zero(total: str = "sum(volume)") -> Column:
    """Cast a volume total to ``TOTAL_TONNES``, replacing null with 0."""
    return expr(f"CAST(coalesce({total}, 0) AS {_TOTAL_TONNES_SQL_TYPE})")


def safe_divide(dividend: str, divisor: str) -> Column:
    """Divide as doubles, returning null if either operand is null or the divisor is 0."""
    return expr(f"try_divide(CAST({dividend} AS DOUBLE), CAST({divisor} AS DOUBLE))")
