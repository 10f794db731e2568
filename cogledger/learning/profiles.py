"""Represent each force's production mix as a sparse vector over item names."""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cogledger.model import FORCE_KEY
from cogledger.operators.counters import final_readings


def build_profiles(latest: DataFrame) -> DataFrame:
    """Return the ``names`` and ``shares`` of the items each force produced, largest share first.

    Each row has one entry per item, regardless of how many facts were logged for it.
    """
    produced = final_readings(latest, "SOLID", "INPUT").filter(F.col("amount") > 0)
    amount = F.least("amount", F.lit(sys.float_info.max)).alias("amount")
    sorted_items = F.sort_array(
        F.collect_list(F.struct(amount, "data_name")), asc=False
    )
    # Scale by the largest amount so the sum cannot overflow, even for values near the double limit.
    scaled_amounts = F.transform(
        "items", lambda item: item["amount"] / F.col("items")[0]["amount"]
    )
    return (
        produced.groupBy(*FORCE_KEY)
        .agg(sorted_items.alias("items"))
        .select(
            *FORCE_KEY,
            F.col("items.data_name").alias("names"),
            _normalise(scaled_amounts, power=1).alias("shares"),
        )
    )


def l2_normalise(vector: Column) -> Column:
    """Scale a vector to unit L2 norm."""
    return _normalise(vector, power=2)


def _normalise(vector: Column, power: int) -> Column:
    """Divide a positive vector by its p-norm, where p is ``power``."""
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda acc, x: acc + x**power,
        lambda total: F.transform(vector, lambda x: x / total ** (1 / power)),
    )
