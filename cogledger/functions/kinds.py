"""Predicates for filtering facts, mostly by type and subtype."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from cogledger.model import MATERIAL_TYPES, TAXONOMY

Names = str | Sequence[str]


def is_fact_type(types: Names, subtypes: Names | None = None) -> Column:
    """Match facts with one of the given types and, if specified, one of the given subtypes."""
    type_matches = _is_in("data_type", types)
    return (
        type_matches
        if subtypes is None
        else type_matches & _is_in("data_subtype", subtypes)
    )


def has_value(types: Names, subtypes: Names | None = None) -> Column:
    """Match facts of the given types and subtypes that have a non-null value."""
    return is_fact_type(types, subtypes) & F.col("value").isNotNull()


def is_tech_type() -> Column:
    """Match the fact types found in tech files: prerequisites and unlocked materials."""
    return is_fact_type("RESEARCH", "PREREQUISITE") | is_fact_type(
        "UNLOCKED", MATERIAL_TYPES
    )


def is_tech_tree_fact() -> Column:
    """Match tech tree facts, excluding unnamed log values of the same type."""
    return (
        is_tech_type()
        & F.col("value").isNotNull()
        & (F.col("data_name") != F.col("data_type"))
    )


def in_taxonomy() -> Column:
    """Match facts with a known type and a subtype that is valid for it."""
    return reduce(
        or_,
        (
            is_fact_type(name, subtypes)
            for name, subtypes in TAXONOMY.items()
            if subtypes
        ),
    )


def all_not_null(columns: Sequence[str]) -> Column:
    """Match rows where all the given columns are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def _is_in(column: str, values: Names) -> Column:
    return (
        F.col(column) == values
        if isinstance(values, str)
        else F.col(column).isin(*values)
    )
