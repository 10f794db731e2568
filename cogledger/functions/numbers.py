"""Parse numbers from fact values, which are stored as the raw strings written by the game."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional leading whitespace, sign and exponent. ASCII only.
_NUMERIC_PREFIX_PATTERN = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"


def extract_numeric_prefix(col_name: str) -> Column:
    """Extract the longest numeric prefix of a column, or null if there is none."""
    return F.regexp_substr(col_name, F.lit(_NUMERIC_PREFIX_PATTERN))


def number(col_name: str) -> Column:
    """Parse the numeric prefix as a double: ``12k`` is 12, ``nan`` is 0 and null stays null."""
    return F.expr(numeric_prefix_sql(col_name))


def numeric_prefix_sql(col_name: str) -> str:
    """Return the SQL expression equivalent to ``number``."""
    prefix_sql = f"double(regexp_substr({col_name}, r'{_NUMERIC_PREFIX_PATTERN}'))"
    return f"coalesce({prefix_sql}, if({col_name} IS NULL, NULL, 0D))"


def floor_div(dividend: str, divisor: int) -> Column:
    """Divide and round towards negative infinity. Exact over the full bigint range."""
    return F.expr(f"{dividend} DIV {divisor} - IF({dividend} % {divisor} < 0, 1, 0)")
