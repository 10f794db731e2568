"""Parse and format the in-game clock at the start of every history log line."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cogledger.functions.numbers import floor_div
from cogledger.model import TICKS_PER_HOUR, TICKS_PER_MINUTE, TICKS_PER_SECOND

# Matches H:M:S.T followed by any two characters. T is required but not used.
_CLOCK_PATTERN = r"(?s)^ *(\d+:\d+:\d+)\.\d+..\z"


def split_clock(field: Column) -> Column:
    """Split a clock into hour, minute and second strings. A malformed clock gives a shorter array."""
    return F.split(F.regexp_extract(field, _CLOCK_PATTERN, 1), ":")


def clock_to_ticks(parts_col: str) -> Column:
    """Convert a column of clock parts to ticks, or null if malformed or on bigint overflow."""
    ticks_per_unit = (TICKS_PER_HOUR, TICKS_PER_MINUTE, TICKS_PER_SECOND)
    hours, minutes, seconds = map(
        "try_multiply({}, {})".format, _cast_parts_sql(parts_col), ticks_per_unit
    )
    return F.expr(
        f"if(size({parts_col}) = 3, try_add({hours}, try_add({minutes}, {seconds})), NULL)"
    )


def format_clock(parts_col: str) -> Column:
    """Format clock parts as unpadded ``h:m:s``. Minutes and seconds above 59 are not normalised."""
    return F.expr(
        f"if(size({parts_col}) = 3, concat_ws(':', {', '.join(_cast_parts_sql(parts_col))}), NULL)"
    )


def format_ticks(tick_col: str) -> Column:
    """Format a tick count as unpadded ``h:m:s``."""
    minutes, seconds = (
        floor_div(tick_col, unit) % 60 for unit in (TICKS_PER_MINUTE, TICKS_PER_SECOND)
    )
    return F.concat_ws(":", game_hour(tick_col), minutes, seconds)


def game_hour(tick_col: str) -> Column:
    """Return the zero-based game hour that contains a tick."""
    return floor_div(tick_col, TICKS_PER_HOUR)


def _cast_parts_sql(parts_col: str) -> list[str]:
    return [f"try_cast(get({parts_col}, {index}) AS bigint)" for index in range(3)]
