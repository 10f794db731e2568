"""The analysis table: derived measures in the same long format as the fact table.

Each row has the fact columns, which identify what was measured and when, plus three columns that
identify the measure. New measures therefore need no schema change, and tools that chart facts also
work on this table.

=============  ================  ==============  ===================================================
analysis_type  analysis_subtype  analysis_name   value
=============  ================  ==============  ===================================================
FLOW           HOUR              closing         an item or fluid counter's last reading in the hour
FLOW           HOUR              gain            change since the previous closing value
BALANCE        CURRENT           stock           latest INPUT reading minus the OUTPUT reading
BALANCE        CURRENT           peak_stock      maximum stock up to that tick
BALANCE        CURRENT           used_share      OUTPUT divided by INPUT, where INPUT is positive
PROGRESS       RESEARCH          step_no         sequence number of the research within its force
PROGRESS       RESEARCH          minutes_taken   game minutes since the force's previous research
=============  ================  ==============  ===================================================

Flow rows use the first tick of their game hour, balance rows have the subtype ``NET``, and
progress rows use the research name as ``data_name``.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cogledger.functions.clock import format_ticks
from cogledger.model import COUNTER_KEY, FACT_COLUMNS, TICKS_PER_HOUR, TICKS_PER_MINUTE
from cogledger.operators.overview import last_update
from cogledger.operators.production import hourly_production
from cogledger.operators.research import build_timeline
from cogledger.operators.sizing import lookup
from cogledger.operators.stock import current_stock

_MEASURE_COLUMNS = ("analysis_type", "analysis_subtype", "analysis_name")
ANALYSIS_COLUMNS = (*FACT_COLUMNS[:-1], *_MEASURE_COLUMNS, "value")


def build_analyzed_data(latest: DataFrame) -> DataFrame:
    """Compute all measures for the given imports, with string values as in the fact table."""
    flows = _unpivot_measures(
        hourly_production(latest).withColumn(
            "ig_tick", F.col("game_hour") * TICKS_PER_HOUR
        ),
        ("FLOW", "HOUR"),
        closing=F.col("closing"),
        gain=F.col("gain"),
    )
    input_amount = F.col("input_amount")
    balances = _unpivot_measures(
        current_stock(latest).withColumn("data_subtype", F.lit("NET")),
        ("BALANCE", "CURRENT"),
        stock=F.col("stock"),
        peak_stock=F.col("peak_stock"),
        used_share=F.when(input_amount > 0, F.col("output_amount") / input_amount),
    )
    research_columns = {
        "data_type": F.lit("RESEARCH"),
        "data_subtype": F.lit("COMPLETED"),
        "data_name": F.col("research"),
    }
    progress = _unpivot_measures(
        build_timeline(latest).withColumns(research_columns),
        ("PROGRESS", "RESEARCH"),
        step_no=F.col("step_no"),
        minutes_taken=F.col("ticks_taken") / TICKS_PER_MINUTE,
    )
    measures = flows.union(balances).union(progress)
    import_dates = last_update(latest)
    spread_by = ["force", "ig_tick"]
    measures_with_date = lookup(
        measures, import_dates, ["game_name"], spread_by=spread_by, skewed_like=latest
    )
    return measures_with_date.select(*ANALYSIS_COLUMNS)


def _unpivot_measures(
    df: DataFrame, category: tuple[str, str], **measures: Column
) -> DataFrame:
    """Unpivot the measures into one row each, dropping null values."""
    name_value_pairs = [
        (F.lit(name), value.cast("string")) for name, value in measures.items()
    ]
    unpivoted = df.select(
        *COUNTER_KEY,
        "ig_tick",
        format_ticks("ig_tick").alias("ig_date"),
        F.lit(category[0]).alias("analysis_type"),
        F.lit(category[1]).alias("analysis_subtype"),
        F.stack(F.lit(len(name_value_pairs)), *chain(*name_value_pairs)).alias(
            "analysis_name", "value"
        ),
    )
    return unpivoted.filter(F.col("value").isNotNull())
