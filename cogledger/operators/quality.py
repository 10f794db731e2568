"""Data quality checks for issues that would distort downstream views."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cogledger.functions.kinds import in_taxonomy, is_fact_type
from cogledger.functions.numbers import extract_numeric_prefix
from cogledger.model import COUNTER_TYPES, IMPORT_KEY, SIDES
from cogledger.operators import parsing
from cogledger.operators.balances import BALANCE_KEY
from cogledger.operators.sizing import repartition_by_size


def balance_key_audit(facts_df: DataFrame) -> DataFrame:
    """Find balance join keys that drop rows (missing input or output) or fan out (duplicates)."""
    # Aggregates skip nulls, so encode them as a sentinel. The prefix keeps real values distinct from it.
    encoded_value = F.coalesce(F.concat(F.lit("="), "value"), F.lit("null"))
    is_input, is_output = (F.col("data_subtype") == side for side in SIDES)

    def has_conflict(side_filter: Column) -> Column:
        return F.min(F.when(side_filter, encoded_value)) != F.max(
            F.when(side_filter, encoded_value)
        )

    counters_df = repartition_by_size(
        facts_df.filter(is_fact_type(COUNTER_TYPES, SIDES)),
        *IMPORT_KEY,
        "force",
        "ig_tick",
    )
    key_stats_df = counters_df.groupBy(*BALANCE_KEY).agg(
        F.count_if(is_input).alias("inputs"),
        F.count_if(is_output).alias("outputs"),
        (has_conflict(is_input) | has_conflict(is_output)).alias("conflicting"),
    )
    input_count = F.col("inputs")
    output_count = F.col("outputs")
    problem = (
        F.when(output_count == 0, "input_only")
        .when(input_count == 0, "output_only")
        .when(F.col("conflicting"), "conflicting")
        .otherwise("repeated")
    )
    return key_stats_df.filter((input_count != 1) | (output_count != 1)).select(
        *BALANCE_KEY,
        input_count,
        output_count,
        (input_count * output_count).alias("balance_rows"),
        problem.alias("problem"),
    )


def profile_facts(facts_df: DataFrame) -> DataFrame:
    """Profile taxonomy membership, nulls and numeric parsing per game, fact type and subtype."""
    group_keys = ["game_name", "data_type", "data_subtype"]
    prefix_length = F.col("numeric")
    value_length = F.col("whole")
    lengths_df = facts_df.select(
        *group_keys,
        F.octet_length(extract_numeric_prefix("value")).alias("numeric"),
        F.octet_length("value").alias("whole"),
    )
    count_exprs = {
        "facts": F.count("*"),
        "null_values": F.count_if(value_length.isNull()),
        "clean_numbers": F.count_if(prefix_length == value_length),
        "prefix_numbers": F.count_if(prefix_length < value_length),
        "non_numbers": F.count_if(prefix_length.isNull() & value_length.isNotNull()),
    }
    profile_df = lengths_df.groupBy(*group_keys).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    return profile_df.select(
        *group_keys, in_taxonomy().alias("in_taxonomy"), *count_exprs
    )


def dangling_prerequisites(tech_lines_df: DataFrame) -> DataFrame:
    """Find prerequisites that a tech file references but never defines."""
    join_keys = [*IMPORT_KEY, "prerequisite"]
    referenced_df = (
        parsing.parse_tech_edges(tech_lines_df)
        .filter(is_fact_type("RESEARCH", "PREREQUISITE"))
        .withColumnRenamed("target", "prerequisite")
        .groupBy(*join_keys)
        .agg(
            F.count_distinct("research").alias("needed_by"),
            F.min("research").alias("first_research"),
            F.count("*").alias("mentions"),
        )
    )
    defined_df = (
        parsing.parse_tech_records(tech_lines_df)
        .select(*IMPORT_KEY, "research")
        .toDF(*join_keys)
        .distinct()
    )
    return referenced_df.join(defined_df, join_keys, "left_anti")
