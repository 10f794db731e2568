"""Parse history log and tech file lines into facts and rejected records.

A history log line is ``clock;ignored;force;token;...`` and a tech line is
``label:research;token;...``. Each step takes a DataFrame with a ``line`` column and passes its other
columns through, so the same steps handle stored lines, uploaded files and streaming messages. Text
is never trimmed or converted, and malformed input is reported without failing the job.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cogledger.functions.clock import split_clock, format_clock, clock_to_ticks
from cogledger.functions.tokens import (
    get_subtype_at,
    find_subtype_markers,
    get_type_at,
    find_type_markers,
)
from cogledger.model import IMPORT_KEY, MISSING_SUBTYPE
from cogledger.operators.sizing import lookup

# SQL predicate for a log token with more than the single colon allowed in ``name:value``.
HAS_EXTRA_COLON = "substring_index(token, ':', 2) != token"

_CONTEXT_COLUMNS = ("force", "ig_date", "ig_tick")
_TOKEN_FIELD_COLUMNS = ("field_no", "data_type", "data_subtype", "data_name", "value")
_LINEAGE_COLUMNS = ("line_pos", "token")
_FIELDS_BEFORE_TOKENS = {"log": 3, "tech": 1}


@dataclass(frozen=True)
class ParseResult:
    """Parser output: one row per data token, plus one row with a null ``token`` per rejected line.

    Every row has a ``source``, and rejected rows have a ``reason``. Each view reads a line only once.
    """

    rows: DataFrame

    @property
    def tokens(self) -> DataFrame:
        """One row per data token, whether accepted or rejected."""
        return self.rows.filter("token IS NOT NULL")

    @property
    def facts(self) -> DataFrame:
        """One row per accepted token, with its ``field_no`` and the fact columns."""
        return _filter_valid(self.rows).drop("token", "line")

    @property
    def quarantine(self) -> DataFrame:
        """One row per rejected ``token`` with its full ``line``, and one per rejected line."""
        return self.rows.filter("reason IS NOT NULL").drop(
            *_CONTEXT_COLUMNS, *_TOKEN_FIELD_COLUMNS
        )

    @property
    def rejections(self) -> DataFrame:
        """Quarantined rows with only the line or the token, so size stays linear in the input."""
        return self.quarantine.withColumn("line", _rejected_line())

    @property
    def outcomes(self) -> DataFrame:
        """Facts and rejections together; rejections have a non-null ``reason``."""
        rejection_lineage = {
            name: F.when(F.isnotnull("reason"), F.col(name))
            for name in _LINEAGE_COLUMNS
        }
        return self.rows.withColumns({**rejection_lineage, "line": _rejected_line()})


def validate_log_lines(lines_df: DataFrame) -> DataFrame:
    """Add each log line's clock, force and unsplit ``tokens``, and a ``reason`` if it is invalid."""
    record = F.struct(
        format_clock("_clock").alias("ig_date"),
        clock_to_ticks("_clock").alias("ig_tick"),
        F.expr("get(_fields, 2) AS force"),
        F.expr("get(_fields, 3) AS tokens"),
    )
    reason = _first_matching_name(
        bad_clock="ig_tick IS NULL", short_line="force IS NULL"
    )
    return (
        lines_df.withColumn("_fields", F.split("line", ";", 4))
        .withColumn("_clock", split_clock(F.get("_fields", 0)))
        # Filters cannot be pushed down through a generator, so they never re-evaluate the parsing.
        .select("*", F.inline(F.array(record)))
        .drop("_fields", "_clock")
        .withColumns({"source": F.lit("log"), "reason": reason})
    )


def validate_tech_lines(lines_df: DataFrame) -> DataFrame:
    """Add each tech line's research and unsplit ``tokens``, and a ``reason`` if it is invalid."""
    header = F.substring_index("line", ";", 1)
    return lines_df.withColumns(
        {
            "research": F.get(F.split(header, ":", 3), 1),
            "tokens": F.get(F.split("line", ";", 2), 1),
            "source": F.lit("tech"),
            "reason": F.when(~header.contains(":"), "bad_header"),
        }
    )


def parse_log_records(log_lines_df: DataFrame) -> DataFrame:
    """Return the valid log lines as a time series of clock, force and tokens."""
    return _filter_valid(validate_log_lines(log_lines_df))


def parse_tech_records(tech_lines_df: DataFrame) -> DataFrame:
    """Return the valid tech lines, each of which defines one research."""
    return _filter_valid(validate_tech_lines(tech_lines_df))


def explode_data_tokens(records_df: DataFrame, source: str) -> DataFrame:
    """Explode ``log`` or ``tech`` records into one row per data ``token``, with its type and subtype.

    Each line is exploded into subtype spans, then their overlaps with type spans, then the tokens in
    each overlap. This is linear in the line length and needs no shuffle or Python UDF.
    """
    passthrough_cols = [name for name in records_df.columns if name != "tokens"]
    type_spans = (
        "sequence(subtype.type_span, coalesce(next.type_span, size(types) - 1))"
    )
    # The arrays are never null and use the outer form of explode. Otherwise Spark would infer
    # filters on them, push those down and recompute the spans at far greater cost.
    overlaps_df = (
        records_df.withColumn("tokens", F.expr("split(coalesce(tokens, ''), ';')"))
        .withColumn("types", find_type_markers())
        .withColumn("subtypes", find_subtype_markers("types"))
        .selectExpr("*", "posexplode_outer(subtypes) AS (nth, subtype)")
        .selectExpr("*", "get(subtypes, nth + 1) AS next")
        .selectExpr("*", f"explode({type_spans}) AS span")
        .withColumns(
            {
                "data_type": get_type_at("types[span]"),
                "data_subtype": get_subtype_at("subtype.position"),
                "start": F.expr("greatest(types[span], subtype.position) + 1"),
                "stop": F.expr(
                    "least(get(types, span + 1), next.position, size(tokens))"
                ),
            }
        )
    )
    field_no = f"start + pos + {_FIELDS_BEFORE_TOKENS[source]} AS field_no"
    return (
        overlaps_df.filter("start < stop")
        .selectExpr(
            "*", "posexplode(slice(tokens, start + 1, stop - start)) AS (pos, token)"
        )
        .filter("token != ''")
        .selectExpr(*passthrough_cols, field_no, "token", "data_type", "data_subtype")
    )


def parse_tech_edges(tech_lines_df: DataFrame) -> DataFrame:
    """Return one row per edge from a ``research`` to a ``target`` that it unlocks or requires."""
    tokens_df = explode_data_tokens(parse_tech_records(tech_lines_df), "tech").filter(
        "data_type IS NOT NULL"
    )
    return tokens_df.withColumns(
        {"data_subtype": _tech_subtype(), "target": F.col("token")}
    )


def parse_logs(log_lines_df: DataFrame) -> ParseResult:
    """Flatten history logs, splitting ``name:value`` tokens and naming bare values after their type."""
    reason = _first_matching_name(
        no_type="data_type IS NULL",
        no_subtype="data_subtype IS NULL",
        bad_pair=HAS_EXTRA_COLON,
    )
    fields = {
        "data_name": F.expr(
            "if(contains(token, ':'), substring_index(token, ':', 1), data_type)"
        ),
        "value": F.substring_index("token", ":", -1),
    }
    return _build_parse_result(validate_log_lines(log_lines_df), "log", fields, reason)


def parse_tech(
    tech_lines_df: DataFrame, log_records_df: DataFrame, key: Sequence[str] = IMPORT_KEY
) -> ParseResult:
    """Flatten tech files into facts named after their research, with whole tokens as values.

    A tech file has no force or clock, so its facts inherit them from the last log record, in file
    order, with the same ``key``. Facts with no matching log record are rejected.
    """
    lines_df = validate_tech_lines(tech_lines_df).withColumnRenamed(
        "research", "data_name"
    )
    last_context = F.max_by(F.struct(*_CONTEXT_COLUMNS), "line_pos").alias("last")
    context_df = log_records_df.groupBy(*key).agg(last_context).select(*key, "last.*")
    lines_df = lookup(lines_df, context_df, key, "left", spread_by=["line_pos"])
    fields = {"data_subtype": _tech_subtype(), "value": F.col("token")}
    reason = _first_matching_name(
        no_type="data_type IS NULL", no_context="ig_tick IS NULL"
    )
    return _build_parse_result(lines_df, "tech", fields, reason)


def parse_imports(
    log_lines_df: DataFrame, tech_lines_df: DataFrame, key: Sequence[str] = IMPORT_KEY
) -> ParseResult:
    """Flatten the log and tech files of multiple imports, without deduplicating lines or tokens."""
    tech_result = parse_tech(tech_lines_df, parse_log_records(log_lines_df), key)
    return ParseResult(parse_logs(log_lines_df).rows.unionByName(tech_result.rows))


def _build_parse_result(
    lines_df: DataFrame, source: str, fields: dict[str, Column], reason: Column
) -> ParseResult:
    """Explode validated lines and add ``fields``. A placeholder token preserves each rejected line."""
    is_valid = F.isnull("reason")
    lines_df = lines_df.withColumn(
        "tokens", F.when(is_valid, F.col("tokens")).otherwise("?")
    )
    outcome_fields = {
        "token": F.when(is_valid, F.col("token")),
        "reason": F.coalesce("reason", reason),
    }
    return ParseResult(
        explode_data_tokens(lines_df, source).withColumns(fields | outcome_fields)
    )


def _rejected_line() -> Column:
    return F.when(F.isnull("token"), F.col("line"))


def _first_matching_name(**conditions: str) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
    )
    return F.expr(f"CASE {cases} END")


def _filter_valid(df: DataFrame) -> DataFrame:
    return df.filter("reason IS NULL").drop("reason")


def _tech_subtype() -> Column:
    return F.coalesce("data_subtype", F.lit(MISSING_SUBTYPE))
