"""Merge, audit, diff and compact each game's import history."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cogledger.functions.kinds import is_tech_type, is_tech_tree_fact
from cogledger.functions.numbers import floor_div
from cogledger.model import FACT_COLUMNS, FORCE_KEY, IMPORT_KEY, TICKS_PER_HOUR
from cogledger.operators.sizing import (
    repartition_by_size,
    lookup,
    checkpoint_with_size,
    checkpoint_rows,
)
from cogledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

# All fact columns except the import date.
_CONTENT_COLUMNS = tuple(name for name in FACT_COLUMNS if name != "date")
_TREE_ELEMENT_COLUMNS = ("data_subtype", "research", "target")

_COUNT_COLUMNS = ("facts", "distinct_facts", "null_values")
_BYTES_PER_BUCKET = 2**25

# Folds over a game's segments (``pieces``), newest first, and returns for each one the overlapping
# tick ranges that no newer segment covers.
_SEGMENT_GAPS_SQL = """
    aggregate(
        pieces,
        struct(
            array(struct(-9223372036854775808L AS first, 9223372036854775807L AS last)) AS gaps,
            cast(array() AS array<array<struct<first: bigint, last: bigint>>>) AS handed
        ),
        (so_far, piece) -> struct(
            flatten(transform(so_far.gaps, gap -> array_compact(array(
                if(gap.first < piece.first,
                    struct(gap.first AS first, least(gap.last, piece.first - 1) AS last), NULL),
                if(gap.last > piece.last,
                    struct(greatest(gap.first, piece.last + 1) AS first, gap.last AS last), NULL)
            )))) AS gaps,
            concat(so_far.handed, array(
                filter(so_far.gaps, gap -> gap.first <= piece.last AND gap.last >= piece.first)
            )) AS handed
        )
    ).handed"""


def merge_import_history(
    stored_facts: DataFrame, pending_facts: DataFrame
) -> DataFrame:
    """Merge overlapping imports into one history per game, tagging each fact with its ``source``.

    A segment is the non-tech facts of one import and source, and covers every tick from its first
    to its last. Each tick is taken from the newest segment that covers it; ties on date go to the
    pending segment (source ``waiting``). This preserves data missing from a rotated or truncated
    log.
    """
    segment_key = [*IMPORT_KEY, "source"]

    def select_log_facts(df: DataFrame, source: str) -> DataFrame:
        return df.filter(~is_tech_type()).select(
            *FACT_COLUMNS, F.lit(source).alias("source")
        )

    facts = select_log_facts(stored_facts, "stored").union(
        checkpoint_rows(select_log_facts(pending_facts, "waiting"))
    )
    tick_bounds = F.min("ig_tick").alias("first"), F.max("ig_tick").alias("last")
    segments = facts.groupBy(*segment_key).agg(*tick_bounds)
    newest_first = F.sort_array(
        F.collect_list(F.struct("date", "source", "first", "last")), False
    )
    segment_gaps = (
        segments.groupBy("game_name")
        .agg(newest_first.alias("pieces"))
        .withColumn("gaps", F.expr(_SEGMENT_GAPS_SQL))
        .select("game_name", F.inline(F.arrays_zip("pieces", "gaps")))
        .select("game_name", "pieces.date", "pieces.source", "gaps")
        .filter(F.size("gaps") > 0)
    )
    in_gap = F.exists(
        "gaps", lambda gap: F.col("ig_tick").between(gap["first"], gap["last"])
    )
    merged = lookup(
        facts, segment_gaps, segment_key, spread_by=["force", "ig_tick"]
    ).filter(in_gap)
    return merged.select(*FACT_COLUMNS, "source")


def import_sizes(facts: DataFrame) -> DataFrame:
    """Compute each import's total, distinct and null-value fact counts, and its last tick.

    Duplicate facts always fall in the same *section*: a force's facts for one type and game hour.
    Sections are aggregated map-side, and only those that span multiple chunks or partitions are
    shuffled and recounted.
    """
    section = F.xxhash64("force", "data_type", floor_div("ig_tick", TICKS_PER_HOUR))
    facts = facts.select(*FACT_COLUMNS, section.alias("section"))
    aggregates = [
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.max("last_tick").alias("last_tick"),
    ]
    numeric_fields_ddl = ", ".join(
        f"{name} long" for name in ("section", *_COUNT_COLUMNS, "last_tick")
    )
    partial_sizes = checkpoint_rows(
        facts.mapInArrow(
            _compute_section_sizes,
            f"{facts.select(*IMPORT_KEY).schema.toDDL()}, {numeric_fields_ddl}",
        )
        .groupBy(*IMPORT_KEY, "section")
        .agg(*aggregates, F.count("*").alias("places"))
        .withColumn("section", F.when(F.col("places") > 1, F.col("section")))
        .groupBy(*IMPORT_KEY, "section")
        .agg(*aggregates)
    )
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct(*IMPORT_KEY, "section").alias("key")
    split_sections = checkpoint_with_size(
        partial_sizes.filter("section IS NOT NULL").select(join_key)
    )
    unsplit_sizes = partial_sizes.filter("section IS NULL").drop("section")
    if not split_sections.count:
        return unsplit_sizes
    split_facts = lookup(
        facts.select("*", join_key),
        split_sections,
        ["key"],
        "left_semi",
        spread_by=_CONTENT_COLUMNS,
    )
    fact_counts = split_facts.groupBy(*FACT_COLUMNS).agg(F.count("*").alias("copies"))
    recounted = fact_counts.selectExpr(
        *IMPORT_KEY, "copies", "1", "nvl2(value, 0, copies)", "ig_tick"
    )
    return unsplit_sizes.union(recounted).groupBy(*IMPORT_KEY).agg(*aggregates)


def import_audit(facts: DataFrame) -> DataFrame:
    """Report each import's size and tick range, flagging likely truncated or duplicate loads."""
    fact_counts = facts.groupBy(*FACT_COLUMNS).agg(F.count("*").alias("copies"))
    import_stats = fact_counts.groupBy(*IMPORT_KEY).agg(
        F.sum("copies").alias("facts"),
        F.count("*").alias("distinct_facts"),
        F.count_distinct("force").alias("forces"),
        F.min("ig_tick").alias("first_tick"),
        F.max("ig_tick").alias("last_tick"),
        F.bool_and(~is_tech_tree_fact()).alias("lacks_tree"),
        (F.min("copies") >= 2).alias("loaded_twice"),
    )
    date_window = _import_date_window("game_name")
    return import_stats.select(
        *IMPORT_KEY,
        F.row_number().over(date_window).cast("long").alias("import_no"),
        "facts",
        "distinct_facts",
        "forces",
        "first_tick",
        "last_tick",
        (F.col("last_tick") - F.lag("last_tick").over(date_window)).alias(
            "tick_advance"
        ),
        "lacks_tree",
        "loaded_twice",
        F.lead("date").over(date_window).isNull().alias("is_latest"),
    )


def import_diff(facts: DataFrame) -> DataFrame:
    """Return the log facts whose row counts differ between each game's two latest imports.

    Tech-file types are excluded because they get a new in-game timestamp on every import.
    """
    recency_rank = F.row_number().over(
        Window.partitionBy("game_name").orderBy(F.desc("date"))
    )
    recent_imports = (
        facts.select(*IMPORT_KEY)
        .distinct()
        .withColumn("age", recency_rank)
        .filter("age <= 2")
    )
    last_two_imports = (
        recent_imports.withColumn(
            "imports", F.count("*").over(Window.partitionBy("game_name"))
        )
        .filter("imports = 2")
        .selectExpr(*IMPORT_KEY, "age = 1 AS is_new")
    )
    log_facts = facts.filter(~is_tech_type())
    recent_facts = lookup(
        log_facts, last_two_imports, IMPORT_KEY, spread_by=["force", "ig_tick"]
    )
    counts = recent_facts.groupBy(
        *(name for name in _CONTENT_COLUMNS if name != "ig_date")
    ).agg(
        F.count_if(~F.col("is_new")).alias("old_copies"),
        F.count_if("is_new").alias("new_copies"),
    )
    old_count = F.col("old_copies")
    new_count = F.col("new_copies")
    change_type = (
        F.when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .otherwise("recounted")
    )
    return counts.filter(old_count != new_count).withColumn("change", change_type)


def diff_tech_trees(facts: DataFrame) -> DataFrame:
    """Return each import's tech tree additions and removals since the game's last non-empty tree."""
    elements = _select_tree_elements(facts)
    sequenced_elements = lookup(
        elements, _sequence_imports(elements), IMPORT_KEY, spread_by=["research"]
    )
    # Each element is a candidate addition in its own import and a candidate removal in the next.
    candidate_changes = F.array(
        F.struct("date", "prev_date", F.lit("added").alias("change")),
        F.struct(
            F.col("next_date").alias("date"),
            F.col("date").alias("prev_date"),
            F.lit("removed").alias("change"),
        ),
    )
    is_added = F.col("change") == "added"
    return (
        sequenced_elements.select(
            "game_name", *_TREE_ELEMENT_COLUMNS, F.inline(candidate_changes)
        )
        .dropna(subset=["date", "prev_date"])
        .groupBy(*IMPORT_KEY, *_TREE_ELEMENT_COLUMNS, "prev_date")
        .agg(
            F.when(F.bool_and(is_added), "added")
            .when(F.bool_and(~is_added), "removed")
            .alias("change")
        )
        .filter(F.col("change").isNotNull())
    )


def group_tree_variants(latest: DataFrame) -> DataFrame:
    """Group games with identical tech trees, labeling each variant with its minimum game name.

    A tree's fingerprint is its element count plus the XOR of its elements' SHA-256 digests,
    truncated to 240 bits. Both are ordinary aggregates, so no tree is ever collected in one place.
    """
    elements = _select_tree_elements(latest).drop("date").distinct()
    digests = elements.select(
        "game_name", F.sha2(F.to_json(F.array(*_TREE_ELEMENT_COLUMNS)), 256)
    )
    digest_words = {
        f"word_{i}": F.conv(F.substring("digest", 15 * i + 1, 15), 16, 10)
        for i in range(4)
    }
    fingerprints = checkpoint_rows(
        digests.toDF("game_name", "digest")
        .groupBy("game_name")
        .agg(
            F.count("*").alias("edges"),
            *(
                F.bit_xor(word.cast("long")).alias(name)
                for name, word in digest_words.items()
            ),
        )
    )
    fingerprint_columns = ["edges", *digest_words]
    variants = fingerprints.groupBy(*fingerprint_columns).agg(
        F.min("game_name").alias("variant"), F.count("*").alias("games")
    )
    game_variants = lookup(
        fingerprints, variants, fingerprint_columns, spread_by=["game_name"]
    )
    return game_variants.select("game_name", "edges", "variant", "games")


def compact(facts: DataFrame) -> DataFrame:
    """Compact facts into one row per run of consecutive imports with the same duplicate count.

    As in an SCD Type 2 table, a row is valid from ``valid_from`` (inclusive) to ``valid_to``
    (exclusive), which is null while the run includes the game's latest import. Use
    ``restore_imports`` to reverse the compaction.
    """
    imports = _sequence_imports(facts).select(*IMPORT_KEY, "import_no", "next_date")
    # Co-locate all imports of a snapshot so one shuffle serves both counting and run detection.
    snapshots = repartition_by_size(facts.select(*FACT_COLUMNS), *FORCE_KEY, "ig_tick")
    fact_counts = snapshots.groupBy(*FACT_COLUMNS).agg(F.count("*").alias("copies"))
    fact_counts = lookup(
        fact_counts,
        imports,
        IMPORT_KEY,
        spread_by=["force", "ig_tick"],
        skewed_like=facts,
    )
    run_id = F.col("import_no") - F.row_number().over(
        _import_date_window(*_CONTENT_COLUMNS, "copies")
    )
    return (
        fact_counts.withColumn("gaps_before", run_id)
        .groupBy(*_CONTENT_COLUMNS, "copies", "gaps_before")
        .agg(
            F.min("date").alias("valid_from"),
            F.max_by("next_date", "date").alias("valid_to"),
        )
        .drop("gaps_before")
    )


def restore_imports(compacted: DataFrame, imports: DataFrame) -> DataFrame:
    """Rebuild facts from a compacted history as of one given ``date`` per ``game_name``."""
    joined = lookup(compacted, imports, ["game_name"], spread_by=["force", "ig_tick"])
    date, valid_to = F.col("date"), F.col("valid_to")
    active_facts = joined.filter(
        (F.col("valid_from") <= date) & (valid_to.isNull() | (date < valid_to))
    )
    # Explode duplicates in chunks so that a heavily duplicated fact never creates one huge array.
    chunk_size = 2**16
    chunks = active_facts.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "copies", F.lit(chunk_size)))
    )
    copy_index = F.explode(
        F.sequence("first", F.least("copies", F.col("first") + chunk_size - 1))
    )
    return chunks.withColumn("copy", copy_index).select(*FACT_COLUMNS)


def _compute_section_sizes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute per-section counts and the last tick for each chunk of a partition's facts."""
    section_key = [*IMPORT_KEY, "section"]
    aggregates = [
        ("count_all", "sum"),
        ("count_all", "count"),
        ("nulls", "sum"),
        ("ig_tick", "max"),
    ]
    for chunk in _lots(batches):
        fact_counts = chunk.group_by(chunk.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        null_counts = pc.if_else(
            fact_counts["value"].is_null(), fact_counts["count_all"], 0
        )
        sections = fact_counts.append_column("nulls", null_counts).group_by(
            section_key, use_threads=False
        )
        sizes = sections.aggregate(aggregates).select(
            [*section_key, *map("_".join, aggregates)]
        )
        yield from sizes.rename_columns(
            [*section_key, *_COUNT_COLUMNS, "last_tick"]
        ).to_batches()


def _lots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BYTES_PER_BUCKET:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _sequence_imports(facts: DataFrame) -> DataFrame:
    """Number each game's imports by date and add the previous and next import dates."""
    date_window = _import_date_window("game_name")
    sequence_columns = {
        "import_no": F.row_number().over(date_window),
        "prev_date": F.lag("date").over(date_window),
        "next_date": F.lead("date").over(date_window),
    }
    return facts.select(*IMPORT_KEY).distinct().withColumns(sequence_columns)


def _import_date_window(*keys: str) -> WindowSpec:
    """Return a date-ordered window for data already aggregated to one row per key and import.

    A game has at most one import per second, so partition size is bounded by elapsed time rather
    than by the number of facts.
    """
    return Window.partitionBy(*keys).orderBy("date")


def _select_tree_elements(facts: DataFrame) -> DataFrame:
    elements = facts.filter(is_tech_tree_fact()).select(
        *IMPORT_KEY, "data_subtype", "data_name", "value"
    )
    return elements.toDF(*IMPORT_KEY, *_TREE_ELEMENT_COLUMNS)
