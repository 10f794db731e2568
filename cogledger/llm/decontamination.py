"""Detect documents contaminated with benchmark text."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cogledger.llm.phrase_index import PhraseIndex, find_matches


def contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    window: int = 13,
    slop: int = 0,
    min_hit_ratio: float = 0.05,
) -> DataFrame:
    """Report how much of each indexed document matches word n-grams from benchmark items.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), ``item_ids`` (sorted)
    and ``contaminated`` (``n_hit`` is positive and at least ``min_hit_ratio`` of ``n_words``).

    Neither documents nor benchmark items are truncated, and null or empty text has no words. Rows
    with a null ``doc_id`` are dropped, and duplicate ids are deduplicated by keeping the maximum
    text. Duplicate items count once; an item with a null id contributes to ``n_hit`` but not to
    ``item_ids``. Other columns are ignored. An empty corpus produces no rows, and an empty
    benchmark flags no documents.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_hits = F.greatest(F.col("end") - F.greatest("start", prev_max_end), F.lit(0))
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    hits = (
        find_matches(index, benchmark, window, slop)
        .withColumn("n_hit", n_new_hits)
        .groupBy("doc_id")
        .agg(F.sum("n_hit").alias("n_hit"), item_ids)
    )
    n_hit = F.zeroifnull("n_hit")
    threshold = Fraction(min_hit_ratio).limit_denominator()
    meets_threshold = (
        n_hit * threshold.denominator >= F.col("n_words") * threshold.numerator
    )
    return index.documents.join(hits, "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & meets_threshold).alias("contaminated"),
    )
