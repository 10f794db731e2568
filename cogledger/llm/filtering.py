"""Deduplicate and filter document rows by ``doc_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogledger.llm.corpus import has_duplicate_keys, encode_utf8
from cogledger.operators.sizing import lookup


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the greatest text. Rows with a null id are all kept."""
    if not has_duplicate_keys(documents, "doc_id"):
        return documents
    max_text_row = F.max_by(F.struct("*"), encode_utf8("text")).alias("row")
    deduplicated = (
        documents.filter(F.isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(max_text_row)
        .select("row.*")
    )
    return deduplicated.union(documents.filter(F.isnull("doc_id")))


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``excluded``, with their columns unchanged."""
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    filtered = lookup(
        rows, excluded.select("doc_id"), ["doc_id"], "left_anti", spread_by=["row.text"]
    )
    return filtered.select("row.*")
