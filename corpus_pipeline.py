"""Pipeline that turns raw documents into shuffled training shards.

Each stage consumes the full output of the previous one. All stages but the last preserve their
input columns, whatever their names, and empty input produces empty output. Null text is treated as
empty, and long texts are evaluated without truncation. Rows with a null ``doc_id`` are scored,
mixed and sharded as usual, but pass through deduplication and decontamination, which compare texts
by ID.
"""

from pyspark.sql import DataFrame, SparkSession

from cogledger.llm.decontamination import contamination
from cogledger.llm.filtering import deduplicate_by_id, exclude_documents
from cogledger.llm.jaccard import find_near_duplicate_groups
from cogledger.llm.mixing import mix_sources
from cogledger.llm.phrase_index import build_index
from cogledger.llm.quality import fit_quality_model
from cogledger.llm.queries import MIN_QUALITY, NUM_SHARDS, read_corpus_table
from cogledger.llm.sharding import write_shards
from cogledger.session import new_scratch_path
from cogledger.sources.scratch import ScratchTable


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on the labelled documents and drop rows scoring below ``MIN_QUALITY``."""
    model = fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") >= MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by ID and keep the document with the smallest ID in each near-duplicate group."""
    groups = find_near_duplicate_groups(docs)
    return exclude_documents(
        deduplicate_by_id(docs), groups.filter("component_id <> doc_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of documents in which at least 5% of the words match the benchmark."""
    report = contamination(
        build_index(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return exclude_documents(docs, report.filter("contaminated"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to weight each source by the square root of its size."""
    return mix_sources(docs, copy_column=None)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to shards on shared storage and return them with ``shard`` and ``slot``."""
    return write_shards(docs, new_scratch_path(spark, "shards"), NUM_SHARDS)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", balance_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    current_table = None
    for name, stage in STAGES:
        previous_table = current_table
        current_table = ScratchTable(stage(spark, docs, sf_dir), name)
        docs = current_table.rows
        if previous_table:
            previous_table.drop()
    return docs
