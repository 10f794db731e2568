"""Predefined jobs that run each operator with standard parameters on the tables in a directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cogledger.llm import (
    chat,
    jaccard,
    language_model,
    mixing,
    quality,
    sharding,
    token_counts,
)
from cogledger.llm.corpus import encode_utf8
from cogledger.llm.decontamination import contamination
from cogledger.llm.graph_search import find_nearest_neighbours
from cogledger.llm.neighbour_graph import build_graph
from cogledger.llm.phrase_index import build_index
from cogledger.llm.repeats import remove_repeated_substrings
from cogledger.session import new_scratch_path
from cogledger.sources.filesystem import literal

NUM_SHARDS = 24
MIN_QUALITY = 0.5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(literal(f"{data_dir}/{name}.parquet"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every conversation from each participant's perspective, with loss masks."""
    return chat.rotate_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count covered by benchmark 13-grams, and the matching items."""
    index = build_index(read_corpus_table(spark, data_dir, "documents"))
    report = contamination(index, read_corpus_table(spark, data_dir, "benchmark"))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shuffled shards with balanced row counts and return a manifest."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return sharding.write_shards(
        documents, new_scratch_path(spark, "shards"), NUM_SHARDS
    ).select(
        "doc_id",
        (F.octet_length(encode_utf8("text")).cast("long") + 8).alias("size"),
        F.crc32(encode_utf8("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_graph(embeddings), embeddings.filter(F.col("vec_id") % 20 == 0)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 100-byte substrings seen earlier in the corpus."""
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count greedy word-piece tokens per document, by default with a model in ``TOKENIZER_DIR``."""
    path = vocabulary_path or os.path.join(
        os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )
    documents = read_corpus_table(spark, data_dir, "documents")
    counts = token_counts.count_tokens(documents, token_counts.read_vocabulary(path))
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 6 of 7 folds."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, folds=7)
    model, scores = language_model.fit_and_score(documents, ~held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.unigrams.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.75 over five-word shingles."""
    return jaccard.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 1/3 of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, folds=3)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    score = quality.fit_quality_model(documents, labels).score("text")
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled document mixture, weighting each source by the square root of its size."""
    return mixing.mix_sources(read_corpus_table(spark, data_dir, "documents"))


def _is_in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
