"""Tests for the built-in corpus jobs and the pipeline, using the sample tables."""

import zlib

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cogledger.llm import queries, statements
from cogledger.operators.sizing import checkpoint_rows
from tests.llm.support import edge_case_rows, with_conflicting_columns
from tests.support import assert_same_table, make_df, tuples


@pytest.mark.parametrize(
    "job, sql",
    [
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION_SQL),
        (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["contamination", "near_duplicates"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        assert_same_table(
            job(spark, sample_dir).toArrow(), connection.sql(sql).to_arrow_table()
        )


def test_quality_predictions_are_accurate_on_held_out_documents(spark, sample_dir):
    labels_df = queries.read_corpus_table(spark, sample_dir, "labels")
    scored_rows = (
        queries.quality_scores(spark, sample_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored_rows
    )
    is_correct = [row.predicted == row.quality for row in scored_rows if row.held_out]
    assert sum(is_correct) >= 0.96 * len(is_correct)


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    sample_df = queries.read_corpus_table(spark, sample_dir, "documents")
    edge_case_df = make_df(spark, edge_case_rows(10**6), "doc_id bigint, text string")
    with_duplicates_df = sample_df.union(sample_df.filter("doc_id < 20"))
    stage_dfs = [
        with_conflicting_columns(
            with_duplicates_df.unionByName(edge_case_df, allowMissingColumns=True)
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
        stage_dfs.append(checkpoint_rows(stage(spark, stage_dfs[-1], sample_dir)))
    _, filtered_df, deduplicated_df, decontaminated_df, mixed_df, sharded_df = stage_dfs

    def collect_ids(df):
        return [
            doc_id for (doc_id,) in tuples(df.filter(F.isnotnull("doc_id")), "doc_id")
        ]

    labels_df = queries.read_corpus_table(spark, sample_dir, "labels")
    assert set(collect_ids(labels_df.filter("quality = 1"))) <= set(
        collect_ids(filtered_df)
    )
    assert (
        len(
            set(collect_ids(labels_df.filter("quality = 0")))
            & set(collect_ids(filtered_df))
        )
        <= 2
    )

    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/benchmark.parquet").create_view(
            "benchmark"
        )
        for input_df, output_df, sql, condition in (
            (
                filtered_df,
                deduplicated_df,
                statements.NEAR_DUPLICATE_GROUPS_SQL,
                "doc_id = component_id",
            ),
            (
                deduplicated_df,
                decontaminated_df,
                statements.BENCHMARK_CONTAMINATION_SQL,
                "NOT contaminated",
            ),
        ):
            texts_df = (
                input_df.dropna(subset="doc_id")
                .groupBy("doc_id")
                .agg(F.max("text").alias("text"))
            )
            connection.register("documents", texts_df.toArrow())
            expected = sorted(
                row[0] for row in connection.sql(sql).filter(condition).fetchall()
            )
            assert collect_ids(output_df) == expected != collect_ids(input_df)

    assert set(collect_ids(mixed_df)) < set(collect_ids(decontaminated_df)) and len(
        collect_ids(mixed_df)
    ) > len(set(collect_ids(mixed_df)))
    assert tuples(sharded_df, "doc_id", "text") == tuples(mixed_df, "doc_id", "text")
    assert sharded_df.select("shard").distinct().count() == queries.NUM_SHARDS


def test_pipeline_handles_empty_corpus(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        df = queries.read_corpus_table(spark, sample_dir, name)
        df.limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == [] and result.columns[-2:] == ["shard", "slot"]
