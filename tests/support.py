"""Helpers to build small tables and to compare results."""

import math
from contextlib import contextmanager
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from cogledger import settings
from cogledger.model import FACT_SCHEMA
from cogledger.sources.tables import SCHEMAS

DATE = datetime(2024, 2, 1)

# Low thresholds that force small test tables through the code paths for large or skewed data.
TIGHT_LIMITS = {
    settings.BROADCAST_BYTES.key: "0",
    settings.ROWS_PER_KEY.key: "5",
    settings.GROUP_ROWS.key: "12",
    settings.SEARCH_EDGES.key: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(rows, schema):
    fields = [field.split() for field in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(fields)
        }
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(list(rows), schema), schema)


def fact(kind, name, value, tick=60, force="player", game="alpha", date=DATE):
    """Build a fact table row; ``kind`` has the form ``TYPE/SUBTYPE``."""
    return (date, game, force, f"0:0:{tick // 60}", tick, *kind.split("/"), name, value)


def facts(spark, rows):
    return make_df(spark, rows, FACT_SCHEMA)


def lines(spark, texts, game="alpha", date=DATE):
    rows = [
        (game, date, line_number, text)
        for line_number, text in enumerate(texts, start=1)
    ]
    return make_df(spark, rows, SCHEMAS["log_lines"])


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` as Parquet and return its path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def tuples(rows, *columns):
    """Collect the given DataFrame columns (all by default) as a sorted list of tuples."""
    return _sort_rows(map(tuple, rows.select(*columns or "*").collect()))


def assert_same_table(actual, expected):
    """Assert that two Arrow tables are equal, ignoring row order and small floating-point errors."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    sort_keys = [(name, "ascending") for name in actual.column_names]
    if actual.sort_by(sort_keys).columns == expected.sort_by(sort_keys).columns:
        return
    actual_rows, expected_rows = (
        _sort_rows(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


@contextmanager
def configured(spark, conf):
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_rows(rows):
    def sort_key(value):
        return (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
