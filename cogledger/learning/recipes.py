"""Infer recipes from the relationship between production and consumption counters.

Between two snapshots, a force consumes at least as much of an ingredient as its products' recipes
require. Construction, fuel and unlogged products only increase consumption. Recipe quantities are
therefore the slopes of the lower envelope of consumption against production, which a non-negative
low-quantile regression estimates.

The model is fitted by iteratively reweighted least squares (IRLS). Each iteration computes partial
normal equations per batch of intervals (the ``lot`` column), then merges and solves them per
ingredient. A recipe thus depends on all observations of its ingredient and on no other data in the
table. The equations are sparse: mods keep adding products, but few are ever produced together.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cogledger.functions.numbers import floor_div
from cogledger.learning.sparse_gram import SparseGram, sum_by_cell
from cogledger.model import FORCE_KEY, MATERIAL_TYPES, TICKS_PER_HOUR
from cogledger.operators.counters import rates
from cogledger.operators.sizing import (
    SizedCheckpoint,
    lookup,
    checkpoint_with_size,
    checkpoint_rows,
)
from cogledger.session import register_pickle_by_value
from cogledger.sources.scratch import ScratchTable

register_pickle_by_value(__name__)

# The consumption quantile used as the lower envelope, and the iteration limits for fitting it.
_QUANTILE = 0.05
_NUM_PASSES = 12
_MAX_PIVOT_STEPS = 10

_INTERVALS_PER_LOT = 50_000
_GAINS_PER_BATCH = 1_250_000
_INTERVALS_PER_CHUNK = 512
# Keep a force's intervals in one batch per time bucket, so its rarer products span few batches.
_TIME_BUCKET_TICKS = 6 * TICKS_PER_HOUR

# Minimum number of an ingredient's intervals, across batches, a product needs to be fitted.
_MIN_INTERVALS = 10
# Counters are rounded, so residuals are floored at this fraction of an interval's gains.
_PRECISION = 1e-4

# Production is grouped by interval and consumption by item. Both refer to items by index.
_BATCH_SCHEMA = (
    "lot long, items array<long>, made_offsets array<long>, made_items array<int>, "
    "made array<double>, used_offsets array<long>, used_intervals array<int>, used array<double>"
)
_NORMAL_EQUATIONS_SCHEMA = (
    "lot long, ingredient long, products array<long>, intervals array<long>, cells array<long>, "
    "gram array<double>, moments array<double>, rows long, misfit double, quantities array<double>"
)
_FIT_SCHEMA = "lot long, ingredient long, quantities array<double>"
_PAIRS_SCHEMA = "ingredient_id long, product_id long, quantity double, standard_error double, intervals long"


def infer_recipes(latest: DataFrame, min_t_statistic: float = 4.0) -> DataFrame:
    """Estimate the ``quantity`` of each ingredient needed for one unit of each product.

    ``intervals`` counts the intervals in which both occur. A pair is reported if its quantity,
    however small, is at least ``min_t_statistic`` times its ``standard_error``.
    """
    deltas = rates(latest, MATERIAL_TYPES).select(
        F.xxhash64(*FORCE_KEY, floor_div("ig_tick", _TIME_BUCKET_TICKS)).alias(
            "stretch"
        ),
        F.xxhash64(*FORCE_KEY, "prev_tick").alias("start"),
        F.xxhash64(*FORCE_KEY, "ig_tick").alias("end"),
        F.xxhash64("data_type", "data_name").alias("item"),
        (F.col("data_subtype") == "INPUT").alias("is_made"),
        *("data_type", "data_name", "gain"),
    )
    with ScratchTable(deltas, "gains") as gains:
        items = checkpoint_with_size(
            gains.select("item", "data_type", "data_name").distinct()
        )
        n_batches = _choose_batch_count(gains)
        batches = checkpoint_rows(_lots(_filter_valid_gains(gains), n_batches))
    fits = checkpoint_with_size(
        batches.select("lot", F.array().cast("array<double>").alias("quantities"))
    )
    # Residuals are floored at `blur` for weighting. Annealing it takes far fewer iterations.
    for blur in np.geomspace(1, _PRECISION, _NUM_PASSES):
        solved = _compute_normal_equations(
            batches, n_batches, fits, float(blur)
        ).applyInArrow(_solve_non_negative, _FIT_SCHEMA)
        sorted_quantities = F.sort_array(
            F.collect_list(F.struct("ingredient", "quantities"))
        )["quantities"]
        fits = checkpoint_with_size(
            solved.groupBy("lot").agg(F.flatten(sorted_quantities).alias("quantities"))
        )
    pairs = checkpoint_rows(
        _compute_normal_equations(batches, n_batches, fits, blur=None).applyInArrow(
            _estimate_pairs, _PAIRS_SCHEMA
        )
    )

    pairs = pairs.filter(F.col("quantity") >= min_t_statistic * F.col("standard_error"))
    for role in ("product", "ingredient"):
        item_names = items._replace(
            rows=items.rows.toDF(f"{role}_id", f"{role}_type", role)
        )
        pairs = lookup(pairs, item_names, [f"{role}_id"], spread_by=["quantity"])
    name_columns = "product_type", "product", "ingredient_type", "ingredient"
    return pairs.select(*name_columns, "quantity", "standard_error", "intervals")


def _filter_valid_gains(gains: DataFrame) -> DataFrame:
    """Return positive gains from intervals that share no snapshot with a counter decrease.

    A decrease (or a non-finite gain) indicates a reload or a corrupt value in one of its two
    snapshots. There is no way to tell which, so both adjacent intervals are dropped as well.
    """
    invalid_gains = gains.filter("gain < 0 OR gain >= double('inf')")
    suspect_snapshots = checkpoint_with_size(
        invalid_gains.select(F.explode(F.array("start", "end"))).distinct()
    )
    for join_key in ("start", "end"):
        snapshots = suspect_snapshots._replace(
            rows=suspect_snapshots.rows.toDF(join_key)
        )
        gains = lookup(gains, snapshots, [join_key], "left_anti", spread_by=["item"])
    return gains.filter("gain > 0")


def _choose_batch_count(gains: DataFrame) -> int:
    """Choose a batch count that bounds batch size and uses all cores unless the input is tiny."""
    ((n_rows, n_intervals),) = gains.select(
        F.count("*"), F.approx_count_distinct("end")
    ).collect()
    min_batches = max(n_rows / _GAINS_PER_BATCH, n_intervals / _INTERVALS_PER_LOT)
    n_cores = gains.sparkSession.sparkContext.defaultParallelism
    return max(1, math.ceil(min_batches), min(n_cores, int(16 * min_batches)))


def _lots(gains: DataFrame, count: int) -> DataFrame:
    """Pack intervals into one row per batch, storing each once however many items it consumed."""
    batch_id = F.pmod("stretch", F.lit(count)).cast("int").alias("lot")
    bucketed = gains.select(batch_id, "start", "end", "item", "is_made", "gain")
    return (
        bucketed.repartitionById(count, "lot")
        .groupBy("lot")
        .applyInArrow(_build_batch, _BATCH_SCHEMA)
    )


def _build_batch(gains: pa.Table) -> pa.Table:
    """Build a batch row, sorting intervals by rarest product so each chunk spans few products."""
    batch_id, start, end, item, is_made, gain = (
        column.to_numpy() for column in gains.columns
    )
    items, item = np.unique(item, return_inverse=True)
    interval = _dense_rank(_dense_rank(end) * len(gains) + _dense_rank(start))
    rarity = np.argsort(np.argsort(-np.bincount(item[is_made], minlength=len(items))))
    max_rarity = np.full(interval.max() + 1, -1)
    np.maximum.at(max_rarity, interval[is_made], rarity[item[is_made]])
    made_rows = np.flatnonzero(is_made)
    used_rows = np.flatnonzero(~is_made & (max_rarity[interval] >= 0))
    interval = np.argsort(np.argsort(max_rarity, kind="stable"))[interval]

    def to_csr(
        rows: np.ndarray, major_index: np.ndarray, minor_index: np.ndarray
    ) -> tuple:
        rows = rows[np.argsort(major_index[rows] * len(gains) + minor_index[rows])]
        offsets = np.searchsorted(major_index[rows], np.arange(major_index.max() + 2))
        return offsets, minor_index[rows].astype(np.int32), gain[rows]

    row = (
        int(batch_id[0]),
        items,
        *to_csr(made_rows, interval, item),
        *to_csr(used_rows, item, interval),
    )
    return _to_arrow_table([row], _BATCH_SCHEMA)


def _compute_normal_equations(
    lots: DataFrame, n_batches: int, fits: SizedCheckpoint, blur: float | None
) -> GroupedData:
    """Compute each batch's normal equations for one IRLS iteration, grouped by ingredient.

    ``blur`` is the residual floor. If it is None, rows are weighted equally, as the standard errors
    require. ``fits`` holds each batch's current quantities, ordered by ingredient and product.
    """

    def compute_partial_sums(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in filter(len, record_batches):
            for batch_id, *lists in zip(*record_batch.columns):
                batch = dict(
                    zip(
                        record_batch.column_names[1:],
                        (scalar.values.to_numpy() for scalar in lists),
                    )
                )
                if rows := [
                    (batch_id.as_py(), *sums)
                    for sums in _iter_batch_equations(batch, blur)
                ]:
                    yield from _to_arrow_table(
                        rows, _NORMAL_EQUATIONS_SCHEMA
                    ).to_batches()

    partial_sums = lookup(lots, fits, ["lot"], spread_by=["lot"]).mapInArrow(
        compute_partial_sums, _NORMAL_EQUATIONS_SCHEMA
    )
    return partial_sums.repartition(n_batches, "ingredient").groupBy("ingredient")


def _iter_batch_equations(
    batch: dict[str, np.ndarray], blur: float | None
) -> Iterator[tuple]:
    """Yield the co-occurring products and normal equations of each ingredient in a batch."""
    items = batch["items"]
    offsets = batch["made_offsets"]
    remaining_quantities = batch["quantities"]
    for ingredient, (start, end) in enumerate(pairwise(batch["used_offsets"])):
        if start == end:
            continue
        rows = batch["used_intervals"][start:end]
        used = batch["used"][start:end]
        lengths = offsets[rows + 1] - offsets[rows]
        row_offsets = np.append(0, np.cumsum(lengths))
        entries = np.repeat(offsets[rows] - row_offsets[:-1], lengths) + np.arange(
            row_offsets[-1]
        )
        made_items = batch["made_items"][entries]
        products, columns, interval_counts = _factorise(made_items)
        made = batch["made"][entries] * (made_items != ingredient)
        quantities = (
            remaining_quantities[: len(products)]
            if len(remaining_quantities)
            else np.zeros(len(products))
        )
        remaining_quantities = remaining_quantities[len(products) :]
        sums = _build_weighted_equations(
            used, row_offsets, columns, made, quantities, blur
        )
        yield items[ingredient], items[products], interval_counts, *sums, quantities


def _build_weighted_equations(
    all_used: np.ndarray,
    row_offsets: np.ndarray,
    products: np.ndarray,
    gains: np.ndarray,
    quantities: np.ndarray,
    blur: float | None,
) -> tuple:
    """Build weighted normal equations, normalising rows so that large ones do not dominate."""
    cells = []
    values = []
    moments = np.zeros(len(quantities))
    total_abs_error = 0.0
    for start in range(0, len(all_used), _INTERVALS_PER_CHUNK):
        used = all_used[start : start + _INTERVALS_PER_CHUNK]
        offsets = row_offsets[start : start + len(used) + 1]
        entries = slice(offsets[0], offsets[-1])
        chunk_products, columns, _ = _factorise(products[entries])
        rows = np.repeat(np.arange(len(used)), np.diff(offsets))
        scale = np.maximum(
            used, np.maximum.reduceat(gains[entries], offsets[:-1] - offsets[0])
        )
        made = np.zeros((len(used), len(chunk_products)))
        used = used / scale
        made[rows, columns] = gains[entries] / scale[rows]
        residuals = used - made @ quantities[chunk_products]
        quantile_weights = np.where(residuals > 0, _QUANTILE, 1 - _QUANTILE)
        weighted_made = made.T * (
            quantile_weights / np.maximum(abs(residuals), blur) if blur else 1
        )
        gram = weighted_made @ made
        upper = np.nonzero((gram != 0) & (chunk_products[:, None] <= chunk_products))
        cells.append(
            chunk_products[upper[0]] * len(quantities) + chunk_products[upper[1]]
        )
        values.append(gram[upper])
        moments[chunk_products] += weighted_made @ used
        total_abs_error += abs(residuals).sum()
    return *sum_by_cell(cells, values), moments, len(all_used), total_abs_error


def _merge_equations(lots: pa.Table) -> tuple:
    """Merge an ingredient's products, interval counts, equations and quantities across batches."""
    columns = "products", "intervals", "cells", "gram", "moments", "quantities"
    product_lists, counts, cells, values, moments, quantity_lists = (
        _to_numpy_arrays(lots[name]) for name in columns
    )
    products, interval_counts = sum_by_cell(product_lists, counts)
    size = len(products)
    quantities = np.zeros(len(products))
    reindexed_cells = []
    for batch_products, batch_cells, batch_quantities in zip(
        product_lists, cells, quantity_lists
    ):
        indices = np.searchsorted(products, batch_products)
        reindexed_cells.append(
            indices[batch_cells // len(batch_products)] * size
            + indices[batch_cells % len(batch_products)]
        )
        quantities[indices] = batch_quantities
    gram = SparseGram(size, *sum_by_cell(reindexed_cells, values))
    return (
        products,
        interval_counts.astype(np.int64),
        gram,
        sum_by_cell(product_lists, moments)[1],
        quantities,
    )


def _solve_non_negative(lots: pa.Table) -> pa.Table:
    """Solve non-negative least squares by block pivoting and return each batch's coefficients."""
    products, interval_counts, gram, moments, previous_quantities = _merge_equations(
        lots
    )
    eligible = interval_counts >= _MIN_INTERVALS
    free = previous_quantities > 0 if previous_quantities.any() else eligible
    for _ in range(_MAX_PIVOT_STEPS):
        coefficients = gram.solve(free, moments)
        infeasible = eligible & np.where(
            free, coefficients < 0, moments > gram.times(coefficients)
        )
        if not infeasible.any():
            break
        free = free ^ infeasible
    coefficients = np.maximum(coefficients, 0)
    batch_coefficients = (
        coefficients[np.searchsorted(products, batch_products)]
        for batch_products in _to_numpy_arrays(lots["products"])
    )
    keys = lots["lot"].to_pylist(), lots["ingredient"].to_pylist()
    return _to_arrow_table(list(zip(*keys, batch_coefficients)), _FIT_SCHEMA)


def _estimate_pairs(lots: pa.Table) -> pa.Table:
    """Return each product's quantity and standard error (infinite if it has too few intervals)."""
    products, interval_counts, gram, _, quantities = _merge_equations(lots)
    eligible = interval_counts >= _MIN_INTERVALS
    n_rows, total_abs_error = (
        lots[name].to_numpy().sum() for name in ("rows", "misfit")
    )
    standard_errors = np.full(len(products), np.inf)
    degrees_of_freedom = n_rows - eligible.sum()
    if degrees_of_freedom >= _MIN_INTERVALS:
        residual_scale = max(total_abs_error / degrees_of_freedom, _PRECISION)
        standard_errors[eligible] = residual_scale * np.sqrt(
            abs(gram.inverse_diagonal(eligible)[eligible])
        )
    ingredient = pa.repeat(lots["ingredient"][0], len(products))
    return pa.table(
        [ingredient, products, quantities, standard_errors, interval_counts],
        _names(_PAIRS_SCHEMA),
    )


def _dense_rank(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _factorise(places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique values, inverse indices and counts of small integers, without sorting."""
    counts = np.bincount(places)
    return (
        np.flatnonzero(counts),
        (np.cumsum(counts > 0) - 1)[places],
        counts[counts > 0],
    )


def _to_numpy_arrays(lists: pa.ChunkedArray) -> list[np.ndarray]:
    return [scalar.values.to_numpy() for scalar in lists]


def _to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows of scalars and NumPy arrays."""

    def build_column(values: tuple) -> pa.Array:
        if not isinstance(values[0], np.ndarray):
            return pa.array(np.array(values))
        offsets = np.cumsum([0, *map(len, values)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(values))

    return pa.table(list(map(build_column, zip(*rows))), _names(schema))


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(",")]
