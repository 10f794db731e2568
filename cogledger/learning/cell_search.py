"""Exact top-k similarity search within one cell of forces. Runs on the executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cogledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

_TILE = 1024


def find_top_matches(queries: pa.Table, candidates: pa.Table, places: int) -> pa.Table:
    """Return each query's top ``places`` candidates from other games, by tiled dot product."""
    query_indices = [np.empty(0, int)]
    match_indices = [np.empty(0, int)]
    scores = [np.empty(0)]
    for query_offset in range(0, queries.num_rows, _TILE):
        tile = queries.slice(query_offset, _TILE)
        top_scores = np.empty((tile.num_rows, 0))
        top_indices = np.empty((tile.num_rows, 0), int)
        for candidate_offset in range(0, candidates.num_rows, _TILE):
            products = _dot_products(tile, candidates.slice(candidate_offset, _TILE))
            indices = np.broadcast_to(
                candidate_offset + np.arange(products.shape[1]), products.shape
            )
            top_scores = np.hstack([top_scores, products])
            top_indices = np.hstack([top_indices, indices])
            top_k = np.argpartition(-top_scores, min(places, top_scores.shape[1]) - 1)[
                :, :places
            ]
            top_scores = np.take_along_axis(top_scores, top_k, 1)
            top_indices = np.take_along_axis(top_indices, top_k, 1)
        is_valid = top_scores >= 0
        query_indices.append(query_offset + np.nonzero(is_valid)[0])
        match_indices.append(top_indices[is_valid])
        scores.append(np.minimum(top_scores[is_valid], 1))
    sides = [
        (queries, np.concatenate(query_indices)),
        (candidates, np.concatenate(match_indices)),
    ]
    columns = [
        table[name].take(row_indices)
        for table, row_indices in sides
        for name in ("game_name", "force")
    ]
    column_names = ["game_name", "force", "other_game", "other_force", "similarity"]
    return pa.table([*columns, np.concatenate(scores)], names=column_names)


def _dot_products(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Compute pairwise dot products of sparse vectors, masking same-game pairs with -1."""
    left_names, right_names = (
        pc.unique(pc.list_flatten(table["names"])) for table in (left, right)
    )
    shared_names = left_names.filter(pc.is_in(left_names, right_names))
    games = pc.unique(left["game_name"])

    def encode(values: pa.ChunkedArray, vocabulary: pa.Array) -> np.ndarray:
        return pc.index_in(values, vocabulary).fill_null(-1).to_numpy()

    def to_dense(table: pa.Table, vocabulary: pa.Array) -> np.ndarray:
        matrix = np.zeros((table.num_rows, len(vocabulary) + 1))
        rows = np.repeat(
            np.arange(table.num_rows), pc.list_value_length(table["names"])
        )
        columns = encode(pc.list_flatten(table["names"]), vocabulary)
        matrix[rows, columns] = pc.list_flatten(table["weights"])
        return matrix[:, :-1]

    products = np.zeros((left.num_rows, right.num_rows))
    for offset in range(0, len(shared_names), _TILE):
        tile_names = shared_names.slice(offset, _TILE)
        products += to_dense(left, tile_names) @ to_dense(right, tile_names).T
    products[
        encode(left["game_name"], games)[:, None] == encode(right["game_name"], games)
    ] = -1
    return products
