"""Expressions that classify the tokens of a line, read from an array column named ``tokens``.

Markers set the type and subtype for the data that follows them:

* an alias sets both;
* a type sets the type and keeps the subtype, so ``SOLID`` and ``FLUID`` never act as subtypes;
* a subtype sets the subtype if it is valid for the current type, and is plain data otherwise.

Each line is therefore segmented twice, into type spans and subtype spans, and all tokens in the
intersection of two spans share a type and subtype. Both segmentations start with a sentinel span at
position -1, where nothing is set yet. Each takes a single pass over the tokens.
"""

from collections.abc import Iterable
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from cogledger.model import ALIASES, TAXONOMY

_TYPE_BY_MARKER = {name: name for name in TAXONOMY} | {
    alias: target[0] for alias, target in ALIASES.items()
}

# Valid (type marker, subtype marker) pairs: the tokens that set the subtype in each type span.
_SUBTYPE_MARKERS = [(alias, alias) for alias in ALIASES] + [
    (marker, subtype)
    for marker, data_type in _TYPE_BY_MARKER.items()
    for subtype in TAXONOMY[data_type]
    if subtype not in TAXONOMY
]
_SUBTYPE_BY_MARKER = {
    marker: ALIASES.get(marker, [marker])[-1] for _, marker in _SUBTYPE_MARKERS
}


def find_type_markers() -> Column:
    """Return the positions of the markers that set a type."""
    return F.expr(f"""filter(
            sequence(-1, array_size(tokens) - 1),
            p -> p < 0 OR get(tokens, p) IN ({_to_sql_literals(_TYPE_BY_MARKER)})
        )""")


def find_subtype_markers(type_markers_col: str) -> Column:
    """Return the subtype markers as ``(position, type_span)``, where ``type_span`` is an index."""
    valid_pairs = _to_sql_literals(
        f"{type_marker};{token}" for type_marker, token in _SUBTYPE_MARKERS
    )
    is_subtype_marker = f"""
        get(tokens, p) IN ({_to_sql_literals(_SUBTYPE_BY_MARKER)})
        AND get(tokens, head) || ';' || get(tokens, p) IN ({valid_pairs})"""
    span_positions = (
        f"sequence(head, coalesce(get({type_markers_col}, span + 1), size(tokens)) - 1)"
    )
    return F.expr(f"""flatten(transform({type_markers_col}, (head, span) -> transform(
            filter({span_positions}, p -> p < 0 OR {is_subtype_marker}),
            p -> named_struct('position', p, 'type_span', span)
        )))""")


def get_type_at(position: str) -> Column:
    """Return the type set by the marker at a position, or null at -1."""
    return _lookup_token(_TYPE_BY_MARKER, position)


def get_subtype_at(position: str) -> Column:
    """Return the subtype set by the marker at a position, or null at -1."""
    return _lookup_token(_SUBTYPE_BY_MARKER, position)


def _lookup_token(mapping: dict[str, str], position: str) -> Column:
    return F.expr(
        f"map({_to_sql_literals(chain(*mapping.items()))})[get(tokens, {position})]"
    )


def _to_sql_literals(values: Iterable[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)
