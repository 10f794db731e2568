"""Connected components, updated incrementally as edges are added."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogledger.operators.sizing import SizedCheckpoint, lookup, checkpoint_with_size


class ConnectedComponents:
    """Labels each component with its smallest id. Only non-root ids are stored in the label table.

    Each iteration points every id at its smallest neighbour, finds the roots by pointer jumping,
    and contracts the edges to those between roots. Both loops take a logarithmic number of steps,
    and every join on a high-degree vertex is broadcast or salted.
    """

    def __init__(self) -> None:
        self._names: SizedCheckpoint | None = None

    def label(self, df: DataFrame, id_column: str, output_column: str) -> DataFrame:
        """Add each id's component label as ``output_column``."""
        df = df.withColumn(output_column, F.col(id_column))
        return _relabel(df, output_column, self._names, spread_by=id_column)

    def link(self, new_edges: DataFrame) -> None:
        """Merge the components of the ids ``one`` and ``other`` in each row."""
        edges = _contract_edges(new_edges.select("one", "other"), self._names)
        while edges.count:
            parents = edges.rows.groupBy("id").agg(F.min("root").alias("root"))
            roots = _followed(checkpoint_with_size(parents))
            if self._names is None:
                self._names = roots
            else:
                relabelled = _relabel(self._names.rows, "root", roots, spread_by="id")
                self._names = checkpoint_with_size(
                    relabelled.unionByName(roots.rows).repartition("id")
                )
            edges = _contract_edges(edges.rows, roots)


def _contract_edges(
    edges: DataFrame, labels: SizedCheckpoint | None
) -> SizedCheckpoint:
    """Return the distinct edges between components, directed from larger label to smaller."""
    endpoints = _relabel(edges.toDF("one", "other"), "one", labels, spread_by="other")
    endpoints = _relabel(endpoints, "other", labels, spread_by="one").filter(
        "one <> other"
    )
    larger = F.greatest("one", "other")
    smaller = F.least("one", "other")
    return checkpoint_with_size(
        endpoints.select(larger.alias("id"), smaller.alias("root")).distinct()
    )


def _followed(parents: SizedCheckpoint) -> SizedCheckpoint:
    while True:
        previous = parents.rows.withColumn("old", F.col("root"))
        grandparents = _relabel(previous, "root", parents, spread_by="id")
        if not grandparents.filter("root <> old").count():
            return parents
        parents = checkpoint_with_size(grandparents.select("id", "root"))


def _relabel(
    df: DataFrame, column: str, labels: SizedCheckpoint | None, spread_by: str
) -> DataFrame:
    if labels is None:
        return df
    new_labels = labels._replace(
        rows=labels.rows.select("id", "root").toDF(column, "_new")
    )
    joined = lookup(df, new_labels, [column], "left", spread_by=[spread_by])
    return joined.withColumn(column, F.coalesce("_new", column)).select(*df.columns)
