"""Connected components of a graph represented as a DataFrame of edges."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfgap.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per `node` with its `component`, given undirected edges (`a`, `b`).

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020). Every node merges into the
    neighbour with the lowest hash, the edges are relabelled with the merged nodes, and this repeats
    until no edges remain. The graph only shrinks, the number of iterations is logarithmic in its size
    regardless of diameter, and a high-degree node's neighbours are aggregated before the shuffle. Every
    iteration is materialized, so losing an executor recomputes one iteration rather than all of them.

    Nodes with only self-loops are omitted.
    """
    edges = materialize(_normalize_edges(edges))
    merges = []
    for seed in count():
        merges.append(materialize(_choose_merge_targets(edges, seed)))
        edges = materialize(
            _normalize_edges(
                _relabel(_relabel(edges, "a", merges[-1]), "b", merges[-1])
            )
        )
        if edges.isEmpty():
            break

    # Later iterations are smaller, so compose the label mappings in reverse order.
    labels = merges.pop()
    while merges:
        labels = _relabel(merges.pop(), "component", labels)
    return labels.select("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) AS target",
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(target, xxhash64(target, {seed})) AS component")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    joined = df.join(
        labels.selectExpr(f"node AS {column}", "component AS _label"), column, "left"
    )
    return joined.withColumn(column, expr(f"coalesce(_label, {column})")).drop("_label")
