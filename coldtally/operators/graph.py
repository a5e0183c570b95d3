"""Connected components by random contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtally.operators.joins import lookup_join
from coldtally.operators.skew import HotValues, find_hot_values
from coldtally.storage.scratch import pin, unpin

# Number of initial iterations that contract into the smallest node ID, often the centre of a star.
_PASSES_BY_NAME = 3


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each (``node``, ``other``) edge in both directions."""
    reverse_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    extra_cols = edges.drop("node", "other").columns
    return edges.select(
        F.inline(F.array(F.struct("node", "other"), reverse_edge)), *extra_cols
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the (``node``, ``other``) edges with its ``component``.

    A component is identified by one of its members. Each iteration contracts every node into the
    lowest-hash node among itself and its neighbours. This removes a constant fraction of the nodes
    regardless of topology, so even a long chain needs only O(log n) iterations, each smaller than
    the last. Intermediate results stay pinned until no longer needed, and the result is pinned.
    """
    mappings = []
    edges = pin(edges.select("node", "other"))
    for iteration in count():
        hashed_nodes = (
            F.expr(f"struct(xxhash64({iteration}, {n}) lot, {n} name)")
            for n in ("node", "other")
        )
        min_by_id = F.min(F.least("node", "other"))
        min_by_hash = F.min(F.least(*hashed_nodes))["name"]
        representative = min_by_id if iteration < _PASSES_BY_NAME else min_by_hash
        mapping = pin(
            symmetrize_edges(edges)
            .groupBy("node")
            .agg(representative.alias("component")),
            like=edges,
        )
        mappings.append(mapping)
        hot = find_hot_values(edges, ["node", "other"])
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "node", mapping, hot), "other", mapping, hot
        )
        endpoints = [
            F.least("node", "other").alias("node"),
            F.greatest("node", "other").alias("other"),
        ]
        contracted = pin(
            relabelled.filter("node != other").select(*endpoints).distinct(), like=edges
        )
        unpin(edges)
        edges = contracted
        if edges.isEmpty():
            break

    # Later mappings are smaller, so compose them first and join the largest only once.
    components = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        components = _relabel_nodes(
            mapping, "component", components, find_hot_values(mapping, ["component"])
        )
    components = pin(components, like=mappings[0])
    unpin(edges, *mappings)
    return components


def _relabel_nodes(
    df: DataFrame, node_col: str, mapping: DataFrame, hot: HotValues
) -> DataFrame:
    """Replace each node in ``node_col`` with its component, leaving unmapped nodes unchanged."""
    targets = mapping.select(
        F.col("node").alias(node_col), F.col("component").alias("_target")
    )
    joined = lookup_join(df, targets, [node_col], hot=hot)
    return joined.withColumn(node_col, F.coalesce("_target", node_col)).drop("_target")
