"""Estimate separate site and client effects on the on-time rate with ridge regression.

With W the item counts for each site-client pair, the ridge solution x satisfies

    (diag(items + penalty) + W) x = on_time - mean * items

The matrix is sparse, symmetric and diagonally dominant by the penalty, so the error in any effect
is bounded by the maximum residual divided by the penalty. A client's effect follows directly from
the effects of its sites. The conjugate gradient solver therefore solves only for sites (the Schur
complement), which takes far fewer iterations than solving for both.
"""

from contextlib import closing

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coldtally import defaults
from coldtally.functions.text import or_empty
from coldtally.operators.joins import salted_join, union_all
from coldtally.operators.reconcile import reconcile
from coldtally.operators.skew import find_hot_values, salt_hot_keys, shuffle_partitions
from coldtally.plans.sla.measures import item_counts
from coldtally.sources.tables import Source
from coldtally.storage.scratch import pin, unpin

# The solver converges once the maximum residual falls to this fraction of its initial value.
_TOLERANCE = 1e-12
_MAX_ITERATIONS = 1_000


def adjusted_sla_rates(
    spark: SparkSession,
    source: Source,
    *,
    penalty: float = 50.0,
    deadline_days: int = defaults.DEADLINE_DAYS,
) -> DataFrame:
    """Compute an on-time index for sites controlling for clients, and vice versa; 100 is average.

    ``penalty`` shrinks sites and clients with few items towards 100. Items are first aggregated to
    counts per site and client, which are sufficient to fit the model.
    """
    pair_counts = pin(
        reconcile(spark, source)
        .sla_items("site_id", deadline_days=deadline_days)
        .groupBy("site_id", or_empty("client").alias("client"))
        .agg(*item_counts("items"))
    )
    mean_rate = pair_counts.agg(F.sum("on_time") / F.sum("items")).first()[0]
    aggregates = [
        F.sum("items").alias("items"),
        (F.sum("on_time") / F.sum("items")).alias("raw_rate"),
        (F.sum("items") + penalty).alias("weight"),
        (F.sum("on_time") - F.sum("items") * (mean_rate or 0.0)).alias("surplus"),
    ]
    # The solver joins and aggregates on a numeric surrogate key, much faster than on client name.
    clients = pair_counts.groupBy("client").agg(*aggregates)
    clients = pin(clients.withColumn("client_no", F.monotonically_increasing_id()))
    client_lookup = clients.selectExpr(
        "client", "client_no", "weight", "surplus AS client_surplus"
    )
    edges = salted_join(
        pair_counts,
        client_lookup,
        ["client"],
        "inner",
        find_hot_values(pair_counts, ["client"]),
    )
    edges = pin(edges.filter(F.isnotnull("site_id")).drop("client"))
    edges = edges.withColumn("share", F.col("items") / F.col("weight"))
    sites = edges.groupBy("site_id").agg(
        *aggregates,
        F.expr("sum(share * items) AS weight_of_clients"),
        F.expr("sum(share * client_surplus) AS surplus_of_clients"),
    )
    sites = pin(sites)
    unpin(pair_counts)

    site_effects = _solve_site_effects(sites, edges)
    joined = salted_join(
        edges, site_effects, ["site_id"], "inner", find_hot_values(edges, ["site_id"])
    )
    explained = joined.groupBy("client_no").agg(
        F.expr("sum(items * effect) AS explained")
    )
    client_effect = (F.col("surplus") - F.zeroifnull("explained")) / F.col("weight")
    return _format_effects(
        sites.join(site_effects, "site_id"), "site", "site_id", F.col("effect")
    ).union(
        _format_effects(
            clients.join(explained, "client_no", "left"),
            "client",
            "client",
            client_effect,
        )
    )


def _format_effects(
    members: DataFrame, factor: str, member_column: str, effect: Column
) -> DataFrame:
    return members.select(
        F.lit(factor).alias("factor"),
        F.col(member_column).cast("string").alias("member"),
        "items",
        "raw_rate",
        (100 + 100 * effect).alias("adjusted_index"),
    )


class _DistributedMatrix:
    """A sparse matrix stored as ``source`` to ``target`` edges, salted and partitioned once."""

    def __init__(self, edges: DataFrame, source: str, target: str, entry_column: str):
        self._source, self._target = source, target
        self._links = edges.select(source, target, F.col(entry_column).alias("entry"))
        self._hot = find_hot_values(edges, [source], row_tag=target)
        salted_edges, _, join_keys = salt_hot_keys(
            self._links, self._links, [source], self._hot
        )
        self._rows = salted_edges.repartition(
            shuffle_partitions(edges.sparkSession), *join_keys
        ).persist()

    def terms(self, vector: DataFrame) -> DataFrame:
        """Multiply each entry by its source's ``value`` and key the products by target.

        A shuffle hash join avoids sorting the edges.
        """
        _, vector, join_keys = salt_hot_keys(
            self._links, vector, [self._source], self._hot
        )
        joined = self._rows.join(vector.hint("shuffle_hash"), join_keys)
        return joined.selectExpr(self._target, "entry * value AS value")

    def close(self) -> None:
        self._rows.unpersist()


class _ConjugateGradientSteps:
    """Step sizes for the conjugate gradient variant that needs one reduction per iteration.

    See Chronopoulos and Gear (1989). ``r`` is the residual, ``z`` is the Jacobi-preconditioned
    residual (``r`` divided by the diagonal), and ``az`` is the matrix times ``z``.
    """

    def __init__(self):
        self._limit = 0.0
        self._taken = 0
        self._last = None

    def arrived(self, max_residual: float) -> bool:
        self._limit = self._limit or _TOLERANCE * max_residual
        self._taken += 1
        if self._taken > _MAX_ITERATIONS:
            raise ArithmeticError(
                f"the effects did not settle within {_MAX_ITERATIONS} steps"
            )
        return max_residual <= self._limit

    def sizes(self, r_dot_z: float, az_dot_z: float) -> tuple[float, float]:
        """Return the previous search direction's coefficient (beta) and the step size (alpha)."""
        beta, curvature = 0.0, az_dot_z
        if self._last:
            beta = r_dot_z / self._last[0]
            curvature -= beta * r_dot_z / self._last[1]
        self._last = r_dot_z, r_dot_z / curvature
        return beta, self._last[1]


def _solve_site_effects(sites: DataFrame, edges: DataFrame) -> DataFrame:
    """Solve for each site's ``effect`` with the preconditioned conjugate gradient method.

    The matrix-vector product is a join and a sum from sites to clients and back. The edges keep
    their partitioning, so an iteration shuffles only per-site and per-client sums. Each iteration's
    checkpoint replaces the previous one, and its metrics are observed during the write.
    """
    state = sites.selectExpr(
        "site_id",
        "weight",
        "weight - weight_of_clients AS diagonal",
        "surplus - surplus_of_clients AS residual",
    )
    state = state.withColumns(
        dict.fromkeys(["effect", "direction", "change"], F.lit(0.0))
    )
    if sites.isEmpty():
        return state.select("site_id", "effect")

    to_clients = _DistributedMatrix(edges, "site_id", "client_no", "items")
    to_sites = _DistributedMatrix(edges, "client_no", "site_id", "share")
    residual, az = F.col("residual"), F.col("pushed")
    z = residual / F.col("diagonal")
    steps = _ConjugateGradientSteps()
    checkpoint = state
    metrics = {
        "largest": F.max(F.abs(residual)),
        "residual_by_guess": F.sum(residual * z),
        "pushed_by_guess": F.sum(az * z),
    }
    with closing(to_clients), closing(to_sites):
        while True:
            client_terms = to_clients.terms(state.select("site_id", z.alias("value")))
            client_sums = client_terms.groupBy("client_no").agg(
                F.sum("value").alias("value")
            )
            site_terms = to_sites.terms(client_sums).selectExpr(
                "site_id", "-value AS pushed"
            )
            parts = [state.withColumn("pushed", F.col("weight") * z), site_terms]
            sums = (F.sum(name).alias(name) for name in parts[0].columns[1:])
            aggregated, observation = (
                union_all(parts).groupBy("site_id").agg(*sums),
                Observation(),
            )
            observed = aggregated.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
            prev_checkpoint, checkpoint = checkpoint, pin(observed)
            unpin(prev_checkpoint)
            max_residual, *dot_products = map(observation.get.get, metrics)
            if steps.arrived(max_residual):
                return checkpoint.select("site_id", "effect")
            beta, alpha = steps.sizes(*dot_products)
            direction, direction_matvec = z + beta * F.col(
                "direction"
            ), az + beta * F.col("change")
            updates = {
                "direction": direction,
                "change": direction_matvec,
                "effect": F.col("effect") + alpha * direction,
                "residual": residual - alpha * direction_matvec,
            }
            state = checkpoint.withColumns(updates).drop("pushed")
