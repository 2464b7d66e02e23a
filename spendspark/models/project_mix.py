"""Cluster GCP projects into peer groups by service mix, using k-means.

Feature vectors and centroids are both stored sparsely, one row per service, and compared with a join. This
scales to any number of services and projects, and every step uses the full dataset.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    pmod,
    rint,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from spendspark.functions.columns import make_struct
from spendspark.functions.money import from_micros, safe_ratio, to_micros, total
from spendspark.operators import gcp
from spendspark.operators.grouping import with_group_totals
from spendspark.scratch import materialize

# A single k-means run often converges to a poor local optimum, so several restarts run their first
# iterations in parallel and only the best one continues.
NUM_RESTARTS = 24
INITIAL_ITERATIONS = 2

# Clustering has converged once at most this fraction of projects would be reassigned.
CONVERGENCE_TOLERANCE = 0.01

# Shares are summed as fixed-point integers (billionths), so the result does not depend on row order.
_FIXED_POINT_SCALE = 10**9
_PROJECT_KEY = ["org_id", "project_id"]


def compute_service_shares(export: DataFrame) -> DataFrame:
    """Compute each service's ``share`` of its project's positive list cost."""
    costs = (
        export.where((col("cost") > 0) & isnotnull("project.id"))
        .groupBy(
            "org_id",
            col("project.id").alias("project_id"),
            gcp.group_key("service").alias("service"),
        )
        .agg(F.sum(to_micros("cost")).alias("micros"))
    )
    with_gross = with_group_totals(
        costs, _PROJECT_KEY, ["service"], {"gross_micros": "micros"}
    )
    return with_gross.withColumn(
        "share", zeroifnull(safe_ratio("micros", "gross_micros"))
    ).drop("micros")


def _deterministic_sum(value: Column, where: Column | None = None) -> Column:
    return (
        total(rint(value * _FIXED_POINT_SCALE).cast("bigint"), where)
        / _FIXED_POINT_SCALE
    )


def _assign_nearest_centroid(
    features: DataFrame, assignments: DataFrame, k: int, run_ids: list[int]
) -> DataFrame:
    """Return the nearest ``mix_group`` and its ``distance`` per run and project, using centroids of ``assignments``."""
    cluster_ids = range(1, k + 1)
    cluster = col("mix_group")
    sizes = assignments.groupBy("run").agg(
        *(count_if(cluster == n).alias(f"size{n}") for n in cluster_ids)
    )
    sums = features.join(assignments, _PROJECT_KEY).groupBy("run", "service")
    sums = materialize(
        sums.agg(
            *(
                _deterministic_sum(col("share"), cluster == n).alias(f"sum{n}")
                for n in cluster_ids
            )
        )
    )
    # Both broadcast DataFrames are small: one row per run.
    means = {f"mean{n}": try_divide(f"sum{n}", f"size{n}") for n in cluster_ids}
    centroids = sums.join(broadcast(sizes), "run").withColumns(means)
    norms = [
        when(count(name) > 0, _deterministic_sum(F.pow(name, 2))) for name in means
    ]
    norms = broadcast(centroids.groupBy("run").agg(array(*norms).alias("norms")))

    overlaps = array(
        *(
            _deterministic_sum(col("share") * (2 * zeroifnull(name) - col("share")))
            for name in means
        )
    )
    scored = features.withColumn("run", explode(lit(run_ids))).join(
        centroids, ["run", "service"], "left"
    )
    scored = (
        scored.groupBy("run", *_PROJECT_KEY)
        .agg(overlaps.alias("overlaps"))
        .join(norms, "run")
    )
    distances = {n: col("norms")[n - 1] - col("overlaps")[n - 1] for n in cluster_ids}
    candidates = [
        when(dist.isNotNull(), make_struct(distance=dist, mix_group=lit(n)))
        for n, dist in distances.items()
    ]
    return scored.select(
        "run", *_PROJECT_KEY, inline(array(array_min(array(*candidates))))
    )


def _init_centroids(features: DataFrame, k: int, run_ids: list[int]) -> DataFrame:
    """Sample one seed project per run and cluster, weighted by distance as in k-means++."""
    projects = features.select(
        *_PROJECT_KEY, explode(lit(run_ids)).alias("run"), lit(1.0).alias("distance")
    )
    seeds = None
    for cluster_id in range(1, k + 1):
        uniform = (
            pmod(xxhash64(*_PROJECT_KEY, "run", lit(cluster_id)), _FIXED_POINT_SCALE)
            + 0.5
        ) / _FIXED_POINT_SCALE
        sampled = F.max(struct(col("distance") / -log(uniform), *_PROJECT_KEY))
        candidates = (
            projects
            if seeds is None
            else _assign_nearest_centroid(features, seeds, cluster_id - 1, run_ids)
        )
        new_seeds = candidates.groupBy("run").agg(
            *(sampled[name].alias(name) for name in _PROJECT_KEY)
        )
        new_seeds = new_seeds.withColumn("mix_group", lit(cluster_id))
        seeds = materialize(new_seeds if seeds is None else seeds.union(new_seeds))
    return seeds


def _run_kmeans(features: DataFrame, k: int) -> DataFrame:
    """Run a few iterations of Lloyd's algorithm for every restart, then iterate the best run to convergence."""
    run_ids = list(range(NUM_RESTARTS))
    assignments = _init_centroids(features, k, run_ids)
    for _ in range(INITIAL_ITERATIONS):
        assignments = materialize(
            _assign_nearest_centroid(features, assignments, k, run_ids)
        )
    best = (
        assignments.groupBy("run")
        .agg(_deterministic_sum(col("distance")).alias("cost"))
        .orderBy("cost", "run")
        .first()
    )
    assignments = assignments.where(col("run") == best.run)
    while True:
        next_assignments = materialize(
            _assign_nearest_centroid(features, assignments, k, [best.run])
        )
        compared = next_assignments.withColumnRenamed("mix_group", "next_group").join(
            assignments, _PROJECT_KEY
        )
        if (
            compared.agg(
                avg((col("next_group") != col("mix_group")).cast("int"))
            ).first()[0]
            <= CONVERGENCE_TOLERANCE
        ):
            return assignments.select(*_PROJECT_KEY, "mix_group")
        assignments = next_assignments


def cluster_projects(export: DataFrame, k: int = 6) -> DataFrame:
    """Cluster all organisations' projects into up to ``k`` peer groups, weighting each project equally.

    ``distance`` is the squared distance from a project's service mix to its cluster centroid, over all
    services. A high value marks an outlier among its peers. Results are deterministic across reruns.
    """
    features = materialize(compute_service_shares(export))
    assignments = (
        features.select(*_PROJECT_KEY, lit(1).alias("mix_group"))
        if features.isEmpty()
        else _run_kmeans(features, k)
    )
    shares = features.join(assignments, _PROJECT_KEY)
    # Both broadcast DataFrames are small: one row per cluster.
    sizes = broadcast(assignments.groupBy("mix_group").count())
    sums = (
        shares.groupBy("mix_group", "service")
        .agg(F.sum("share").alias("shares"))
        .join(sizes, "mix_group")
    )
    centroids = materialize(
        sums.select(
            "mix_group", "service", (col("shares") / col("count")).alias("mean")
        )
    )

    # A project only has rows for the services it uses, and each missing service contributes its squared mean.
    # So add the centroid's full squared norm and subtract the squared means of the project's own services.
    squared_mean = F.pow("mean", 2)
    norms = broadcast(
        centroids.groupBy("mix_group").agg(F.sum(squared_mean).alias("norm"))
    )
    return (
        shares.join(centroids, ["mix_group", "service"])
        .groupBy(*_PROJECT_KEY, "gross_micros", "mix_group")
        .agg(F.sum(F.pow(col("share") - col("mean"), 2) - squared_mean).alias("own"))
        .join(norms, "mix_group")
        .select(
            *_PROJECT_KEY,
            from_micros("gross_micros").alias("gross"),
            "mix_group",
            greatest(col("own") + col("norm"), lit(0.0)).alias("distance"),
        )
    )
