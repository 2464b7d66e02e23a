"""Exact top-k maximum inner product search, using branch and bound over one ball tree per shard.

Each vector is assigned to the nearest of a few centres, whose *cells* are the top-level balls of the index.
Cells are hash-partitioned into *shards* of bounded size, so duplicates of one vector can span many shards.
Queries probe the cells in *rounds*, by descending upper bound. After each round the shard results are merged,
and each query's kth score is used in the next to prune whole cells before the shuffle and nodes within the trees.

The centres are fitted on a sample, but only affect performance. Every row is indexed and results are exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bitwise_not,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    xxhash64,
)

from spendspark.llm.ball_tree import NO_RESULT, BallTree, TopKSearch, score_upper_bounds
from spendspark.llm.corpus import Batches, Columns, lengths_to_offsets, map_batches
from spendspark.llm.vectors import is_complete, vectors_to_matrix
from spendspark.operators.grouping import top_n_per_group
from spendspark.scratch import (
    LARGE_ROW_WRITE_OPTIONS,
    materialize,
    run_and_materialize,
    scratch_scope,
)
from spendspark.sources.tables import empty_table

# Capped because the cells' bounding balls are broadcast. Beyond this limit, each cell gets more shards.
MAX_CELLS = 1 << 10

# The centres are fitted on at most twice this many sampled vectors per cell.
SAMPLES_PER_CELL = 32

# A query probes one cell, then cells 2-8, then this many per round, which bounds the shuffle size of a round.
_CELLS_PER_ROUND = 128

_LEAF_POINTS = 128
_QUERIES_PER_SEARCH = 4096

_CELL_SCHEMA = "cell int, n_shards long, centre array<double>, radius double"
_SHARD_SCHEMA = "cell int, shard long, tree binary"
_HIT_SCHEMA = "row long, query_id long, vec_id long, score long"


def _prepare_vectors(df: DataFrame, id_column: str) -> tuple[DataFrame, int, int]:
    """Add a ``row`` id, drop null ids and incomplete vectors, and downcast; also return the row count and dimension."""
    df = df.select(col(id_column).cast("long"), col("vector").cast("array<long>"))
    # Adding the row id first stops Spark from recomputing a derived vector for the filter.
    df = df.withColumn("row", monotonically_increasing_id())
    df = materialize(df.where(isnotnull(id_column) & is_complete("vector")))
    max_magnitude = greatest(array_max("vector"), bitwise_not(array_min("vector")))
    n_rows, dim, max_magnitude = df.agg(
        count("*"), F.max(size("vector")), F.max(max_magnitude)
    ).first()
    element_type = next(
        dtype
        for dtype, bits in (("short", 15), ("int", 31), ("long", 63))
        if (max_magnitude or 0) < 1 << bits
    )
    return (
        df.withColumn("vector", col("vector").cast(f"array<{element_type}>")),
        n_rows,
        dim or 0,
    )


def _compute_cell_centres(
    items: DataFrame, n_rows: int, dim: int, n_cells: int
) -> np.ndarray:
    """Return the leaf centres of a ball tree built on a sample: at most ``n_cells`` rounded up to a power of two."""
    sample_size = SAMPLES_PER_CELL << (min(n_cells, MAX_CELLS) - 1).bit_length()
    sample_df = (
        items.select("vector")
        .sample(min(1.0, 1.5 * sample_size / max(n_rows, 1)), seed=0)
        .limit(2 * sample_size - 1)
    )
    sample = vectors_to_matrix(sample_df.toArrow()["vector"], dim)
    if not len(sample):
        return np.zeros((1, dim))
    tree = BallTree.build(np.arange(len(sample)), sample, SAMPLES_PER_CELL)
    return tree.centres[tree.first_leaf :]


def _assign_cells(items: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the ``cell`` of each item's nearest centre and the ``distance`` to that centre."""
    broadcast_centres = items.sparkSession.sparkContext.broadcast(centres)

    def assign_nearest(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            points = vectors_to_matrix(
                batch["vector"], broadcast_centres.value.shape[1]
            ).astype(np.float64)
            cells = (
                (broadcast_centres.value**2).sum(axis=1)
                - 2 * points @ broadcast_centres.value.T
            ).argmin(axis=1)
            distances = np.linalg.norm(points - broadcast_centres.value[cells], axis=1)
            yield {name: batch[name] for name in batch.column_names} | {
                "cell": cells,
                "distance": distances,
            }

    return map_batches(
        items, assign_nearest, f"{items.schema.toDDL()}, cell int, distance double"
    )


def build_index(
    items: DataFrame, path: str, shard_entries: int = 1 << 23
) -> "VectorIndex":
    """Index rows of ``vec_id`` and ``vector`` in the new folder ``path``, which must be accessible to all executors.

    Rows with a null id, vector or vector element are dropped. Every other row is indexed separately,
    including duplicates. A shard holds at most roughly ``shard_entries`` vector elements.
    """
    spark = items.sparkSession

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        tree = BallTree.build(
            shard["vec_id"].to_numpy(),
            vectors_to_matrix(shard["vector"], dim),
            _LEAF_POINTS,
        )
        return shard.select(["cell", "shard"])[:1].append_column(
            "tree", pa.array([tree.to_bytes()])
        )

    with scratch_scope(spark):
        items, n_rows, dim = _prepare_vectors(items, "vec_id")
        rows_per_shard = max(shard_entries // max(dim, 1), 1)
        centres = _compute_cell_centres(
            items,
            n_rows,
            dim,
            max(n_rows // rows_per_shard + 1, spark.sparkContext.defaultParallelism),
        )
        assigned_df = materialize(_assign_cells(items, centres))
        cell_stats_df = assigned_df.groupBy("cell").agg(
            ceil(count("*") / rows_per_shard).alias("n_shards"),
            F.max("distance").alias("radius"),
        )
        centres_table = pa.table(
            {
                "cell": np.arange(len(centres)),
                "centre": pa.array(list(centres), pa.list_(pa.float64())),
            }
        )
        cell_stats_df.join(
            broadcast(spark.createDataFrame(centres_table)), "cell"
        ).repartition(1).write.parquet(f"{path}/cells")

        index = VectorIndex(spark, path)
        sharded_df = assigned_df.join(
            broadcast(index.cells().select("cell", "n_shards")), "cell"
        )
        sharded_df = sharded_df.select(
            "cell", pmod(xxhash64("row"), "n_shards").alias("shard"), "vec_id", "vector"
        )
        trees_df = sharded_df.groupBy("cell", "shard").applyInArrow(
            build_shard_tree, _SHARD_SCHEMA
        )
        trees_df.write.options(**LARGE_ROW_WRITE_OPTIONS).parquet(f"{path}/shards")
    return index


@dataclass(frozen=True)
class VectorIndex:
    """Reader for the index that ``build_index`` wrote to ``path``."""

    spark: SparkSession
    path: str

    def cells(self) -> DataFrame:
        """Return each cell's bounding ball and shard count, in at most ``MAX_CELLS`` rows."""
        return self.spark.read.schema(_CELL_SCHEMA).parquet(f"{self.path}/cells")

    def shards(self) -> DataFrame:
        """Return each shard's ``tree``, serialized by ``BallTree.to_bytes``."""
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.path}/shards")

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own_id: bool = False,
        block_entries: int = 1 << 23,
    ) -> DataFrame:
        """Return up to ``k`` highest inner products per ``query_id``, as ``rank``, ``vec_id`` and ``score``.

        ``queries`` has a ``query_id`` and a ``vector``; invalid rows are dropped as in ``build_index``. Each row gets
        its own results, including duplicates. Ties go to the smaller ``vec_id``. ``skip_own_id`` excludes rows whose
        ``vec_id`` equals the ``query_id``. Raises an error if a score could overflow 64 bits.

        Each task holds one shard and a block of queries with about ``block_entries`` vector elements.
        """
        if min(k, block_entries) < 1:
            raise ValueError("k and block_entries must be positive")

        def search_in_rounds() -> DataFrame:
            queries_df = _prepare_vectors(queries, "query_id")[0]
            n_cells = len(self._balls)
            top_k_df = empty_table(self.spark, f"{_HIT_SCHEMA}, rank int")
            for probe_range in pairwise(
                sorted(
                    {0, min(1, n_cells), *range(8, n_cells, _CELLS_PER_ROUND), n_cells}
                )
            ):
                kth_df = top_k_df.where(col("rank") == k).select(
                    "row", "score", "vec_id"
                )
                routed_df = materialize(
                    self._routed(
                        queries_df.join(kth_df, "row", "left"), slice(*probe_range)
                    )
                )
                candidates_df = top_k_df.drop("rank").unionByName(
                    self._hits(routed_df, k, skip_own_id, block_entries)
                )
                top_k_df = materialize(
                    top_n_per_group(
                        candidates_df, ["row"], [desc("score"), "vec_id"], k, "rank"
                    )
                )
            return top_k_df.select("query_id", "rank", "vec_id", "score")

        return run_and_materialize(self.spark, search_in_rounds)

    @cached_property
    def _balls(self) -> pa.Table:
        return self.cells().toArrow().sort_by("cell")

    def _routed(self, queries: DataFrame, probe_range: slice) -> DataFrame:
        """Add the ``cells`` in ``probe_range`` of each query's probe order, excluding those pruned by its kth score."""
        cell_ids = self._balls["cell"].to_numpy()
        radii = self._balls["radius"].to_numpy()
        broadcast_centres = self.spark.sparkContext.broadcast(
            np.array(self._balls["centre"].to_pylist())
        )

        def route_queries(batches: Batches) -> Iterator[Columns]:
            centres = broadcast_centres.value
            for batch in batches:
                vectors = vectors_to_matrix(batch["vector"], centres.shape[1])
                cell_indices = _compute_probe_order(vectors, centres, radii)[
                    :, probe_range
                ]
                upper_bounds = np.take_along_axis(
                    score_upper_bounds(vectors.astype(np.float64), centres, radii),
                    cell_indices,
                    axis=1,
                )
                should_probe = upper_bounds >= _fill_no_result(batch["score"])[:, None]
                cells = pa.ListArray.from_arrays(
                    lengths_to_offsets(should_probe.sum(axis=1)),
                    cell_ids[cell_indices[should_probe]],
                )
                yield {name: batch[name] for name in batch.column_names} | {
                    "cells": cells
                }

        return map_batches(
            queries, route_queries, f"{queries.schema.toDDL()}, cells array<int>"
        )

    def _hits(
        self, routed_df: DataFrame, k: int, skip_own_id: bool, block_entries: int
    ) -> DataFrame:
        """Search every shard of each query's ``cells``. A hot cell's queries are salted into blocks to limit skew."""

        def search_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
            tree = BallTree.from_bytes(shard["tree"][0].as_py())
            results = []
            for batch in queries.combine_chunks().to_batches(_QUERIES_PER_SEARCH):
                vectors = vectors_to_matrix(batch["vector"], tree.points.shape[1])
                kth_results = _fill_no_result(batch["score"]), _fill_no_result(
                    batch["vec_id"]
                )
                excluded_ids = batch["query_id"].to_numpy() if skip_own_id else None
                query_indices, vec_ids, scores = TopKSearch(
                    tree, vectors, k, kth_results, excluded_ids
                ).run()
                results.append(
                    [
                        batch["row"].take(query_indices),
                        batch["query_id"].take(query_indices),
                        vec_ids,
                        scores,
                    ]
                )
            schema = pa.schema(
                dict.fromkeys(["row", "query_id", "vec_id", "score"], pa.int64())
            )
            return pa.Table.from_batches(
                [pa.record_batch(columns, schema) for columns in results], schema
            )

        query_cells_df = routed_df.select("*", explode("cells").alias("cell")).drop(
            "cells"
        )
        group_keys = ["cell", "shard", "block"]
        n_blocks = ceil(F.sum(size("vector") + 1) / block_entries).alias("n_blocks")
        block_counts_df = broadcast(
            materialize(query_cells_df.groupBy("cell").agg(n_blocks))
        )
        probes_df = query_cells_df.join(block_counts_df, "cell").join(
            broadcast(self.cells().select("cell", "n_shards")), "cell"
        )
        probes_df = probes_df.withColumn("block", pmod(xxhash64("row"), "n_blocks"))
        probes_df = probes_df.withColumn(
            "shard", explode(sequence(lit(0), col("n_shards") - 1))
        )
        trees_df = self.shards().join(block_counts_df, "cell")
        trees_df = trees_df.withColumn(
            "block", explode(sequence(lit(0), col("n_blocks") - 1))
        )
        cogrouped = (
            probes_df.drop("n_blocks", "n_shards")
            .groupBy(*group_keys)
            .cogroup(trees_df.drop("n_blocks").groupBy(*group_keys))
        )
        return cogrouped.applyInArrow(search_shard, _HIT_SCHEMA)


def _compute_probe_order(
    queries: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return each query's cell indices, sorted by descending upper bound.

    The order must be identical in every round, but floating-point matrix products round differently
    from batch to batch, so the inner products here use integer arithmetic.
    """
    int_queries = queries.astype(np.int64)
    norms = np.sqrt(
        np.abs(np.einsum("ij,ij->i", int_queries, int_queries).astype(np.float64))
    )
    return np.argsort(
        -(int_queries @ np.rint(centres).astype(np.int64).T + norms[:, None] * radii),
        axis=1,
        kind="stable",
    )


def _fill_no_result(values: pa.Array) -> np.ndarray:
    return values.fill_null(NO_RESULT).to_numpy()
