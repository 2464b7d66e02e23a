"""PCA whitening: transform embeddings into uncorrelated components with unit variance.

Vectors are deduplicated first, then weighted in the fit either by their duplicate count or equally. Each task
computes a partial scatter matrix (dimensions by dimensions) from its centred, weighted vectors. Spark sums
these, and only the sum is collected. Each distinct vector is then whitened once and joined back to its rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    unhex,
)

from spendspark.llm.corpus import Batches, Columns, map_batches
from spendspark.llm.vectors import is_complete, max_abs_entry, vectors_to_matrix
from spendspark.operators.grouping import NUM_SALTS
from spendspark.scratch import materialize, new_scratch_path, scratch_scope

_WHITENED_SCHEMA = "digest binary, salts array<int>, copies long, deviation long, whitened array<double>"

BatchAggregator = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ExactMean:
    """The exact mean of ``n`` integer vectors, stored as per-dimension ``sums``."""

    n: int
    sums: tuple[int, ...]

    @cached_property
    def _parts(self) -> np.ndarray:
        return (
            np.array([divmod(total, self.n) for total in self.sums], np.int64)
            .reshape(-1, 2)
            .T
        )

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Subtract the mean from the vectors, integer part first, so that a large offset loses no precision."""
        quotient, remainder = self._parts
        return (vectors - quotient) - remainder / max(self.n, 1)

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Return each vector's exact squared distance from the mean times ``n`` squared, or null on int64 overflow."""
        quotient, remainder = self._parts
        scaled = (vectors - quotient) * self.n - remainder
        exact = (scaled * scaled).sum(axis=1)
        approx = ((self.centred(vectors) * self.n) ** 2).sum(axis=1)
        return pa.array(exact, mask=(approx > 1.5 * 2.0**63) | (exact < 0))


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: unit ``axes`` as columns, their descending ``variances``, and the total input variance."""

    mean: ExactMean
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten the rows of an integer matrix."""
        return self.mean.centred(vectors) @ (self.axes / np.sqrt(self.variances))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the transform to a new directory at ``path``, so that later jobs can whiten into the same space."""
        fields = {
            "n": [self.mean.n],
            "sums": pa.array(
                [list(map(Decimal, self.mean.sums))], pa.list_(pa.decimal128(38, 0))
            ),
            "axes": pa.array([self.axes.ravel()], pa.list_(pa.float64())),
            "variances": pa.array([self.variances], pa.list_(pa.float64())),
            "total_variance": [self.total_variance],
        }
        spark.createDataFrame(pa.table(fields)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a transform written by ``save``. The round trip is lossless."""
        table = spark.read.parquet(path).toArrow()
        mean = ExactMean(
            table["n"][0].as_py(), tuple(map(int, table["sums"][0].as_py()))
        )
        axes, variances = (
            table[name][0].values.to_numpy() for name in ("axes", "variances")
        )
        return cls(
            mean,
            axes.reshape(len(mean.sums), len(variances)),
            variances,
            table["total_variance"][0].as_py(),
        )


class WhiteningResult(NamedTuple):
    """Result of ``whiten``. ``identity_error`` is the maximum absolute entry of the output covariance minus identity."""

    rows: DataFrame
    model: Whitening
    identity_error: float


def _aggregate_batches(
    weighted_df: DataFrame,
    dim: int,
    aggregator: BatchAggregator,
    size: int,
    exact: bool = False,
) -> np.ndarray:
    """Apply ``aggregator`` to each batch's weights and vector matrix, and sum its ``size`` outputs element-wise."""

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        total = sum(
            aggregator(
                batch["weight"].to_numpy(), vectors_to_matrix(batch["vector"], dim)
            )
            for batch in batches
        )
        if isinstance(total, np.ndarray):
            yield {
                "place": np.arange(size),
                "total": map(Decimal, total) if exact else total.ravel(),
            }

    partials_df = map_batches(
        weighted_df,
        sum_partition,
        f"place int, total {'decimal(38,0)' if exact else 'double'}",
    )
    totals = (
        partials_df.groupBy("place")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("place")["total"]
    )
    return totals.to_numpy() if len(totals) else np.zeros(size, int)


def _exact_weighted_sums(weights: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    dtype = (
        np.int64 if int(weights.sum()) * max_abs_entry(vectors) < 1 << 63 else object
    )
    return (weights.astype(dtype) @ vectors.astype(dtype)).astype(object)


def _compute_covariance(
    weighted_df: DataFrame, dim: int, n: int, centre: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    def compute_scatter(weights: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        centred = centre(vectors)
        return (centred.T * weights) @ centred

    return _aggregate_batches(weighted_df, dim, compute_scatter, dim * dim).reshape(
        dim, dim
    ) / max(n, 1)


def _fit_whitening(
    weighted_df: DataFrame, n: int, dim: int, n_components: int | None
) -> Whitening:
    mean = ExactMean(
        n,
        tuple(
            map(
                int,
                _aggregate_batches(
                    weighted_df, dim, _exact_weighted_sums, dim, exact=True
                ),
            )
        ),
    )
    covariance = _compute_covariance(weighted_df, dim, n, mean.centred)
    variances, axes = np.linalg.eigh(covariance)
    noise_floor = 16 * dim * np.finfo(np.float64).eps * variances.max(initial=0)
    top_indices = np.flatnonzero(variances > noise_floor)[::-1][:n_components]
    signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[top_indices]]
    return Whitening(
        mean,
        axes[:, top_indices] * signs,
        variances[top_indices],
        float(np.trace(covariance)),
    )


def _apply_whitening(distinct_df: DataFrame, model: Whitening) -> DataFrame:
    broadcast_model = distinct_df.sparkSession.sparkContext.broadcast(model)

    def whiten_partition(batches: Batches) -> Iterator[Columns]:
        local_model = broadcast_model.value
        for batch in batches:
            vectors = vectors_to_matrix(batch["vector"], len(local_model.axes))
            offsets = np.arange(len(batch) + 1) * len(local_model.variances)
            whitened = pa.ListArray.from_arrays(
                offsets, local_model.apply(vectors).ravel()
            )
            passthrough_cols = {
                name: batch[name] for name in ("digest", "salts", "copies")
            }
            yield passthrough_cols | {
                "deviation": local_model.mean.deviations(vectors),
                "whitened": whitened,
            }

    return map_batches(
        distinct_df.withColumn("digest", _vector_digest()),
        whiten_partition,
        _WHITENED_SCHEMA,
    )


def _compute_identity_error(weighted_df: DataFrame, n: int, dim: int) -> float:
    if not n or not dim:
        return 0.0
    mean = _aggregate_batches(weighted_df, dim, np.matmul, dim) / n
    return float(
        np.abs(
            _compute_covariance(weighted_df, dim, n, lambda vectors: vectors - mean)
            - np.eye(dim)
        ).max()
    )


def _vector_digest() -> Column:
    """Hash the vector into a join key, so that the join does not shuffle the input vectors again."""
    return unhex(sha2(col("vector").cast("string"), 256))


def whiten(
    vectors: DataFrame,
    n_components: int | None = None,
    count_copies: bool = True,
    model: Whitening | None = None,
) -> WhiteningResult:
    """Whiten rows of ``vec_id`` and integer ``vector``, fitting a transform unless ``model`` is given.

    Each output row has its ``vec_id``, its vector's duplicate count (``copies``), its ``deviation`` as defined
    by ``ExactMean.deviations``, and its ``whitened`` components. Duplicate rows and rows with a null id are
    kept. Rows whose vector is null or contains nulls are dropped. If ``count_copies`` is false, distinct vectors
    are weighted equally, so that a heavily duplicated one cannot skew the axes. Raises ``ValueError`` if a vector
    has more dimensions than the given ``model`` was fitted on.

    The top ``n_components`` by variance are kept, by default all. Zero-variance directions cannot be whitened
    and are dropped, so fewer than two distinct vectors yield no components. Each axis is signed so that its
    largest-magnitude entry is positive. Axes of equal variance are an arbitrary orthogonal basis of their span.
    """
    if n_components is not None and n_components < 1:
        raise ValueError("n_components must be positive")
    spark = vectors.sparkSession
    path = new_scratch_path(vectors.sparkSession)
    weight = (col("copies") if count_copies else lit(1).cast("long")).alias("weight")
    # Salt the join key to avoid skew: rows of a heavily duplicated vector are spread across many tasks.
    salt = pmod(F.hash(monotonically_increasing_id()), NUM_SALTS).alias("salt")
    with scratch_scope(spark):
        salted_df = vectors.select(
            col("vec_id").cast("long"), col("vector").cast("array<long>"), salt
        )
        salted_df = materialize(salted_df.where(is_complete("vector")))
        salted_df.select(
            "vec_id", _vector_digest().alias("digest"), "salt"
        ).write.parquet(f"{path}/members")
        grouped_df = salted_df.groupBy("vector").agg(
            count("*").alias("copies"), collect_set("salt").alias("salts")
        )
        distinct_df = materialize(grouped_df)
        n, dim = (
            value or 0
            for value in distinct_df.agg(F.sum(weight), F.max(F.size("vector"))).first()
        )
        if model and dim > len(model.axes):
            raise ValueError(
                f"the model is for {len(model.axes)} dimensions, but a vector has {dim}"
            )
        model = model or _fit_whitening(
            distinct_df.select(weight, "vector"), n, dim, n_components
        )
        _apply_whitening(distinct_df, model).write.parquet(f"{path}/distinct")

    members_df = spark.read.schema("vec_id long, digest binary, salt int").parquet(
        f"{path}/members"
    )
    whitened_df = spark.read.schema(_WHITENED_SCHEMA).parquet(f"{path}/distinct")
    error = _compute_identity_error(
        whitened_df.select(weight, col("whitened").alias("vector")),
        n,
        len(model.variances),
    )
    joined_df = members_df.join(
        whitened_df.withColumn("salt", explode("salts")), ["digest", "salt"]
    )
    return WhiteningResult(
        joined_df.select("vec_id", "copies", "deviation", "whitened"), model, error
    )
