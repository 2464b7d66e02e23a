"""Exact self-join of documents on the Jaccard similarity of their word shingles, run as a metric-space join.

1. Documents with identical shingle sets are deduplicated, with the minimum id as their representative.
2. ``neighbourhoods`` builds the initial regions around pivot documents.
3. A region too large for one task gets its own pivots. Its members are partitioned into Voronoi
   cells, and those near a boundary are replicated across it. This is applied recursively to the cells.
4. A large region that pivots cannot split, such as a dense cluster of near-duplicates, is divided into blocks
   that are joined pairwise, skipping pairs that are already connected. Where the pivots have connected few
   members, as with pages generated from one template, a few rounds of joins within random groups run first.
5. Each small region is joined within a single task by the same recursion, in ``voronoi``.

Shingles are compared as 64-bit hashes. Nothing else is approximate, and nothing is capped or sampled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from spendspark.llm.corpus import (
    Batches,
    Columns,
    restore_document_columns,
    map_batches,
    map_slices,
    pack_other_columns,
    select_texts,
)
from spendspark.llm.exchange import repartition_by_load
from spendspark.llm.neighbourhoods import assign_pivot_regions
from spendspark.llm.shingles import compute_shingle_sets
from spendspark.llm.voronoi import (
    NUM_PIVOTS,
    MAX_SPLIT_RATIO,
    SetLinkGraph,
    compute_cell_membership,
    similarity_to_radius,
)
from spendspark.operators.components import find_component_roots
from spendspark.operators.grouping import top_n_per_group, union_all
from spendspark.scratch import (
    broadcast_if_small,
    materialize_for_join,
    materialize,
    run_and_materialize,
)

_EDGE_SCHEMA = "set_id long, other_id long"

# Initial number of random grouping rounds for a poorly connected dense region. Each later pass doubles the total.
_INITIAL_SHUFFLE_ROUNDS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``.

    One task joins at most about ``region_docs`` documents or ``region_shingles`` shingles. These two
    settings affect only the partitioning, never the result.
    """

    shingle_words: int = 5
    percent: int = 75
    region_docs: int = 256
    region_shingles: int = 1 << 21

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.region_docs, self.region_shingles) < 1
        ):
            raise ValueError("percent must be from 1 to 100, and all sizes positive")

    def load(self) -> Column:
        """Return an aggregate expression for a group's size as a multiple of one task's capacity."""
        return greatest(
            count("*") / self.region_docs, F.sum("n_shingles") / self.region_shingles
        )


def _fingerprint(shingles: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(shingles) if len(shingles) else None


def _profile_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's ``n_shingles``, set ``fingerprint`` and ``set_id``, the minimum id with the same set."""

    def profile_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": map(len, shingle_sets),
            "fingerprint": map(_fingerprint, shingle_sets),
        }

    profiles = materialize(
        map_slices(
            texts, profile_batch, "doc_id long, n_shingles long, fingerprint binary"
        )
    )
    fingerprint_stats = (
        profiles.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("least"), count("*").alias("copies"))
    )
    duplicate_sets = materialize_for_join(fingerprint_stats.where("copies > 1"))
    set_id = when(col("doc_id").isNotNull(), coalesce("least", "doc_id"))
    return materialize(
        profiles.join(duplicate_sets, "fingerprint", "left").select(
            *profiles.columns, set_id.alias("set_id")
        )
    )


def _build_initial_regions(
    texts: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of each ``region``, with their ``fingerprint``, ``set_id``, ``n_shingles`` and ``n_shared``.

    A cluster of near-duplicates produces many regions with almost the same members, so each region is merged
    into the region of the minimum pivot among its members. A member is pruned if it is alone in its region, or
    if it shares too few shingles to match even the region's smallest set.
    """
    n_shingles = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    percent = similarity.percent
    regions = assign_pivot_regions(texts, similarity.shingle_words, percent, n_shingles)
    members = materialize(
        regions.join(profiles.where("doc_id = set_id AND n_shingles > 0"), "doc_id")
    )
    with_min_pivot = members.withColumn(
        "home", F.min("pivot").over(Window.partitionBy("doc_id"))
    )
    merged_regions = with_min_pivot.groupBy("pivot").agg(
        F.min("home").cast("string").alias("region"),
        count("*").alias("size"),
        F.min("n_shingles").alias("smallest"),
    )
    can_match = (100 + percent) * col("n_shared") >= percent * (
        col("n_shingles") + col("smallest")
    )
    candidates = members.join(
        materialize_for_join(merged_regions.where("size > 1")), "pivot"
    ).where(can_match)
    return materialize(
        candidates.select(
            "region", "fingerprint", "set_id", "n_shingles", "n_shared"
        ).distinct()
    )


def _materialize_shingle_sets(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialize the ``shingles`` of each ``fingerprint`` that belongs to a region. Other texts are not shuffled."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        return {
            "fingerprint": map(_fingerprint, shingle_sets),
            "shingles": [shingles.tobytes() for shingles in shingle_sets],
        }

    member_ids = materialize_for_join(
        members.select(col("set_id").alias("doc_id")).distinct()
    )
    shingles_df = map_slices(
        texts.join(member_ids, "doc_id", "semi"),
        shingle_batch,
        "fingerprint binary, shingles binary",
    )
    return materialize(shingles_df)


def _map_groups(
    members: DataFrame,
    shingles_df: DataFrame,
    similarity: SimilarityConfig,
    func: Callable[[list[dict], list[np.ndarray]], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the rows and shingle sets of each ``group``, ordered by ``place``."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for _, group in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("group")
        ):
            rows = list(
                {(row["place"], row["fingerprint"]): row for row in group}.values()
            )
            yield func(
                rows, [np.frombuffer(row["shingles"], np.uint64) for row in rows]
            )

    members = materialize(members)
    partitioned = repartition_by_load(
        shingles_df.join(broadcast_if_small(members), "fingerprint"),
        "group",
        members,
        similarity.load(),
    )
    return map_batches(
        partitioned.sortWithinPartitions("group", "place", "fingerprint"),
        process_partition,
        schema,
    )


def _assign_voronoi_cells(
    members: DataFrame,
    region_loads: DataFrame,
    shingles_df: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Add each member's Voronoi ``cells`` and ``known``, the minimum pivot id it is found to be connected to.

    Each region is hash-partitioned into task-sized parts, and its pivots are replicated to every part.
    The pivots are the members with the fewest unshared shingles, since those lie near the center of a cluster.
    """

    def assign_cells(rows: list[dict], shingles: list[np.ndarray]) -> Columns:
        n_pivots = sum(row["place"] == 0 for row in rows)
        graph = SetLinkGraph(shingles, similarity.percent, spanning=True)
        all_indices = np.arange(len(rows))
        distances = np.column_stack(
            [graph.measure(pivot, all_indices) for pivot in range(n_pivots)]
        )
        pivots_by_id_desc = sorted(
            range(n_pivots), key=lambda pivot: rows[pivot]["set_id"], reverse=True
        )
        min_pivot_ids = {
            graph.classes[pivot]: rows[pivot]["set_id"] for pivot in pivots_by_id_desc
        }
        cell_masks = compute_cell_membership(
            distances[n_pivots:], similarity_to_radius(similarity.percent)
        )
        return {name: [row[name] for row in rows[n_pivots:]] for name in columns} | {
            "cells": [np.flatnonzero(mask).tolist() for mask in cell_masks],
            "known": [
                min_pivot_ids.get(component) for component in graph.classes[n_pivots:]
            ],
        }

    columns, n_parts = members.columns, ceil("load")
    with_load = members.join(region_loads, "region")
    pivots = top_n_per_group(
        with_load,
        ["region"],
        [col("n_shingles") - col("n_shared"), "fingerprint"],
        NUM_PIVOTS,
        "place",
    )
    replicated_pivots = pivots.withColumn(
        "part", explode(sequence(lit(0), n_parts - 1))
    ).withColumn("place", lit(0))
    combined = union_all(
        [
            replicated_pivots,
            with_load.withColumns(
                {"part": pmod(xxhash64("fingerprint"), n_parts), "place": lit(1)}
            ),
        ]
    )
    schema = f"{members.schema.toDDL()}, cells array<int>, known long"
    return _map_groups(
        combined.withColumn("group", concat_ws("#", "region", "part")),
        shingles_df,
        similarity,
        assign_cells,
        schema,
    )


def _build_block_pairs(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Split regions into half-task blocks, with one ``group`` per pair of blocks not known to be connected.

    Members share a ``kind`` key if they have the same ``known`` pivot or none, so each region has only a few keys.
    """
    join_key = struct("region", "known").alias("kind")
    known = col("known")
    block_counts = members.groupBy("region", "known").agg(
        ceil(2 * similarity.load()).alias("n_blocks")
    )
    block_counts = block_counts.withColumn(
        "all",
        collect_list(struct("known", "n_blocks")).over(Window.partitionBy("region")),
    )
    partners = F.filter(
        "all", lambda other: known.isNull() | ~known.eqNullSafe(other["known"])
    ).alias("partners")
    paired = members.select("*", join_key).join(
        materialize_for_join(block_counts.select(join_key, "n_blocks", partners)),
        "kind",
    )
    paired = paired.withColumn("other", explode("partners"))
    paired = paired.withColumn(
        "number", explode(sequence(lit(0), col("other.n_blocks") - 1))
    )
    block_id = concat_ws(":", known, pmod(xxhash64("fingerprint"), "n_blocks"))
    block_pair = sort_array(array(block_id, concat_ws(":", "other.known", "number")))
    return paired.select(
        *members.columns, concat_ws("#", "region", block_pair).alias("group")
    )


def _split_regions(with_cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the members of cells that become subregions, and the members of regions that pivots cannot split."""
    exploded = with_cells.select("*", posexplode("cells").alias("copy", "cell"))
    is_first_copy = col("copy") == 0
    cell_sizes = exploded.groupBy("region", "cell").agg(
        count("*").alias("size"), count_if(is_first_copy).alias("own")
    )
    remaining_pair_ratio = F.sum(F.pow("size", 2)) / F.pow(F.sum("own"), 2)
    splittable = materialize(
        cell_sizes.groupBy("region")
        .agg(remaining_pair_ratio.alias("left"))
        .where(col("left") <= MAX_SPLIT_RATIO)
    )
    subregions = exploded.join(splittable, "region", "semi").withColumn(
        "region", concat_ws("/", "region", "cell")
    )
    return materialize(
        subregions.drop("cells", "copy", "cell", "known")
    ), with_cells.join(splittable, "region", "anti")


def _find_group_edges(
    rows: list[dict], shingles: list[np.ndarray], percent: int, spanning: bool
) -> Columns:
    """Return the edges within one group. With ``spanning``, each points directly to its local component's minimum id."""
    graph = SetLinkGraph(shingles, percent, spanning, [row["known"] for row in rows])
    set_ids = [row["set_id"] for row in rows]
    graph.join(np.arange(len(rows)))
    min_ids = {
        component: set_id
        for set_id, component in sorted(
            zip(set_ids, graph.classes, strict=True), reverse=True
        )
    }
    star_edges = [
        (set_id, min_ids[component])
        for set_id, component in zip(set_ids, graph.classes, strict=True)
        if set_id != min_ids[component]
    ]
    edges = (
        star_edges
        if spanning
        else [(set_ids[src], set_ids[dst]) for src, dst in graph.links]
    )
    return {"set_id": [src for src, _ in edges], "other_id": [dst for _, dst in edges]}


def _connect_dense_regions(
    dense_members: DataFrame, shingles_df: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, list[DataFrame]]:
    """Join dense regions within random groups, and return the members with ``known`` updated and the edges found.

    The block-pair join shuffles a whole region once per block outside its largest component. A round of random
    grouping shuffles it only once, and a few rounds connect nearly all members if each matches even a small fraction
    of the others. Rounds therefore continue while they cost less than half of the block-pair join and, judging by the
    edges found so far, can still connect the region. The block-pair join then finds the remaining edges.
    """
    rounds = range(_INITIAL_SHUFFLE_ROUNDS)
    edge_dfs = []
    pivot_edges = dense_members.select(
        "set_id", col("known").alias("other_id")
    ).dropna()
    join_group = partial(_find_group_edges, percent=similarity.percent, spanning=True)
    # ``gain`` is the fraction of a region's members that one round connects.
    dense_members = dense_members.withColumn("gain", lit(1.0))
    while True:
        component_loads = dense_members.groupBy("region", "gain", "known").agg(
            similarity.load().alias("load")
        )
        total_load = F.sum("load")
        largest_load = zeroifnull(F.max(when(isnotnull("known"), col("load"))))
        round_budget = (total_load - largest_load**2 / total_load).alias("affordable")
        regions = component_loads.groupBy("region", "gain").agg(
            ceil(total_load).alias("n_groups"), round_budget
        )
        regions = regions.where(
            f"affordable > {len(rounds)} AND affordable * gain > 0.5"
        ).select("region", "n_groups")
        if regions.isEmpty():
            return dense_members.drop("gain"), edge_dfs
        replicated = dense_members.join(
            materialize_for_join(regions), "region"
        ).withColumn("deal", explode(lit(list(rounds))))
        group_key = concat_ws(
            "#", "region", "deal", pmod(xxhash64("fingerprint", "deal"), "n_groups")
        )
        grouped = replicated.withColumns({"group": group_key, "place": lit(0)})
        edge_dfs.append(
            materialize(
                _map_groups(grouped, shingles_df, similarity, join_group, _EDGE_SCHEMA)
            )
        )
        dense_members = _mark_largest_component(
            dense_members, union_all([pivot_edges, *edge_dfs]), rounds.stop
        )
        rounds = range(rounds.stop, 2 * rounds.stop)


def _mark_largest_component(
    dense_members: DataFrame, edges: DataFrame, n_rounds: int
) -> DataFrame:
    """Set ``known`` only for members of each region's largest component, and update the region's ``gain``."""
    roots = find_component_roots(edges.toDF("node", "other"), []).withColumnRenamed(
        "node", "set_id"
    )
    with_roots = (
        dense_members.drop("gain")
        .join(roots, "set_id", "left")
        .withColumn("root", coalesce("root", "set_id"))
    )
    gain = ((1 - count("*") / F.sum("count")) / n_rounds).alias("gain")
    region_stats = (
        with_roots.groupBy("region", "root")
        .count()
        .groupBy("region")
        .agg(max_by("root", "count"), gain)
    )
    with_stats = with_roots.join(
        materialize_for_join(region_stats.toDF("region", "largest", "gain")), "region"
    )
    known = when(col("root") == col("largest"), col("root"))
    return materialize(
        with_stats.withColumn("known", known).select(*dense_members.columns)
    )


def _find_edges(
    texts: DataFrame, profiles: DataFrame, similarity: SimilarityConfig, spanning: bool
) -> DataFrame:
    """Return all ``(set_id, other_id)`` edges or, with ``spanning``, enough to form the same connected components."""
    texts_with_id = texts.where(col("doc_id").isNotNull())
    null_id = lit(None).cast("long")
    members = _build_initial_regions(texts_with_id, profiles, similarity)
    shingles_df = _materialize_shingle_sets(texts_with_id, members, similarity)
    group_dfs = []
    edge_dfs = []
    while True:
        oversized_regions = materialize(
            members.groupBy("region")
            .agg(similarity.load().alias("load"))
            .where("load > 1")
        )
        group_dfs.append(
            members.join(oversized_regions, "region", "anti").withColumns(
                {"group": col("region"), "known": null_id}
            )
        )
        if oversized_regions.isEmpty():
            break
        with_cells = materialize(
            _assign_voronoi_cells(members, oversized_regions, shingles_df, similarity)
        )
        with_cells = with_cells if spanning else with_cells.withColumn("known", null_id)
        edge_dfs.append(
            with_cells.select("set_id", col("known").alias("other_id")).dropna()
        )
        members, dense_members = _split_regions(with_cells)
        dense_members, dense_edge_dfs = (
            _connect_dense_regions(dense_members, shingles_df, similarity)
            if spanning
            else (dense_members, [])
        )
        edge_dfs += dense_edge_dfs
        group_dfs.append(_build_block_pairs(dense_members.drop("cells"), similarity))

    leaf_groups = union_all(group_dfs).withColumn("place", lit(0))
    join_group = partial(
        _find_group_edges, percent=similarity.percent, spanning=spanning
    )
    return union_all(
        [
            *edge_dfs,
            _map_groups(leaf_groups, shingles_df, similarity, join_group, _EDGE_SCHEMA),
        ]
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    Pairs have a ``set_id`` and a larger ``other_id``; the mapping has ``doc_id``, ``n_shingles`` and ``set_id``.
    The output is quadratic in the size of a near-duplicate cluster, so use ``find_duplicate_components`` when
    only the clusters matter. See that function for how nulls, empty texts and duplicate ids are handled.
    """
    texts = select_texts(docs)
    edge_cols = ("set_id", "other_id")
    profiles = run_and_materialize(
        docs.sparkSession, lambda: _profile_shingle_sets(texts, similarity)
    )

    def find_distinct_edges() -> DataFrame:
        edges = _find_edges(texts, profiles, similarity, spanning=False).select(
            least(*edge_cols), greatest(*edge_cols)
        )
        return edges.toDF(*edge_cols).where("set_id < other_id").distinct()

    return run_and_materialize(docs.sparkSession, find_distinct_edges), profiles.drop(
        "fingerprint"
    )


def find_duplicate_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    The similarity threshold is inclusive. A text that is null or has no words has no shingles and matches nothing.
    Rows that share an id form one graph node, and all of them are returned. A row with a null id is never
    matched, and its component is null.
    """
    return run_and_materialize(
        docs.sparkSession, lambda: _assign_components(select_texts(docs), similarity)
    )


def _assign_components(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    profiles = _profile_shingle_sets(texts, similarity)
    duplicate_edges = profiles.where("doc_id != set_id").select("doc_id", "set_id")
    edges = (
        _find_edges(texts, profiles, similarity, spanning=True)
        .union(duplicate_edges)
        .toDF("node", "other")
    )
    roots = find_component_roots(edges, []).withColumnRenamed("node", "doc_id")
    component_id = coalesce("root", "doc_id").alias("component_id")
    return profiles.join(roots, "doc_id", "left").select(
        "doc_id", "n_shingles", component_id
    )


def drop_near_copies(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near-duplicates, keeping the rows with each component's minimum id unchanged.

    Rows that share an id are kept or dropped together.
    """
    duplicate_ids = (
        find_duplicate_components(docs, similarity)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    packed_docs = docs.select("doc_id", "text", pack_other_columns())
    return restore_document_columns(
        packed_docs.join(broadcast_if_small(duplicate_ids), "doc_id", "anti"), docs
    )
