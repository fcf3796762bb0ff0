"""Find near-duplicate embeddings by exact comparison within spherical-cap filter buckets.

Similarity edges are counted within each tile and never materialized as rows. A pair that shares
several buckets is counted only in the first. Identical vectors are deduplicated before comparison,
and comparisons within a dense cluster of near-duplicates are skipped: by the triangle inequality,
vectors within half the threshold angle of the same centre are all linked to each other.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from seasonstats.llm.arrays import sizes_to_offsets, mix64, generate_seeds
from seasonstats.llm.cap_filters import CapFilters, design_filters, normalize_rows
from seasonstats.llm.frames import row_key, join_results
from seasonstats.llm.overlap import shared_weights
from seasonstats.llm.salting import (
    join_salted_aggregates,
    join_salted,
    add_salt,
    salt_bitmask,
    with_first_of_group,
)
from seasonstats.llm.text import Bags
from seasonstats.llm.tiles import Tile, assign_tiles, map_tiles, candidate_pairs
from seasonstats.operators.components import connected_components
from seasonstats.workspace import keeps_only_result, materialize

BLOCK_VECTORS = 500
DECODE_ROWS = 2048
MIN_FILTERS = 1024
# Vectors are zero-padded to a multiple of this to limit the number of filter sets to design.
WIDTH_STEP = 64
# Prevents floating-point error from assigning a vector to a ball that it lies just outside of.
BALL_MARGIN = 1e-9

IS_VALID_VECTOR = """exists(vector, x -> x != 0) AND
    forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""


def _padded_width(dimension: int) -> int:
    return -(-dimension // WIDTH_STEP) * WIDTH_STEP


class _BucketDecoder:
    """Maps vectors of one dimension to dimension-specific bucket ids, one per filter passed."""

    def __init__(self, filters: CapFilters, dimension: int):
        self._filters = filters
        self._rotation = filters.rotation()[:dimension]
        self._codes = [filters.code(i) for i in range(filters.n_codes)]
        self._names = mix64(generate_seeds(filters.n_codes) + np.uint64(dimension))

    def __call__(self, vectors: pa.ListArray) -> pa.ListArray:
        unit_vectors = normalize_rows(
            vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(float)
        )
        rotated = unit_vectors.astype(np.float32) @ self._rotation
        matches = [self._filters.list_decode(rotated, code) for code in self._codes]
        rows = np.concatenate([rows for rows, _ in matches])
        buckets = np.concatenate(
            [
                filter_ids.view(np.uint64) + base_id
                for (_, filter_ids), base_id in zip(matches, self._names)
            ]
        )
        offsets = sizes_to_offsets(np.bincount(rows, minlength=len(vectors)))
        return pa.ListArray.from_arrays(
            offsets, buckets[np.argsort(rows)].view(np.int64)
        )


def _with_buckets(
    designs: dict[int, CapFilters], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decoders: dict[int, _BucketDecoder] = {}
    for batch in batches:
        dimensions = pc.list_value_length(batch["vector"]).to_numpy()
        for dimension in np.unique(dimensions).tolist():
            if dimension not in decoders:
                decoders[dimension] = _BucketDecoder(
                    designs[_padded_width(dimension)], dimension
                )
            same_dim_batch = batch.filter(dimensions == dimension)
            for start in range(0, len(same_dim_batch), DECODE_ROWS):
                chunk = same_dim_batch.slice(start, DECODE_ROWS)
                yield chunk.append_column(
                    "buckets", decoders[dimension](chunk["vector"])
                )


def _label_near_centroids(items_df: DataFrame, threshold: float) -> DataFrame:
    """Return items near the centre of an oversized bucket, with the centre's id as ``label``."""
    members_df = add_salt(
        items_df.select("item", explode("buckets").alias("bucket")), "item"
    )
    bucket_stats_df = members_df.groupBy("bucket").agg(
        count("*").alias("size"), F.min("item").alias("label"), salt_bitmask()
    )
    candidates_df = join_salted_aggregates(
        members_df, bucket_stats_df.where(f"size > {BLOCK_VECTORS}"), "bucket"
    )
    candidates_df = (
        candidates_df.select("item", "label")
        .distinct()
        .join(items_df.select("item", "vector"), "item")
    )
    centres_df = items_df.selectExpr("item AS label", "vector AS centre")
    min_cosine = math.sqrt((1 + threshold) / 2) + BALL_MARGIN

    def filter_near_centre(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vector_columns = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("vector", "centre")
            )
            cosines = [
                np.dot(*normalize_rows(np.array(pair, float)))
                for pair in zip(*vector_columns)
            ]
            yield batch.select(["item", "label"]).filter(
                np.array(cosines) >= min_cosine
            )

    pairs_df = join_salted(add_salt(candidates_df, "item"), centres_df, "label")
    ball_members_df = pairs_df.mapInArrow(filter_near_centre, "item long, label long")
    return ball_members_df.groupBy("item").agg(F.min("label").alias("label"))


def _edges_in_tile(threshold: float, tile: Tile) -> Iterator[tuple[int, int, int]]:
    """Yield (item, edge count, local component root) for items with edges counted in this tile."""
    left, right, edge_mask = candidate_pairs(tile)
    unit_vectors = normalize_rows(np.stack(tile["vector"]).astype(float))
    edge_mask &= unit_vectors[left] @ unit_vectors[right].T >= threshold
    if not edge_mask.any():
        return
    row_mask = edge_mask.any(axis=1)
    column_mask = edge_mask.any(axis=0)
    left = left[row_mask]
    right = right[column_mask]
    edge_mask = edge_mask[row_mask][:, column_mask]
    nodes = np.union1d(left, right)
    left = np.searchsorted(nodes, left)
    right = np.searchsorted(nodes, right)

    earlier_buckets = [
        buckets[buckets < tile["bucket"][0]] for buckets in tile["buckets"][nodes]
    ]
    bucket_sets = Bags.joined(earlier_buckets)
    edge_mask &= (
        shared_weights(bucket_sets, np.ones(len(bucket_sets.values)), left, right)[0]
        == 0
    )
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    adjacency[np.ix_(left, right)] = edge_mask
    adjacency |= adjacency.T

    items = tile["item"][nodes]
    degrees = adjacency @ tile["copies"][nodes]
    unvisited = degrees > 0
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            unvisited[frontier] = False
            yield from ((items[node], degrees[node], items[root]) for node in frontier)
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)


def _edge_counts(items_df: DataFrame, threshold: float) -> DataFrame:
    """Return partial edge counts (``n_links``) per item ``a``, with an item ``b`` in its component."""
    labelled_df = items_df.drop("vector").join(
        materialize(_label_near_centroids(items_df, threshold)), "item", "left"
    )
    members_df = labelled_df.selectExpr(
        "explode(buckets) AS bucket",
        "item",
        # An item outside all balls gets a unique label that cannot collide with a ball's label.
        "coalesce(label, ~item) AS label",
        f"cast(1 / {BLOCK_VECTORS} AS decimal(8, 4)) AS load",
    )
    compare = partial(_edges_in_tile, threshold)
    tile_edges_df = map_tiles(
        assign_tiles(members_df), items_df, compare, "a", "n_links", "b"
    )

    ball_members_df = add_salt(
        labelled_df.where("label IS NOT NULL").select("item", "label", "copies"), "item"
    )
    ball_sizes_df = ball_members_df.groupBy("label").agg(
        F.sum("copies").alias("total"), salt_bitmask()
    )
    ball_edges_df = join_salted_aggregates(
        ball_members_df, ball_sizes_df, "label"
    ).selectExpr("item", "total - copies", "label")
    return tile_edges_df.union(ball_edges_df)


@keeps_only_result
def _cluster_similar_rows(
    usable: DataFrame, threshold: float, recall: float, bucket_vectors: int, seed: int
) -> DataFrame:
    # Prefix each hash with a different seed to get two independent halves of a 128-bit digest.
    digest = struct(
        *(xxhash64(lit(half), "vector").alias(half) for half in ("high", "low"))
    )
    hashed_df = usable.withColumn("digest", digest).dropDuplicates(["key"])
    hashed_df = add_salt(materialize(hashed_df), "key")
    distinct_df = hashed_df.groupBy("digest").agg(
        expr("any_value(vector) AS vector"), expr("count(*) AS copies"), salt_bitmask()
    )
    distinct_df = materialize(
        distinct_df.withColumn("item", monotonically_increasing_id())
    )

    width_expr = ceil(size("vector") / WIDTH_STEP) * WIDTH_STEP
    n_filters_expr = greatest(floor(count("*") / bucket_vectors), lit(MIN_FILTERS))
    designs = {
        padded_width: design_filters(
            padded_width, filter_count, threshold, recall, seed
        )
        for padded_width, filter_count in distinct_df.groupBy(width_expr)
        .agg(n_filters_expr)
        .collect()
    }
    vectors_df = distinct_df.select("item", "copies", "vector")
    schema = vectors_df.withColumn("buckets", lit(None).cast("array<long>")).schema
    items_df = materialize(
        vectors_df.mapInArrow(partial(_with_buckets, designs), schema)
    )

    edges_df = materialize(_edge_counts(items_df, threshold))
    degrees_df = edges_df.groupBy(col("a").alias("item")).agg(
        F.sum("n_links").alias("n_links")
    )
    components_df = connected_components(edges_df.select("a", "b")).toDF(
        "item", "leader"
    )
    clustered_df = distinct_df.join(
        degrees_df.join(components_df, "item"), "item", "left"
    ).selectExpr(
        "digest",
        "salts",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
        "coalesce(leader, item) AS group",
    )
    linked_df = join_salted_aggregates(
        hashed_df.drop("vector"), clustered_df.where("n_links > 0"), "digest"
    )
    with_representative_df = with_first_of_group(linked_df, col("key"))
    return with_representative_df.select("key", "n_links", "first.id", "is_first")


def link_similar_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    bucket_vectors: int = 32,
    seed: int = 0,
) -> DataFrame:
    """Link rows whose ``embedding`` vectors have a cosine similarity of at least ``threshold``.

    Similarities are computed exactly, in double precision, so there are no false positives. A pair
    at the threshold is found with probability ``recall``, more similar pairs with higher
    probability, and identical vectors always. The filter count scales with the number of vectors,
    keeping about ``bucket_vectors`` unrelated vectors per bucket without affecting recall.

    Returns ``vectors_df`` with ``n_links`` (the number of other rows directly linked),
    ``component_id`` (the smallest ``vec_id`` in the row's connected component, including its own)
    and ``kept`` (true only for that representative row).

    Vectors that are null, empty or all zeros, or contain null or non-finite values, are never
    linked; nor are vectors of different dimensions. Rows are deduplicated on id and vector.
    Different vectors with the same id remain separate rows, in an arbitrary but deterministic
    order; null ids sort last. Empty input yields an empty result.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    key = row_key("vec_id", "embedding", array_size("embedding"))
    keyed_df = vectors_df.select(key.alias("key"), col("embedding").alias("vector"))
    clusters_df = _cluster_similar_rows(
        keyed_df.where(IS_VALID_VECTOR), threshold, recall, bucket_vectors, seed
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "n_links": coalesce(result["n_links"], lit(0)),
            "component_id": coalesce(result["id"], "vec_id"),
            "kept": coalesce(result["is_first"], lit(True)),
        }

    return join_results(vectors_df, key, clusters_df, build_output_columns, once=True)
