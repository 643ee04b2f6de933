"""Clusters exact and near-duplicate documents using Order MinHash and banded alignment.

Texts that match on any sketch band share an LSH bucket. Buckets with the same minimum id overlap
heavily and are merged. The resulting equivalence classes are the same as if every pair in every
bucket were verified, but those pairs are never enumerated:

1. Exact duplicates are collapsed to one representative text.
2. Each bucket is hash-partitioned into blocks, which are compared in bounded-size `tiles`. Most
   buckets fit in one block.
3. One edge is enough to merge two classes, so each text in a large bucket is first compared with only
   a few blocks. This connects a large group of near duplicates in linear time, after which its blocks
   need no pairwise comparison. Later passes raise the block limit until all buckets are resolved.
4. A shared passage can fill a bucket with otherwise dissimilar texts. A linear-time shingle count
   prunes the texts that have too many unique shingles to be a near duplicate of any other.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmatch.llm import order_minhash, tiles
from reelmatch.llm.arrays import label_connected_components
from reelmatch.llm.chunks import chunked_udf
from reelmatch.llm.columns import sanitize_text, expand_struct
from reelmatch.llm.order_minhash import NearDuplicateRule
from reelmatch.operators.graph import component_roots
from reelmatch.operators.keyed import lookup_join, bloom_prefilter
from reelmatch.scratch import keeps_only_result, materialize

# Target rows per block. A long text counts as one row per `BYTES_PER_ROW` bytes.
TILE_ROWS = 2_048
BYTES_PER_ROW = 2_048
LINKS_PER_TASK = 1_000_000

# Number of blocks each text is compared with in the first pass, and its growth factor per pass.
FIRST_BLOCKS = 4
GROWTH = 32


@keeps_only_result
def near_duplicate_classes(
    documents: DataFrame,
    rule: NearDuplicateRule = NearDuplicateRule(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Map each `doc_id` to a `class_id`: the minimum id in its connected component of near duplicates.

    Null and blank texts are duplicates of each other. Rows that share an id are treated as one
    document, which can match on any of its texts. Rows with a null id are excluded.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("node"), sanitize_text().alias("text")
    )
    texts = texts.where(F.col("node").isNotNull())
    sketch = chunked_udf(rule.sketches, "digest binary, bands array<long>")("text")
    sketches = materialize(expand_struct(texts, sketch).drop("text"))

    by_digest = sketches.groupBy("digest")
    representatives = materialize(
        by_digest.agg(F.min("node").alias("target"), F.first("bands").alias("bands"))
    )
    exact_links = lookup_join(
        sketches, representatives, "digest", "inner", spread_by="node"
    ).select("node", "target")
    collisions = _find_bucket_collisions(representatives)
    candidates = _get_candidate_texts(texts, collisions)
    weighted_members = collisions.join(
        candidates.groupBy("node").agg(F.sum("weight").alias("weight")), "node"
    )

    roots = materialize(exact_links.where("node != target").toDF("node", "root"))
    members = _get_mixed_bucket_members(weighted_members, roots.limit(0), tile_rows)
    block_limit = FIRST_BLOCKS
    while True:
        roots = _find_component_roots(
            _links_in_tiles(members, candidates, rule, block_limit).union(roots)
        )
        if (pending := members.where(F.col("blocks") > block_limit)).isEmpty():
            break
        members = _drop_isolated_members(
            _get_mixed_bucket_members(pending, roots, tile_rows),
            roots,
            candidates,
            rule,
            tile_rows,
        )
        block_limit *= GROWTH

    node_roots = sketches.select("node").distinct().join(roots, "node", "left")
    return node_roots.select(
        F.col("node").alias("doc_id"), F.coalesce("root", "node").alias("class_id")
    )


def drop_near_duplicates(
    documents: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Keep one unmodified row for the minimum `doc_id` in each of the `near_duplicate_classes`.

    Rows with a null id belong to no class and are all kept. Only rows whose id has a row to drop
    are shuffled, along with a few Bloom filter false positives.
    """
    drop_ids = (
        near_duplicate_classes(documents, rule)
        .where(F.col("doc_id") != F.col("class_id"))
        .select("doc_id")
    )
    rows = documents.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("variant"),
        F.struct("*").alias("row"),
    )
    repeated_ids = (
        rows.groupBy("doc_id").count().where(F.col("count") > 1).select("doc_id")
    )
    dedup_ids = materialize(drop_ids.union(repeated_ids))
    deduped = (
        bloom_prefilter(rows, "doc_id", dedup_ids)
        .groupBy("doc_id")
        .agg(F.min_by("row", "variant").alias("row"))
    )
    retained_rows = deduped.join(drop_ids, "doc_id", "left_anti").select("row.*")
    unaffected_rows = bloom_prefilter(rows, "doc_id", dedup_ids, "left_anti").select(
        "row.*"
    )
    return unaffected_rows.union(retained_rows).union(documents.where("doc_id IS NULL"))


def _find_bucket_collisions(representatives: DataFrame) -> DataFrame:
    """Return (`bucket`, `node`) pairs for buckets with multiple nodes. A bucket's id is its minimum node."""
    members = representatives.select(
        F.col("target").alias("node"), F.explode("bands").alias("band")
    )
    band_buckets = (
        members.groupBy("band")
        .agg(F.when(F.count("*") > 1, F.min("node")).alias("bucket"))
        .dropna()
    )
    bucketed = lookup_join(members, band_buckets, "band", "inner", spread_by="node")
    return materialize(bucketed.select("bucket", "node").distinct())


def _get_candidate_texts(texts: DataFrame, collisions: DataFrame) -> DataFrame:
    """Return the `text` of each `node` that shares a bucket, with the `weight` used to size blocks."""
    nodes = materialize(collisions.select("node").distinct())
    candidates = bloom_prefilter(texts, "node", nodes).join(nodes, "node", "left_semi")
    deduped = candidates.withColumn("variant", F.xxhash64("text")).dropDuplicates(
        ["node", "variant"]
    )
    weight = F.floor(F.octet_length("text") / BYTES_PER_ROW) + 1
    return materialize(deduped.select("node", "text", weight.alias("weight")))


def _get_mixed_bucket_members(
    members: DataFrame, roots: DataFrame, tile_rows: int
) -> DataFrame:
    """Return the `members` of multi-class buckets, with their `class`, `block` and the bucket's total `blocks`.

    If a bucket's largest class fills at least one block, it occupies the first `core_blocks` blocks.
    """
    with_roots = members.join(roots, "node", "left")
    largest = F.max(F.struct("rows", "class"))
    labelled = materialize(
        with_roots.select(
            "bucket", "node", "weight", F.coalesce("root", "node").alias("class")
        )
    )
    core_rows = F.when(largest["rows"] >= tile_rows, largest["rows"]).otherwise(0)
    mixed_buckets = (
        labelled.groupBy("bucket", "class")
        .agg(F.sum("weight").alias("rows"))
        .groupBy("bucket")
        .agg(
            F.when(core_rows > 0, largest["class"]).alias("core"),
            F.ceil(core_rows / tile_rows).alias("core_blocks"),
            F.when(
                F.count("*") > 1, F.ceil((F.sum("rows") - core_rows) / tile_rows)
            ).alias("outer_blocks"),
        )
        .where(F.col("outer_blocks") > 0)
    )
    hashed = F.xxhash64("node")
    n_core = F.col("core_blocks")
    n_outer = F.col("outer_blocks")
    block = F.when(F.col("class") == F.col("core"), F.pmod(hashed, n_core)).otherwise(
        n_core + F.pmod(hashed, n_outer)
    )
    joined = lookup_join(labelled, mixed_buckets, "bucket", "inner", spread_by="node")
    return materialize(
        joined.withColumns({"block": block, "blocks": n_core + n_outer}).drop(
            "core", "outer_blocks"
        )
    )


def _links_in_tiles(
    members: DataFrame, involved: DataFrame, rule: NearDuplicateRule, blocks: int
) -> DataFrame:
    """Find edges by comparing each non-core block with the first `blocks` blocks, up to and including itself."""
    block = F.col("block")
    n_core = F.col("core_blocks")
    last_block = F.col("blocks") - 1
    first_partner = F.when(block < n_core, n_core).otherwise(0)
    last_partner = F.when(block < blocks, last_block).when(block >= n_core, blocks - 1)
    paired = members.join(involved, "node").withColumn(
        "other", F.explode(F.sequence(first_partner, last_partner))
    )
    pair_cols = F.greatest(block, "other").alias("asking"), F.least(
        block, "other"
    ).alias("asked")
    tiled = paired.select("bucket", *pair_cols, "block", "class", "text").repartition(
        *tiles.TILE_KEY_COLUMNS
    )
    link_fn = partial(tiles.link_classes, rule)
    return materialize(
        tiled.sortWithinPartitions(*tiles.TILE_KEY_COLUMNS).mapInArrow(
            link_fn, "node long, target long"
        )
    )


def _drop_isolated_members(
    members: DataFrame,
    roots: DataFrame,
    involved: DataFrame,
    rule: NearDuplicateRule,
    tile_rows: int,
) -> DataFrame:
    """Prune classes that cannot match any other from oversized buckets, then rerun `_get_mixed_bucket_members`."""
    is_oversized = F.col("blocks") - F.col("core_blocks") > FIRST_BLOCKS
    oversized = members.where(is_oversized)
    if oversized.isEmpty():
        return members
    isolated = _find_isolated_classes(
        involved.join(oversized.select("node", "class").distinct(), "node"), rule
    )
    linkable = lookup_join(oversized, isolated, "class", "left_anti", spread_by="node")
    return _get_mixed_bucket_members(
        members.where(~is_oversized).unionByName(linkable), roots, tile_rows
    )


def _find_isolated_classes(texts: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Return each `class` in `texts` that has too many exclusive shingles to match any other class.

    A shingle is exclusive to a class if it occurs in all of that class's texts and in no others. One
    edit changes at most n shingles of n words. Exclusivity is derived from counts, so frequent
    shingles are aggregated map-side before the shuffle and none is joined back to its texts.
    """
    shingles = F.explode(
        chunked_udf(order_minhash.counted_shingles, "array<long>")("text")
    )
    exclusive_counts = (
        texts.select("class", shingles.alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.min("class").alias("class"),
            F.max("class").alias("last_class"),
            F.count("*").alias("texts"),
        )
        .where(F.col("class") == F.col("last_class"))
        .groupBy("class", "texts")
        .agg(F.count("*").alias("own"))
    )
    word_count = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    class_stats = texts.groupBy("class").agg(
        F.count("*").alias("texts"), F.max(word_count).alias("size")
    )
    is_isolated = F.col(
        "own"
    ) > order_minhash.COUNTED_SHINGLE_WORDS * rule.edit_share * F.col("size")
    return (
        class_stats.join(exclusive_counts, ["class", "texts"])
        .where(is_isolated)
        .select("class")
    )


def _find_component_roots(links: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the minimum node of its connected component.

    Each task first contracts its own bounded partition of the edges. This reduces the number of
    global passes, and avoids them entirely when there is only one partition.
    """
    n_partitions = math.ceil(links.count() / LINKS_PER_TASK) or 1
    stars = (
        links.repartition(n_partitions)
        .mapInArrow(_contract_edges, "node long, target long")
        .where("node != target")
    )
    return (
        component_roots(stars)
        if n_partitions > 1
        else materialize(stars.toDF("node", "root"))
    )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of each connected component with a star graph."""
    edge_arrays = [
        np.column_stack([batch["node"], batch["target"]]) for batch in batches
    ]
    nodes, edges = np.unique(
        np.concatenate([np.empty((0, 2), np.int64), *edge_arrays]), return_inverse=True
    )
    yield pa.record_batch(
        {"node": nodes, "target": nodes[label_connected_components(len(nodes), edges)]}
    )
