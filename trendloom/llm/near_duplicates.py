"""Near-duplicate detection using MinHash LSH, Bayesian pruning and exact verification.

Documents with the same words collapse into one *node*. Nodes that match on a band share a *bucket*.
A group of near-duplicates produces a quadratic number of edges, but a spanning subset is enough to
connect it, so edges are found in two passes:

1. Each node is compared with the *hub* of each of its buckets: the member with the largest total
   size of shared buckets across all bands, which tends to be the group's original document.
2. In buckets that still contain multiple components, cross-component pairs are compared. Large
   buckets first go through a lossless prefix filter: similar sets must share one of their rarest
   shingles, early enough that the rest can reach the required overlap (Xiao et al., 2008).

Both passes split buckets into tiles of bounded size. Each task prunes a tile's pairs by signature
and emits only the remaining candidates, which are then verified against the full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.llm.minhash import SKETCH_TYPE, MinHash
from trendloom.llm.steps import (
    with_join_hint,
    document_key,
    map_small_groups,
    make_elementwise_udf,
    store,
    store_and_count,
    unique_column_name,
)
from trendloom.llm.texts import split_on_whitespace, text_bytes
from trendloom.operators.frames import join_skewed
from trendloom.operators.graphs import connected_components

_PAIR_BATCH_SIZE = 200_000
# Default column values for bucket members that have not been through the prefix filter.
_NO_PREFIX_FILTER_EXPRS = ("true AS is_sought", "0L AS n_rarer")


@dataclass(frozen=True)
class TilingConfig:
    """Tiling settings. A tile holds one or two blocks of about `block` nodes.

    Buckets with more than `crowd` nodes are prefix-filtered first.
    """

    block: int = 256
    crowd: int = 8


def _assign_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Split buckets into tiles that pair every `seeks` member with every `is_sought` member.

    The smaller of the two sets is the probe side. Non-probe members need not be compared with each
    other, so the cost of a bucket with few probes is linear in its size.
    """
    n_queries = F.count_if("seeks")
    n_targets = F.count_if("is_sought")
    n_probes = F.least(n_queries, n_targets)
    layouts = members.groupBy("bucket").agg(
        (n_queries <= n_targets).alias("seekers_probe"),
        n_probes.alias("n_probes"),
        F.ceil(n_probes / block_size).alias("probe_blocks"),
        F.ceil((F.count("*") - n_probes) / block_size).alias("other_blocks"),
    )
    block_expr = """
        CASE WHEN if(seekers_probe, seeks, is_sought) THEN pmod(xxhash64(node), probe_blocks)
        ELSE probe_blocks + pmod(xxhash64(node), other_blocks) END AS block
    """
    paired_block_expr = "explode(sequence(0, probe_blocks + if(block < probe_blocks, other_blocks, 0) - 1))"
    tile_expr = "xxhash64(bucket, least(block, met), greatest(block, met)) AS tile"
    return (
        join_skewed(members, layouts.filter("n_probes > 0"), ["bucket"])
        .selectExpr("*", block_expr)
        .withColumn("met", F.expr(paired_block_expr))
        .filter("block != met OR n_probes > 1")
        .selectExpr(
            tile_expr, "block", "block = met AS within", "node", "component", "n_rarer"
        )
    )


def _run_ends(is_boundary: np.ndarray) -> np.ndarray:
    """Return the exclusive end of each row's run, given a mask of rows differing from the next."""
    ends = np.append(np.flatnonzero(is_boundary) + 1, len(is_boundary) + 1)
    return np.repeat(ends, np.diff(ends, prepend=0))


def _prune_candidate_pairs(
    rows: pa.RecordBatch, minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    """Yield the cross-component pairs in each tile that pass the Bayesian test."""
    tile, block, node, component, size = (
        rows[name].to_numpy()
        for name in ("tile", "block", "node", "component", "n_shingles")
    )
    max_overlap = size - rows["n_rarer"].to_numpy()
    signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8)
    signatures = signatures.reshape(len(rows), -1)
    row_indices = np.arange(len(rows))
    is_tile_boundary = tile[1:] != tile[:-1]
    block_end = _run_ends(is_tile_boundary | (block[1:] != block[:-1]))
    first_partner = np.where(rows["within"].to_numpy(False), row_indices + 1, block_end)
    n_partners = _run_ends(is_tile_boundary) - first_partner
    for chunk in np.array_split(
        row_indices, len(row_indices) * n_partners.max() // _PAIR_BATCH_SIZE + 1
    ):
        counts = n_partners[chunk]
        a = np.repeat(chunk, counts)
        b = (
            first_partner[a]
            + np.arange(len(a))
            - np.repeat(np.cumsum(counts) - counts, counts)
        )
        can_match = minhash.is_link(
            np.minimum(max_overlap[a], max_overlap[b]), size[a], size[b]
        )
        is_candidate = can_match & (component[a] != component[b])
        a, b = a[is_candidate], b[is_candidate]
        passed = minhash.surviving(signatures, a, b)
        low, high = np.sort([node[a[passed]], node[b[passed]]], axis=0)
        yield pa.record_batch({"tile": tile[a[passed]], "a": low, "b": high})


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate pairs whose exact similarity meets the threshold.

    Rows must be sorted by tile and node, so that a node's partners precede it. Shingles are
    dictionary-encoded per tile, which keeps the sets both exact and compact.
    """
    current_tile = None
    shingle_to_id = {}
    shingle_ids_by_node = {}
    for batch in batches:
        edges = []
        columns = (batch[name].to_pylist() for name in ("tile", "node", "partners"))
        for tile, node, partners, text in zip(*columns, batch["text"]):
            if tile != current_tile:
                current_tile = tile
                shingle_to_id = {}
                shingle_ids_by_node = {}
            shingles = minhash.shingles(text.as_py())
            shingle_to_id.update(
                zip(shingles.difference(shingle_to_id), count(len(shingle_to_id)))
            )
            shingle_ids = shingle_ids_by_node[node] = np.fromiter(
                map(shingle_to_id.get, shingles), np.int32, len(shingles)
            )
            shingle_mask = np.zeros(len(shingle_to_id), bool)
            shingle_mask[shingle_ids] = True
            for partner in partners:
                other_ids = shingle_ids_by_node[partner]
                if minhash.is_link(
                    np.count_nonzero(shingle_mask[other_ids]),
                    len(shingle_ids),
                    len(other_ids),
                ):
                    edges.append({"a": partner, "b": node})
        if edges:
            yield pa.RecordBatch.from_pylist(edges)


def _find_edges(
    members: DataFrame, nodes: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Find edges `(a, b)` between members that share a tile and belong to different components."""
    with_signatures = join_skewed(
        _assign_tiles(members, block_size), nodes.drop("text"), ["node"]
    )
    prune = partial(_prune_candidate_pairs, minhash=minhash)
    candidate_pairs = map_small_groups(
        with_signatures, ["tile", "block"], prune, "tile long, a long, b long"
    )
    # Verify each pair in only one tile, and shuffle each text once per tile instead of per pair.
    endpoints = (
        candidate_pairs.groupBy("a", "b")
        .agg(F.min("tile").alias("tile"))
        .selectExpr("tile", "stack(2, b, a, a, NULL) AS (node, partner)")
    )
    adjacency = endpoints.groupBy("tile", "node").agg(
        F.collect_list("partner").alias("partners")
    )
    return (
        join_skewed(adjacency, nodes.select("node", "text"), ["node"])
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(partial(_verify_candidate_pairs, minhash=minhash), "a long, b long")
    )


def _build_hub_buckets(shared_buckets: DataFrame) -> DataFrame:
    """Build one bucket per hub, to compare the hub with every node assigned to it."""
    node_scores = shared_buckets.groupBy("node").agg(
        F.struct(F.sum("size"), "node").alias("standing"),
        F.collect_list("bucket").alias("buckets"),
    )
    members = node_scores.select(
        "node", "standing", F.explode("buckets").alias("bucket")
    )
    hubs = members.groupBy("bucket").agg(F.max("standing")["node"].alias("hub"))
    return (
        join_skewed(shared_buckets, hubs, ["bucket"])
        .filter("node != hub")
        .selectExpr("hub AS bucket", "explode(array(node, hub)) AS node")
        .distinct()
        .selectExpr(
            "*", "node AS component", "node = bucket AS seeks", *_NO_PREFIX_FILTER_EXPRS
        )
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _find_multi_component_buckets(
    entries: DataFrame, components: DataFrame
) -> DataFrame:
    """Find buckets with multiple components, flagging members outside the largest as `seeks`."""
    members = _with_component(entries, components)
    largest_components = (
        members.groupBy("bucket", "component")
        .agg(F.struct(F.count("*"), "component").alias("part"))
        .groupBy("bucket")
        .agg(F.count("*").alias("n_parts"), F.max("part")["component"].alias("largest"))
        .filter("n_parts > 1")
    )
    mixed_buckets = join_skewed(members, largest_components, ["bucket"])
    return store(
        mixed_buckets.selectExpr("* EXCEPT (largest)", "component != largest AS seeks")
    )


def _build_prefix_buckets(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Emit a `bucket` for each shingle that could be the rarest one a node shares with a match.

    In that case, the node's `n_rarer` shingles, including unique ones, cannot be in the overlap.
    """
    hash_shingles = make_elementwise_udf(
        lambda text: minhash.shingle_hashes(split_on_whitespace(text)), "array<long>"
    )
    hashed = store(
        nodes.select("node", "n_shingles", hash_shingles("text").alias("shingles"))
    )
    postings = hashed.select(
        "node", "n_shingles", F.explode("shingles").alias("bucket")
    )
    shared_shingles = postings.groupBy("bucket").count().filter("count > 1")
    prefix_length = f"size(ordered) - ({minhash.percent} * n_shingles + 99) div 100 + 1"
    return (
        join_skewed(postings, shared_shingles, ["bucket"])
        .groupBy("node", "n_shingles")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "bucket")))["bucket"].alias(
                "ordered"
            )
        )
        .selectExpr(
            "*",
            f"posexplode(slice(ordered, 1, greatest({prefix_length}, 0))) AS (i, bucket)",
        )
        .selectExpr(
            "bucket", "node", "n_shingles", "n_shingles - size(ordered) + i AS n_rarer"
        )
    )


def _apply_prefix_filter(
    nodes: DataFrame, components: DataFrame, minhash: MinHash
) -> DataFrame:
    """Bucket by prefix shingle, keeping `seeks` members and nodes small enough to match one."""
    members = _find_multi_component_buckets(
        store(_build_prefix_buckets(nodes, minhash)), components
    )
    max_overlap = "(n_shingles - n_rarer)"
    percent = minhash.percent
    max_partner_size = F.expr(
        f"max({max_overlap} * {100 + percent} div {percent} - n_shingles)"
    )
    size_limits = (
        members.filter("seeks").groupBy("bucket").agg(max_partner_size.alias("reach"))
    )
    return (
        join_skewed(members, size_limits, ["bucket"])
        .selectExpr("* EXCEPT (n_shingles, reach)", "n_shingles <= reach AS is_sought")
        .filter("seeks OR is_sought")
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, minhash: MinHash, tiling: TilingConfig
) -> DataFrame:
    """Return the connected `component` of each `node` that has at least one edge."""
    banded = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = (
        banded.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    shared_buckets = store(join_skewed(banded, bucket_sizes, ["bucket"]))
    node_docs = with_join_hint(
        nodes.join(shared_buckets.select("node").distinct(), "node")["node", "document"]
    )
    node_texts = (
        texts.join(node_docs, "document")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    candidates = store(
        node_texts.join(nodes.select("node", "n_shingles", "signature"), "node")
    )
    find_edges = partial(
        _find_edges, nodes=candidates, minhash=minhash, block_size=tiling.block
    )

    components = store(
        connected_components(find_edges(store(_build_hub_buckets(shared_buckets))))
    )
    mixed_buckets = _find_multi_component_buckets(shared_buckets, components)
    is_large = F.col("size") > tiling.crowd
    large_bucket_nodes = candidates.join(
        mixed_buckets.filter(is_large).select("node").distinct(), "node"
    )
    members = mixed_buckets.filter(~is_large).selectExpr(
        "* EXCEPT (size)", *_NO_PREFIX_FILTER_EXPRS
    )
    members = store(
        members.unionByName(
            _apply_prefix_filter(large_bucket_nodes, components, minhash)
        )
    )
    cross_edges, n_cross_edges = store_and_count(find_edges(members))
    if not n_cross_edges:
        return components
    return connected_components(
        cross_edges.union(components.select("component", "node"))
    )


def _assign_duplicate_groups(
    docs: DataFrame, minhash: MinHash, tiling: TilingConfig
) -> DataFrame:
    """Return each row's `document` key, `n_shingles` and its group's canonical key (`first`)."""
    texts = docs.select(document_key().alias("document"), text_bytes().alias("text"))
    sketch = make_elementwise_udf(minhash.sketch, SKETCH_TYPE)("text").alias("sketch")
    sketches = store(texts.select("document", sketch).select("document", "sketch.*"))
    canonical_key = F.min(F.struct(F.col("document.id").isNull(), "document"))[
        "document"
    ]
    sketch_aggs = [
        F.first(name).alias(name) for name in ("n_shingles", "signature", "buckets")
    ]
    nodes = store(
        sketches.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(canonical_key.alias("document"), *sketch_aggs)
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = _find_components(nodes, texts, minhash, tiling)
    labeled_nodes = _with_component(
        nodes.select("node", "digest", "document"), components
    )
    canonical_docs = labeled_nodes.groupBy("component").agg(
        canonical_key.alias("first")
    )
    canonical_by_digest = join_skewed(
        labeled_nodes, canonical_docs, ["component"]
    ).select("digest", "first")
    return join_skewed(sketches, canonical_by_digest, ["digest"], "left").select(
        "document", "n_shingles", F.coalesce("first", "document").alias("first")
    )


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each input row.

    Each group is a connected component of the similarity graph, identified by its smallest id; that
    document is kept. Null texts and texts without words match nothing. Null ids sort last. Rows
    with the same id but different texts are distinct documents; exact duplicate rows get the same
    result.
    """
    return _assign_duplicate_groups(docs, minhash, tiling).selectExpr(
        "document.id AS doc_id",
        "n_shingles",
        "first.id AS component_id",
        "document = first AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Deduplicate `docs` to one canonical row per component, preserving all columns."""
    key_col = unique_column_name(docs, "document")
    keyed = docs.withColumn(key_col, document_key())
    outcomes = _assign_duplicate_groups(docs, minhash, tiling).groupBy(
        F.col("document").alias(key_col)
    )
    outcomes = outcomes.agg(
        F.expr("bool_or(document = first) AS kept"), F.expr("count(*) AS n")
    )
    duplicate_keys, n_repeated = store_and_count(
        outcomes.filter("NOT kept OR n > 1"), F.col("kept")
    )
    deduplicated = keyed.join(
        with_join_hint(duplicate_keys.select(key_col)), key_col, "left_anti"
    )
    if n_repeated:
        # Only exact duplicate rows, which no key can distinguish, need the dropDuplicates shuffle.
        exact_duplicates = keyed.join(
            with_join_hint(duplicate_keys.filter("kept").select(key_col)),
            key_col,
            "left_semi",
        )
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates([key_col]))
    return deduplicated.drop(key_col)
