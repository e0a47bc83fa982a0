"""Group near-duplicate documents using MinHash LSH, an odd-sketch prefilter and exact Jaccard verification.

The pairs in an LSH bucket are never fully enumerated. Identical shingle sets are deduplicated first. Each bucket
member is then compared with a single pivot, which connects a cluster of near duplicates in linear time. Only buckets
that still contain multiple components are searched further, in bounded tiles and only across components. The
result is equivalent to verifying every pair that shares a band.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
    zip_with,
)

from ratewright.llm.columns import deduplicate_by_key, text_or_empty, unique_column_name
from ratewright.llm.components import LINKS, connected_components, contract
from ratewright.llm.odd_sketches import FINGERPRINT_SCHEMA, Sketcher
from ratewright.llm.tiles import TILE_COLUMNS, Tile, cut_into_tiles, map_tiles
from ratewright.llm.words import hash_strings, slice_text_batches
from ratewright.operators.lookup import lookup
from ratewright.storage.scratch import materialize, scratch_scope

# Powers of two keep floating-point sums of `block_share` exact, so a retried task produces the same tiles.
SKETCHES_PER_BLOCK = 2**9
TEXT_BYTES_PER_BLOCK = 2**21
PAIRS_PER_STRIP = 2**16
MEMBERS_PER_LANE = 64
SUSPECT_COLUMNS = ["pivot", "doc_id", "component", *TILE_COLUMNS]


def near_duplicate_groups(
    docs: DataFrame, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Return one row per ID in `docs` (doc_id, text), with doc_id, n_shingles, component_id and kept.

    `component_id` is the smallest ID in a connected component of near duplicates, and `kept` flags that document.
    Null or blank texts have no shingles and never match. Rows with the same ID are treated as one document, which
    can match through any of their texts. Rows with a null ID are dropped, other columns are ignored, and empty
    input returns no rows. Texts are compared in full regardless of length, and the similarity threshold is
    inclusive.
    """
    texts = docs.filter(isnotnull("doc_id")).select(
        docs["doc_id"].cast("bigint"),
        xxhash64("text").alias("text_hash"),
        text_or_empty().alias("text"),
    )
    with scratch_scope() as keep_result:
        fingerprints = materialize(_compute_fingerprints(texts, sketcher))
        first = F.min(
            struct("doc_id", "text_hash", "n_shingles", "bands", "sketch")
        ).alias("first")
        sets = materialize(
            fingerprints.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(first)
            .select("digest", "first.*")
        )
        rows = lookup(
            fingerprints.select("doc_id", "n_shingles", "digest"),
            _find_components(texts, sets, sketcher),
            "digest",
        )
        groups = keep_result(
            _merge_duplicate_ids(
                rows.withColumn("component_id", coalesce("component", "doc_id"))
            )
        )
        return groups.selectExpr(
            "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
        )


def drop_near_duplicates(docs: DataFrame, sketcher: Sketcher = Sketcher()) -> DataFrame:
    """Keep one row per group from `near_duplicate_groups`, plus all rows with a null ID. Preserves all columns."""
    kept_id_col = unique_column_name(docs, "kept_id")
    kept_ids = (
        near_duplicate_groups(docs, sketcher)
        .filter("kept")
        .select(col("doc_id").alias(kept_id_col))
    )
    kept_docs = docs.join(
        kept_ids, docs["doc_id"] == kept_ids[kept_id_col], "left_semi"
    )
    return deduplicate_by_key(kept_docs, ["doc_id"], xxhash64("text")).unionByName(
        docs.filter(isnull("doc_id"))
    )


def _compute_fingerprints(texts: DataFrame, sketcher: Sketcher) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            key_columns = {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"]}
            yield pa.record_batch(key_columns | sketcher.fingerprints(batch["text"]))

    return texts.mapInArrow(
        fingerprint_batches, f"doc_id bigint, text_hash bigint, {FINGERPRINT_SCHEMA}"
    )


def _find_components(
    texts: DataFrame, sets: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Return the `component` of each distinct shingle set, keyed by `digest`."""
    candidates = materialize(_bucket_members(texts, sets))
    components = connected_components(_find_pivot_links(candidates, sketcher)).toDF(
        "doc_id", "component"
    )
    merges = connected_components(
        _find_remaining_links(candidates, components, sketcher)
    ).toDF("component", "merged_into")
    merged = lookup(
        _assign_components(sets.select("digest", "doc_id"), components),
        merges,
        "component",
        like=components,
    )
    return merged.select(
        "digest", coalesce("merged_into", "component").alias("component")
    )


def _assign_components(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "doc_id", "left").withColumn(
        "component", coalesce("component", "doc_id")
    )


def _bucket_members(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the shingle sets that share a band with another set, with their text and per-band bucket `pivots`.

    `lanes` holds the salt count for each pivot: the number of tasks used for the largest bucket shared with it.
    """
    doc_bands = sets.select("doc_id", explode("bands").alias("band"))
    shared_bands = (
        doc_bands.groupBy("band")
        .agg(F.min("doc_id").alias("pivot"), count("*").alias("size"))
        .filter("size > 1")
    )
    bucket = struct("pivot", ceil(col("size") / MEMBERS_PER_LANE).alias("n_lanes"))
    bucket_map = map_from_entries(collect_set(struct("band", bucket))).alias("buckets")
    lanes_expr = """transform(array_distinct(map_values(buckets).pivot),
        pivot -> array_max(filter(map_values(buckets), bucket -> bucket.pivot = pivot)))"""
    members = materialize(
        sets.join(
            lookup(doc_bands, shared_bands, "band", "inner")
            .groupBy("doc_id")
            .agg(bucket_map),
            "doc_id",
        )
        .withColumn(
            "pivots",
            expr("transform(bands, band -> coalesce(buckets[band].pivot, doc_id))"),
        )
        .withColumn("lanes", expr(lanes_expr))
        .drop("digest", "buckets")
    )
    join_keys = ["doc_id", "text_hash"]
    block_share = greatest(
        lit(1 / SKETCHES_PER_BLOCK), octet_length("text") / TEXT_BYTES_PER_BLOCK
    )
    with_texts = deduplicate_by_key(
        members.join(texts, join_keys), join_keys, col("n_shingles")
    )
    return with_texts.withColumn("block_share", least(block_share, lit(1.0))).drop(
        "text_hash"
    )


def _explode_pivots(members: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` once per document and `pivot`, with a `lane` salt for joining to that pivot."""
    exploded = members.select("doc_id", *columns, inline("lanes")).filter(
        "pivot != doc_id"
    )
    return exploded.withColumn("lane", pmod(xxhash64("doc_id"), "n_lanes"))


def _salted_join(members: DataFrame, pivots: DataFrame) -> DataFrame:
    """Join to a table with one row per `pivot`, replicating each of its rows across `n_lanes` salt values."""
    replicated = pivots.withColumn(
        "lane", explode(sequence(lit(0), col("n_lanes") - 1))
    ).drop("n_lanes")
    return members.join(replicated, ["pivot", "lane"])


def _find_pivot_links(candidates: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Return the verified links between documents and the pivot (smallest ID) of each of their buckets.

    Texts are joined only for pairs that pass the prefilter, and a pivot's text is shuffled once per salt value.
    """

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle_set = lru_cache(maxsize=8)(sketcher.shingle_set)
        for batch in slice_text_batches(batches):
            pairs = zip(
                batch["text"].to_pylist(), batch["pivot_text"].to_pylist(), strict=True
            )
            is_similar = [
                sketcher.similar(shingle_set(text), shingle_set(pivot_text))
                for text, pivot_text in pairs
            ]
            yield pa.record_batch(
                {"node": batch["doc_id"], "parent": batch["pivot"]}
            ).filter(pa.array(is_similar))

    pivots = candidates.select("*", inline("lanes")).filter("pivot = doc_id")
    sketches, texts = (
        pivots.selectExpr("pivot", "n_lanes", f"{name} AS pivot_{name}")
        for name in ("sketch", "text")
    )
    xor_bit_counts = zip_with(
        "sketch", "pivot_sketch", lambda left, right: bit_count(left.bitwiseXOR(right))
    )
    prefiltered = (
        _salted_join(_explode_pivots(candidates, "sketch"), sketches)
        .filter(
            aggregate(xor_bit_counts, lit(0), lambda acc, x: acc + x)
            <= sketcher.max_odd_bits
        )
        .join(candidates.select("doc_id", "text"), "doc_id")
    )
    return (
        _salted_join(prefiltered, texts)
        .select("doc_id", "pivot", "text", "pivot_text")
        .mapInArrow(lambda batches: contract(verify_pairs(batches)), LINKS)
    )


def _find_remaining_links(
    candidates: DataFrame, components: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Return enough verified links to merge all components that have a similar pair of non-pivot bucket members.

    Buckets with the same pivot contain mostly the same documents, so they are searched as one group. Each tile
    is processed twice: first with the sketches of all rows, then with the texts of those that pass the prefilter.
    """
    labeled = _assign_components(candidates, components)
    members = _explode_pivots(labeled, "component", "block_share")
    groups = materialize(_find_multi_component_pivots(members))
    # The tile count grows quadratically with the data outside a group's largest component.
    large_groups = groups.filter("blocks - largest.blocks > 1")
    if not large_groups.isEmpty():
        large_group_docs = labeled.join(
            _salted_join(members, large_groups), "doc_id", "left_semi"
        )
        members = members.join(
            materialize(_find_isolated_docs(large_group_docs, sketcher)),
            "doc_id",
            "left",
        )
        pruned = _salted_join(members, groups).filter(
            "is_loner IS NULL OR blocks - largest.blocks <= 1"
        )
        members = materialize(pruned.drop("is_loner", "blocks", "largest"))
        groups = _find_multi_component_pivots(members)

    rows = (
        _salted_join(members, groups)
        .join(candidates.drop("text", "lanes"), "doc_id")
        .drop("block_share")
    )
    in_largest_component = col("component") == col("largest.component")
    tiled = cut_into_tiles(
        rows, "doc_id", col("blocks"), in_largest_component, col("largest.blocks")
    )

    prefilter_schema = ", ".join(f"{name} bigint" for name in SUSPECT_COLUMNS)
    prefiltered = map_tiles(
        tiled, ["pivot"], "doc_id", partial(_prefilter_tile, sketcher), prefilter_schema
    )
    with_texts = prefiltered.join(candidates.drop("lanes"), "doc_id")
    return map_tiles(
        with_texts, ["pivot"], "doc_id", partial(_verify_tile, sketcher), LINKS
    )


def _find_multi_component_pivots(members: DataFrame) -> DataFrame:
    """Return pivots whose members span multiple components, with their total `blocks` and `largest` component."""
    aggregations = F.sum("block_share").alias("blocks"), F.max("n_lanes").alias(
        "n_lanes"
    )
    return (
        members.groupBy("pivot", "component")
        .agg(*aggregations)
        .withColumn("block_share", col("blocks"))
        .groupBy("pivot")
        .agg(F.max(struct("blocks", "component")).alias("largest"), *aggregations)
        .filter("largest.blocks < blocks")
    )


def _find_isolated_docs(docs: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Return documents that share too few shingles with all other components combined to match any of their texts.

    Pages generated from one template can fill a bucket without being duplicates. This prunes them in linear time.
    A hash collision can only prevent a document from being pruned.
    """

    def hash_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = pa.array(
                map(sketcher.shingle_set, batch["text"].to_pylist()),
                pa.list_(pa.binary()),
            )
            hashes = pa.ListArray.from_arrays(
                sets.offsets, hash_strings(sets.values).view(np.int64)
            )
            yield batch.drop_columns("text").append_column("shingles", hashes)

    schema = "doc_id bigint, component bigint, shingles array<bigint>"
    sets = materialize(
        docs.select("doc_id", "component", "text").mapInArrow(hash_shingles, schema)
    )
    shingles = sets.select("doc_id", "component", explode("shingles").alias("shingle"))
    shared = (
        shingles.groupBy("shingle")
        .agg((F.min("component") < F.max("component")).alias("shared"))
        .filter("shared")
    )
    threshold = Fraction(str(sketcher.threshold))
    is_isolated = count("shared") * float(threshold.denominator) < count("*") * float(
        threshold.numerator
    )
    return (
        lookup(shingles, shared, "shingle")
        .groupBy("doc_id")
        .agg(is_isolated.alias("is_loner"))
        .filter("is_loner")
    )


def _iter_candidate_pairs(
    sketcher: Sketcher, tile: Tile, components: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield arrays of row pairs from different `components` that pass the odd-sketch prefilter, most similar first.

    Each pair is handled only under the pivot of its first shared band.
    """
    sketches = tile.matrix("sketch").view(np.uint64)
    bands = tile.matrix("bands")
    sizes = tile.rows["n_shingles"].to_numpy()
    is_current_pivot = tile.matrix("pivots") == tile.rows["pivot"][0].as_py()
    for strip, pair_mask in tile.strips(PAIRS_PER_STRIP):
        pairs = np.argwhere(
            pair_mask & (components[strip, None] != components[tile.targets])
        )
        pairs += (strip.start, tile.targets.start)
        odd_bits = np.bitwise_count(sketches[pairs[:, 0]] ^ sketches[pairs[:, 1]]).sum(
            axis=1
        )
        passing = np.flatnonzero(odd_bits <= sketcher.max_odd_bits)
        pairs = pairs[passing[np.argsort(odd_bits[passing], kind="stable")]]
        band_matches = bands[pairs[:, 0]] == bands[pairs[:, 1]]
        size_mask = sizes[pairs].min(axis=1) + 1 > sketcher.threshold * sizes[
            pairs
        ].max(axis=1)
        yield pairs[
            size_mask
            & band_matches.any(axis=1)
            & is_current_pivot[pairs[:, 0], band_matches.argmax(axis=1)]
        ]


def _prefilter_tile(sketcher: Sketcher, tile: Tile) -> pa.Table:
    """Return the rows that belong to a candidate pair and therefore need their texts for verification."""
    is_candidate = np.zeros(tile.rows.num_rows, bool)
    for pairs in _iter_candidate_pairs(
        sketcher, tile, tile.rows["component"].to_numpy()
    ):
        is_candidate[pairs] = True
    return tile.rows.select(SUSPECT_COLUMNS).filter(is_candidate)


def _verify_tile(sketcher: Sketcher, tile: Tile) -> pa.Table:
    """Return a spanning forest of the verified pairs, skipping pairs that are already connected."""
    components = tile.rows["component"].to_numpy().copy()
    shingle_set = cache(
        lambda row: sketcher.shingle_set(tile.rows["text"][row].as_py())
    )
    links = []
    for pairs in _iter_candidate_pairs(sketcher, tile, components):
        for left, right in pairs.tolist():
            if components[left] != components[right] and sketcher.similar(
                shingle_set(left), shingle_set(right)
            ):
                links.append((components[left], components[right]))
                components[components == components[left]] = components[right]
    nodes, parents = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"node": nodes, "parent": parents})


def _merge_duplicate_ids(df: DataFrame) -> DataFrame:
    """Merge rows with the same `doc_id`, along with the components their texts belong to."""
    merged = materialize(
        df.groupBy("doc_id").agg(
            F.max("n_shingles").alias("n_shingles"),
            F.min("component_id").alias("component_id"),
            F.max("component_id").alias("other_component"),
        )
    )
    if merged.filter("component_id < other_component").isEmpty():
        return merged
    components = connected_components(df.select("doc_id", "component_id")).toDF(
        "doc_id", "parent"
    )
    return merged.join(components, "doc_id", "left").withColumn(
        "component_id", coalesce("parent", "doc_id")
    )
