"""Detect short benchmark items in long documents, using only DataFrame functions.

An item has leaked into a document if the document contains at least a given fraction of the item's word
shingles (containment). The Jaccard similarity implied by that containment shrinks as the document grows, so no
single MinHash length suits all pairs. Following LSH Ensemble (Zhu et al., VLDB 2016), documents and items are
partitioned by size, and each pair of partitions uses the signature depth required by its worst case.
Signatures are bottom-k MinHashes (the k smallest shingle hashes), so one sort yields every depth.
Candidate pairs are then verified against the actual shingles.
"""

import json
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    floor,
    from_json,
    greatest,
    least,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from ratewright.llm.bloom import bloom_filter_join, maybe_among
from ratewright.llm.columns import let, row_key, text_or_empty, unique_column_name
from ratewright.operators.lookup import lookup
from ratewright.storage.scratch import materialize, scratch_scope

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MISS_RATE = 1e-6
WORD = r"[\p{L}\p{M}\p{N}]+"

# Partition p holds the sets with size in [GROWTH**p, GROWTH**(p + 1)). The last partition ends at 2**31.
GROWTH = 2**0.25
PARTITIONS = 124
# Shingles shared by more than this many items are boilerplate and do little to identify any single item.
STOCK_PHRASE_ITEMS = 8
# Broadcast the index if it has at most this many fixed-width rows. Otherwise, broadcast only a Bloom filter.
MAX_BROADCAST_HASHES = 2_000_000


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Return one row per document and leaked item: doc_id, item_id, n_shared, n_shingles, containment, is_short.

    `docs` needs doc_id and text, and `items` needs item_id and text; other columns are ignored. Words are
    lowercased runs of letters and digits. An item shorter than a shingle matches where all its words appear
    consecutively. Such matches can occur by chance, so they are flagged with `is_short`.

    Texts are never truncated. Null texts and texts without words match nothing, duplicate rows are reported
    once, null ids are reported as null, and empty input returns no rows. The threshold is inclusive, and a pair
    exactly at the threshold is missed with probability at most `miss_rate`.
    """
    leaks = _compute_leaks(docs, items, min_containment, shingle_words, miss_rate)
    containment = (col("n_shared") / col("n_shingles")).alias("containment")
    return leaks.select(
        "row.doc_id", "item_id", "n_shared", "n_shingles", containment, "is_short"
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
    miss_rate: float = MISS_RATE,
    drop_for_short_items: bool = False,
) -> DataFrame:
    """Drop the rows of `docs` in which `find_leaks` detects a leak, preserving all columns.

    Short answers such as "Yes" appear throughout any corpus, so items shorter than a shingle are ignored unless
    `drop_for_short_items` is set.
    """
    join_key = unique_column_name(docs, "leaked_row")
    eligible_items = (
        items
        if drop_for_short_items
        else items.filter(F.size(_words()) >= shingle_words)
    )
    leaked_keys = _compute_leaks(
        docs, eligible_items, min_containment, shingle_words, miss_rate
    ).select(col("row").alias(join_key))
    return (
        docs.withColumn(join_key, row_key())
        .join(leaked_keys, join_key, "left_anti")
        .drop(join_key)
    )


def signature_depth(
    doc_partition: int, item_partition: int, min_containment: float, miss_rate: float
) -> int:
    """Return how many of a document's smallest hashes must be looked up to find the items in a partition.

    The k smallest of n hashes miss all s shared hashes with probability at most (1 - k/n)**s. The worst
    case pairs the largest document in `doc_partition` with the smallest item in `item_partition`.
    """
    max_doc_size = GROWTH ** (doc_partition + 1)
    min_shared = max(1.0, min_containment * GROWTH**item_partition)
    return min(math.ceil(max_doc_size * (1 - miss_rate ** (1 / min_shared))), 2**31 - 2)


def _compute_leaks(
    docs: DataFrame,
    items: DataFrame,
    min_containment: float,
    shingle_words: int,
    miss_rate: float,
) -> DataFrame:
    if not (0 < min_containment <= 1 and 0 < miss_rate < 1 and shingle_words >= 1):
        raise ValueError(
            "min_containment and miss_rate must be shares, and shingle_words positive"
        )
    threshold = Fraction(str(min_containment))
    texts = docs.select(row_key().alias("row"), "text")
    with scratch_scope() as keep_result:
        shingled_items = materialize(_shingle_items(items, shingle_words))
        index = materialize(_build_item_index(shingled_items, threshold))
        candidates = materialize(_candidates(texts, index, min_containment, miss_rate))
        return keep_result(
            _count_shared_shingles(texts, shingled_items, candidates)
            .groupBy(
                "row",
                "item.item_id",
                "n_shingles",
                (col("width") < shingle_words).alias("is_short"),
            )
            .agg(F.max("n_shared").alias("n_shared"))
            .filter(
                col("n_shared") * float(threshold.denominator)
                >= col("n_shingles") * float(threshold.numerator)
            )
        )


def _shingle_items(items: DataFrame, shingle_words: int) -> DataFrame:
    words, width = col("words"), col("width")
    return (
        items.select(
            struct("item_id", xxhash64("text").alias("text_hash")).alias("item"),
            _words().alias("words"),
        )
        .filter(F.size(words) > 0)
        .distinct()
        .withColumn("width", least(F.size(words), lit(shingle_words)))
        .select(
            "item",
            "width",
            _shingles(words, width).alias("shingles"),
            _shingle_hashes(words, width).alias("hashes"),
        )
    )


def _build_item_index(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index of item shingle hashes: (item, width, item_partition, hash).

    Boilerplate, such as a question template, would pair every item that uses it with every document that
    contains it. Each item therefore excludes its boilerplate hashes, most frequent first, but always fewer than
    a leak must share. Its partition is based on the number of shared hashes guaranteed to remain, which
    preserves the miss rate.
    """
    hashes = items.select("item", explode("hashes").alias("hash"))
    boilerplate = materialize(
        hashes.groupBy("hash").count().filter(col("count") > STOCK_PHRASE_ITEMS)
    )
    hashes_by_frequency = sort_array(collect_list(struct("count", "hash")), asc=False)[
        "hash"
    ]
    item_boilerplate = (
        lookup(hashes, boilerplate, "hash", "inner")
        .groupBy("item")
        .agg(hashes_by_frequency.alias("stock"))
    )

    min_shared = ceil(
        F.size("hashes") * float(threshold.numerator) / float(threshold.denominator)
    ).cast("int")
    excluded_hashes = F.slice(
        coalesce("stock", array().cast("array<bigint>")), 1, min_shared - 1
    )
    return items.join(item_boilerplate, "item", "left").select(
        "item",
        "width",
        _size_partition(
            (min_shared - F.size(excluded_hashes)) / float(threshold)
        ).alias("item_partition"),
        explode(array_except("hashes", excluded_hashes)).alias("hash"),
    )


def _candidates(
    texts: DataFrame, index: DataFrame, min_containment: float, miss_rate: float
) -> DataFrame:
    """Return the distinct (row, item) pairs that share a hash within the signature depth for their size partitions."""
    widths, partitions, n_hashes = index.agg(
        collect_set("width"), collect_set("item_partition"), count("*")
    ).first()
    if not widths:
        return index.select(
            "item", lit(None).cast(texts.schema["row"].dataType).alias("row")
        )
    depth_table = [
        [
            signature_depth(doc_part, item_part, min_containment, miss_rate)
            for item_part in range(max(partitions) + 1)
        ]
        for doc_part in range(PARTITIONS)
    ]
    depths = from_json(lit(json.dumps(depth_table)), "array<array<int>>")[
        col("doc_partition")
    ]

    hashes = let(
        _words(),
        lambda words: concat(
            *[_shingle_hashes(words, lit(width)) for width in sorted(widths)]
        ),
    )
    signature = F.slice("hashes", 1, depths[min(partitions)])
    signatures = (
        texts.select("row", sort_array(hashes).alias("hashes"))
        .withColumn("doc_partition", _size_partition(F.size("hashes")))
        .select("row", "doc_partition", posexplode(signature).alias("rank", "hash"))
    )
    if n_hashes <= MAX_BROADCAST_HASHES:
        collisions = signatures.join(broadcast(index), "hash")
    else:
        collisions = lookup(
            materialize(maybe_among(signatures, index, col("hash"))),
            index,
            "hash",
            "inner",
        )
    return (
        collisions.filter(col("rank") < depths[col("item_partition")])
        .select("row", "item")
        .distinct()
    )


def _count_shared_shingles(
    texts: DataFrame, items: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Compute `n_shared` and `n_shingles` per candidate pair. Each text is shingled once per width, not per item."""
    group_cols = ["row", "item", "width", "n_shingles"]
    candidate_items = materialize(
        lookup(candidates, items.select("item", "width", "shingles"), "item", "inner")
    )
    item_shingles = candidate_items.withColumn(
        "n_shingles", F.size("shingles").cast("bigint")
    ).select(*group_cols, explode("shingles").alias("shingle"))
    doc_shingles = bloom_filter_join(
        texts, materialize(candidate_items.select("row", "width").distinct()), "row"
    ).select(
        "row",
        explode(let(_words(), lambda words: _shingles(words, col("width")))).alias(
            "shingle"
        ),
    )
    shared_shingles = item_shingles.join(
        maybe_among(doc_shingles, item_shingles, xxhash64("shingle")),
        ["row", "shingle"],
        "left_semi",
    )
    return shared_shingles.groupBy(group_cols).agg(count("*").alias("n_shared"))


def _words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(WORD), 0)


def _shingle_starts(words: Column, width: Column) -> Column:
    """Return the shingle start positions. A text shorter than `width` yields one shingle with all its words."""
    return sequence(lit(1), greatest(F.size(words) - width + 1, lit(1)))


def _shingles(words: Column, width: Column) -> Column:
    return array_distinct(
        transform(
            _shingle_starts(words, width),
            lambda pos: array_join(F.slice(words, pos, width), " "),
        )
    )


def _shingle_hashes(words: Column, width: Column) -> Column:
    return array_distinct(
        transform(
            _shingle_starts(words, width),
            lambda pos: xxhash64(F.slice(words, pos, width)),
        )
    )


def _size_partition(size: Column) -> Column:
    return coalesce(floor(log(GROWTH, size)).cast("int"), lit(0))
