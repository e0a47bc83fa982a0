import random
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from ratewright.llm.queries import document_shards
from ratewright.llm.sharding import (
    TOLERANCE,
    SlotMapStore,
    balance_slots,
    with_positions,
    write_shards,
)
from tests.llm.support import make_docs_df, random_words
from tests.support import to_multiset

SLOT_BYTES = [random.Random(slot).randint(0, 1000) for slot in range(4096)]


def bytes_per_shard(shard_ids, slot_bytes=SLOT_BYTES):
    shard_bytes = Counter()
    for shard, size in zip(shard_ids, slot_bytes, strict=True):
        shard_bytes[shard] += size
    return shard_bytes


def relative_imbalance(shard_bytes):
    return (
        (max(shard_bytes.values()) - min(shard_bytes.values()))
        * len(shard_bytes)
        / shard_bytes.total()
    )


@pytest.mark.parametrize("n_shards", [7, 8, 9, 16])
def test_resharding_balances_shards_with_near_minimal_data_movement(n_shards):
    before = balance_slots(SLOT_BYTES, 8, None, TOLERANCE)
    after = balance_slots(SLOT_BYTES, n_shards, before, TOLERANCE)
    moved_bytes = sum(
        size
        for size, old, new in zip(SLOT_BYTES, before, after, strict=True)
        if old != new
    )
    assert (
        set(after) == set(range(n_shards))
        and relative_imbalance(bytes_per_shard(after)) <= TOLERANCE
    )
    assert moved_bytes <= 1.05 * sum(SLOT_BYTES) * abs(n_shards - 8) / max(n_shards, 8)


def test_all_slot_map_versions_remain_usable(spark, tmp_path):
    docs = make_docs_df(spark, list(enumerate(random_words(random.Random(1), 2000))))
    store = SlotMapStore(spark, str(tmp_path / "map"))
    old_map = store.rebalance(docs, 4, n_slots=1024)
    new_map = store.rebalance(docs, 5)
    assert (store.load(0), store.load()) == (old_map, new_map)
    assert {
        new
        for old, new in zip(old_map.owners, new_map.owners, strict=True)
        if old != new
    } == {4}
    write_shards(docs, new_map, str(tmp_path / "shards"))
    assert to_multiset(spark.read.parquet(str(tmp_path / "shards"))) == to_multiset(
        new_map.assign(docs)
    )


def test_spread_heavy_texts_balances_skew_and_assigns_edge_case_rows(spark, tmp_path):
    texts = (
        random_words(random.Random(2), 2000)
        + ["hot text"] * 1000
        + ["few copies"] * 20
        + [None, ""]
    )
    rows = [*enumerate(texts), (None, "no id"), (7, texts[7])]
    docs = make_docs_df(spark, rows, "shard", "position", "virtual_slot")
    slot_map = SlotMapStore(spark, str(tmp_path)).rebalance(
        docs, 8, spread_heavy_texts=True
    )
    assigned_rows = with_positions(slot_map.assign(docs)).collect()
    assert Counter((row.doc_id, row.text) for row in assigned_rows) == Counter(rows)
    assert (
        relative_imbalance(
            bytes_per_shard(
                [row.shard for row in assigned_rows],
                [len(row.text or "") + 1 for row in assigned_rows],
            )
        )
        <= TOLERANCE
    )
    assert len({row.shard for row in assigned_rows if row.text == "few copies"}) == 1


@pytest.mark.parametrize("n_copies", [280, 290, 5000])
def test_duplicate_texts_are_colocated_and_other_shards_stay_balanced(
    spark, tmp_path, n_copies
):
    texts = random_words(random.Random(3), 2000)
    store = SlotMapStore(spark, str(tmp_path))
    store.rebalance(make_docs_df(spark, enumerate(texts)), 8)
    docs = make_docs_df(spark, enumerate(texts + ["hot text"] * n_copies))
    assigned_rows = store.rebalance(docs, 8, tolerance=0).assign(docs).collect()
    (hot_shard,) = {row.shard for row in assigned_rows if row.text == "hot text"}
    shard_bytes = bytes_per_shard(
        [row.shard for row in assigned_rows],
        [len(row.text) + 1 for row in assigned_rows],
    )
    assert (
        shard_bytes.pop(hot_shard) <= 9 * n_copies + 30
        and len(shard_bytes) == 7
        and relative_imbalance(shard_bytes) <= TOLERANCE
    )


def test_assignments_and_positions_match_reference_with_extra_columns(spark, tmp_path):
    rows = list(
        enumerate(
            [
                *random_words(random.Random(4), 300),
                None,
                "",
                "long " * 400_000,
                "long " * 400_000 + "!",
            ]
        )
    )
    docs = make_docs_df(spark, rows, "_slice", "_ticket", "_shift", "row", "meta.url")
    slot_map = SlotMapStore(spark, str(tmp_path)).rebalance(docs, 4, n_slots=64)
    slots = {
        doc_id: xxhash.xxh64_intdigest(text or "", seed=42) % 64
        for doc_id, text in rows
    }
    next_position = Counter()
    expected_slot_bytes = [0] * 64
    expected = Counter()
    for doc_id, text in sorted(rows, key=lambda row: slots[row[0]]):
        slot = slots[doc_id]
        shard = slot_map.owners[slots[doc_id]]
        expected[(doc_id, text, *["extra"] * 5, slot, shard, next_position[shard])] += 1
        next_position[shard] += 1
        expected_slot_bytes[slot] += len(text or "") + 1
    assert (
        to_multiset(with_positions(slot_map.assign(docs))) == expected
        and slot_map.slot_bytes == expected_slot_bytes
    )


def test_empty_input_produces_uniform_slot_map(spark, tmp_path):
    empty_df = make_docs_df(spark, [])
    slot_map = SlotMapStore(spark, str(tmp_path)).rebalance(empty_df, 8)
    assert set(Counter(slot_map.owners).values()) == {512}
    assert with_positions(slot_map.assign(empty_df)).isEmpty()


def test_document_shards_query_on_sample(spark, sample_dir, sample_texts):
    rows = document_shards(spark, sample_dir).collect()
    encoded = {doc_id: text.encode() for doc_id, text in sample_texts.items()}
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text_bytes) + 1, zlib.crc32(text_bytes))
        for doc_id, text_bytes in encoded.items()
    )
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row.slot)
    assert set(positions_by_shard) == set(range(8)) and all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert (
        relative_imbalance(
            bytes_per_shard([row.shard for row in rows], [row.size for row in rows])
        )
        < 0.001
    )
    assert len({(encoded[row.doc_id], row.shard) for row in rows}) == len(
        set(encoded.values())
    )
