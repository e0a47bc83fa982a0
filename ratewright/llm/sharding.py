"""Hash-based sharding with a fixed number of virtual slots.

Each record's text is hashed to one of a few thousand slots, and a small persisted map assigns each slot to
a shard. Slots never change, so rebalancing or adding a shard only reassigns a few slots in the map, and
every earlier version of the map stays readable.

Identical texts hash to the same slot and shard, however many there are. If the duplicates of one text exceed
the target (mean) shard size, their slot gets a dedicated shard and the other slots are balanced across the rest.
"""

import heapq
import math
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from ratewright.llm.columns import text_or_empty
from ratewright.operators.ranking import with_row_number
from ratewright.sizing import collect_bounded, create_local_df
from ratewright.storage.versions import VersionedDirectory

VIRTUAL_SLOTS = 4096
# A stored map is not rebalanced while its shard sizes differ by at most this fraction of the target shard size.
TOLERANCE = 0.01
MAP_SCHEMA = (
    "n_shards int, owners array<int>, slot_bytes array<bigint>, scattered array<bigint>"
)


@dataclass(frozen=True)
class SlotMap:
    """The shard and measured byte size of every slot, plus the hashes of the skewed texts that are salted by id."""

    n_shards: int
    owners: list[int]
    slot_bytes: list[int]
    scattered: list[int]

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add `virtual_slot` and `shard` to every row without a shuffle, overwriting columns of those names.

        Null text is treated as empty, and long texts are hashed in full. Null ids and duplicate rows are not special-cased.
        """
        owners = from_json(lit(str(self.owners)), "array<int>")
        docs_with_slot = docs.withColumn(
            "virtual_slot", _slot_id(len(self.owners), self.scattered)
        )
        return docs_with_slot.withColumn("shard", get(owners, "virtual_slot"))


class SlotMapStore:
    """Versioned storage for a slot map in a directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = VersionedDirectory(spark, path)

    def load(self, version: int | None = None) -> SlotMap:
        """Load the given version, or the latest by default."""
        paths = {
            published.number: published.path for published in self._folder.published()
        }
        path = self._folder.current() if version is None else paths[version]
        return SlotMap(
            **self._spark.read.schema(MAP_SCHEMA).json(f"{path}/map").first().asDict()
        )

    def rebalance(
        self,
        docs: DataFrame,
        n_shards: int,
        n_slots: int = VIRTUAL_SLOTS,
        tolerance: float = TOLERANCE,
        spread_heavy_texts: bool = False,
    ) -> SlotMap:
        """Measure `docs` and publish the next version: an initial map with `n_slots` slots, or an update of the latest.

        With `spread_heavy_texts`, duplicates of a text that together exceed the target shard size are hashed by id
        instead. This reduces skew, but identical texts are no longer co-located. Empty input gives a map with the same
        number of slots per shard.
        """
        previous = self.load() if self._folder.published() else None
        n_slots = len(previous.owners) if previous else n_slots
        if not 1 <= n_shards <= n_slots:
            raise ValueError(f"n_shards must be between 1 and {n_slots}")
        if spread_heavy_texts:
            slot_bytes, salted_hashes = _salt_skewed_texts(
                docs, n_slots, n_shards, previous.scattered if previous else []
            )
        else:
            slot_bytes = _bytes_per_slot(docs, n_slots, [])
            salted_hashes = []
        owners = balance_slots(
            slot_bytes, n_shards, previous.owners if previous else None, tolerance
        )
        slot_map = SlotMap(n_shards, owners, slot_bytes, salted_hashes)
        with self._folder.publish() as version_dir:
            create_local_df(
                self._spark, [list(asdict(slot_map).values())], MAP_SCHEMA
            ).write.json(f"{version_dir}/map")
        return slot_map


def record_size() -> Column:
    """Return a record's size in a shard, in bytes: its UTF-8 text plus a separator."""
    return octet_length(text_or_empty()).cast("bigint") + 1


def with_positions(assigned: DataFrame) -> DataFrame:
    """Add each row's gapless, 0-based `position` in its shard, ordered by slot and id. No task processes a whole shard.

    Null ids sort first, and ties, such as duplicate rows, get consecutive positions in arbitrary order. An existing
    `position` column is overwritten, all others pass through regardless of name, and empty input returns no rows.
    """
    sort_cols = ["virtual_slot", "doc_id"]
    wrapped = assigned.drop("position").select(
        "shard", *sort_cols, struct("*").alias("row")
    )
    numbered = with_row_number(wrapped, sort_cols, ["shard"], "position")
    return numbered.select("row.*", (col("position") - 1).alias("position"))


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write the documents as Parquet, partitioned by shard and sorted by position within each shard."""
    sort_cols = ["shard", "virtual_slot", "doc_id"]
    sorted_docs = (
        slot_map.assign(docs)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def balance_slots(
    slot_bytes: Sequence[int],
    n_shards: int,
    owners: Sequence[int] | None,
    tolerance: float,
) -> list[int]:
    """Assign every slot to a shard, balancing shard sizes while moving few slots from their current `owners`."""
    shards: list[list[tuple[int, int]]] = [[] for _ in range(n_shards)]
    unassigned = []
    for slot, size in enumerate(slot_bytes):
        insort(
            shards[owners[slot]] if owners and owners[slot] < n_shards else unassigned,
            (size, slot),
        )
    loads = [sum(size for size, _ in slots) for slots in shards]

    load_heap = sorted(
        (load, len(shards[shard]), shard) for shard, load in enumerate(loads)
    )
    for size, slot in reversed(unassigned):
        # Distribute empty slots evenly, since future records will fill them.
        shard = (
            load_heap[0][2]
            if size
            else min(range(n_shards), key=lambda candidate: len(shards[candidate]))
        )
        insort(shards[shard], (size, slot))
        loads[shard] += size
        if size:
            heapq.heapreplace(load_heap, (loads[shard], len(shards[shard]), shard))

    _rebalance_shards(shards, loads, tolerance * sum(loads) / n_shards)
    slot_to_shard = {
        slot: shard for shard, slots in enumerate(shards) for _, slot in slots
    }
    return [slot_to_shard[slot] for slot in range(len(slot_bytes))]


def _rebalance_shards(
    shards: list[list[tuple[int, int]]], loads: list[int], allowed_gap: float
) -> None:
    """Repeatedly move the slot closest to half the load gap from the most loaded eligible shard to the least loaded."""
    source_shards = list(range(len(shards)))
    while source_shards:
        source, target = max(source_shards, key=loads.__getitem__), loads.index(
            min(loads)
        )
        if (gap := loads[source] - loads[target]) <= allowed_gap:
            return
        half_gap_index = bisect_left(shards[source], (gap / 2, 0))
        candidates = [
            entry
            for entry in shards[source][max(half_gap_index - 1, 0) : half_gap_index + 1]
            if 0 < entry[0] < gap
        ]
        if not candidates:
            source_shards.remove(source)
            continue
        best_entry = min(candidates, key=lambda entry: abs(2 * entry[0] - gap))
        shards[source].remove(best_entry)
        insort(shards[target], best_entry)
        loads[source] -= best_entry[0]
        loads[target] += best_entry[0]


def _slot_id(n_slots: int, salted_hashes: Sequence[int]) -> Column:
    key = xxhash64(text_or_empty())
    if salted_hashes:
        key = when(key.isin(*salted_hashes), xxhash64("doc_id")).otherwise(key)
    return pmod(key, lit(n_slots)).cast("int")


def _salt_skewed_texts(
    docs: DataFrame, n_slots: int, n_shards: int, salted_hashes: list[int]
) -> tuple[list[int], list[int]]:
    """Salt texts whose duplicates exceed the target shard size, and return the bytes per slot and all salted hashes.

    Fewer than `n_shards` texts can exceed that size.
    """
    slot_bytes = _bytes_per_slot(docs, n_slots, salted_hashes)
    target_bytes = math.ceil(sum(slot_bytes) / n_shards)
    oversized_slots = [
        slot for slot, size in enumerate(slot_bytes) if size > target_bytes
    ]
    if not oversized_slots:
        return slot_bytes, salted_hashes
    skewed_texts = (
        docs.filter(_slot_id(n_slots, salted_hashes).isin(oversized_slots))
        .groupBy(xxhash64(text_or_empty()).alias("text_hash"))
        .agg(F.sum(record_size()).alias("bytes"))
        .filter(col("bytes") > target_bytes)
    )
    salted_hashes = sorted(
        {
            *salted_hashes,
            *(
                row.text_hash
                for row in collect_bounded(skewed_texts, n_shards, "heavy texts")
            ),
        }
    )
    return _bytes_per_slot(docs, n_slots, salted_hashes), salted_hashes


def _bytes_per_slot(
    docs: DataFrame, n_slots: int, salted_hashes: Sequence[int]
) -> list[int]:
    totals = docs.groupBy(_slot_id(n_slots, salted_hashes)).agg(F.sum(record_size()))
    bytes_by_slot = dict(collect_bounded(totals, n_slots, "slots"))
    return [bytes_by_slot.get(slot, 0) for slot in range(n_slots)]
