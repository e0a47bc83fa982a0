"""Skew-resistant many-to-one joins.

Spark broadcasts lookup tables under the session's broadcast threshold. For larger tables, hot keys are
detected by sampling the input rows. Rows with a hot key are salted, and the matching lookup rows are
replicated once per salt; all other keys join as usual. The sample only affects partitioning, so the
result is the same as a plain join.

Adaptive query execution alone is not enough here, because it does not split a skewed join whose other
side is a freshly computed aggregate, as most lookup tables are.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame

from ratewright.concurrency import run_concurrently
from ratewright.operators.salting import SALT, TICKET, Salting, with_salt_id
from ratewright.sizing import bounded_partitions, is_small, partitions_for

JoinKeys = str | Sequence[str]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: JoinKeys,
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a lookup `table` that has no hot keys. `how` is left, inner, left_semi or left_anti.

    If `rows` is expensive to compute, pass a cheaper DataFrame with the same keys as `like` to sample instead.
    """
    return lookup_all(rows, [(table, on)], how, like)


def lookup_all(
    rows: DataFrame,
    tables: Sequence[tuple[DataFrame, JoinKeys]],
    how: str = "left",
    like: DataFrame | None = None,
    in_place: str | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Join several (table, join keys) pairs and append their columns in that order. List the widest table last.

    `in_place` is a join key whose tables are already partitioned by it. Only their hot-key rows are reshuffled.
    `bounded` sets the partition count of the other large-table joins from the input file size, which bounds the data
    each task sorts. It adds a shuffle if `rows` is already partitioned by the keys of such a join.
    """
    tables_with_keys = [
        (table, [on] if isinstance(on, str) else list(on)) for table, on in tables
    ]
    partitions = bounded_partitions(rows) if bounded else None
    joined_df = _join(
        rows,
        tables_with_keys,
        how,
        rows if like is None else like,
        in_place,
        partitions,
    )
    joined_cols = set(joined_df.columns)
    ordered_cols = dict.fromkeys(
        chain(rows.columns, *[table.columns for table, _ in tables])
    )
    return joined_df.select(*[name for name in ordered_cols if name in joined_cols])


def _prefilter_lookup_table(
    table: DataFrame, rows: DataFrame, keys: list[str]
) -> DataFrame:
    """Filter `table` to the keys in `rows` if `rows` is small, as Spark cannot broadcast the left side of a left join."""
    return (
        table.join(rows.select(*keys).distinct(), keys, "left_semi")
        if is_small(rows)
        else table
    )


def _join(
    rows: DataFrame,
    tables: Sequence[tuple[DataFrame, list[str]]],
    how: str,
    like: DataFrame,
    in_place: str | None,
    partitions: int | None,
) -> DataFrame:
    """Join large tables with one sample and shuffle per key set, then small tables, so their columns are not shuffled."""
    large_tables, small_tables = defaultdict(list), []
    for table, keys in tables:
        if is_small(table):
            small_tables.append((table, keys))
        else:
            large_tables[tuple(keys)].append(_prefilter_lookup_table(table, like, keys))

    saltings = run_concurrently(
        rows.sparkSession,
        *[partial(Salting.measure, like, keys, partitions) for keys in large_tables]
    )
    salting_by_keys = dict(zip(large_tables, saltings, strict=True))
    joined_df = (
        with_salt_id(rows)
        if any(salting.hot_hashes for salting in salting_by_keys.values())
        else rows
    )
    for keys, salting in salting_by_keys.items():
        join_fn = _join_prepartitioned if keys == (in_place,) else _join_salted
        joined_df = join_fn(joined_df, large_tables[keys], salting, how, partitions)
    for table, keys in small_tables:
        joined_df = joined_df.join(table, keys, how)
    return joined_df


def _join_salted(
    rows: DataFrame,
    tables: Sequence[DataFrame],
    salting: Salting,
    how: str,
    partitions: int | None = None,
) -> DataFrame:
    joined_df = salting.scatter(rows)
    if partitions:
        joined_df = joined_df.repartition(partitions, *salting.join_keys)
    for table in tables:
        joined_df = joined_df.join(salting.copy(table), salting.join_keys, how)
    return joined_df


def _join_prepartitioned(
    rows: DataFrame,
    tables: Sequence[DataFrame],
    salting: Salting,
    how: str,
    partitions: int | None,
) -> DataFrame:
    """Join hot keys separately. This scans both sides twice, but a salted join key would reshuffle the whole table."""
    if not salting.hot_hashes:
        return _join_salted(rows, tables, salting, how)
    is_hot = salting.is_hot()
    non_hot_df = _join_salted(
        rows.filter(~is_hot), tables, replace(salting, hot_hashes=[]), how
    )
    hot_df = _join_salted(
        rows.filter(is_hot),
        [table.filter(is_hot) for table in tables],
        salting,
        how,
        partitions,
    )
    return non_hot_df.drop(SALT).unionByName(hot_df.drop(SALT))


@dataclass(frozen=True)
class PrepartitionedRows:
    """Rows already partitioned by a join key, so that only the lookup table is shuffled."""

    rows: DataFrame
    salting: Salting

    def lookup(self, table: DataFrame) -> DataFrame:
        """Inner-join the rows to a table with one row per key."""
        return self.rows.join(self.salting.copy(table), self.salting.join_keys).drop(
            SALT
        )


@contextmanager
def pinned(rows: DataFrame, key: str) -> Iterator[PrepartitionedRows]:
    """Salt, partition, sort and cache `rows` once, for an iterative job that joins on `key` in every iteration."""
    salting = Salting.measure(rows, [key])
    partitions = partitions_for(rows, at_least=salting.salts)
    partitioned_df = (
        salting.scatter(with_salt_id(rows))
        .drop(TICKET)
        .repartition(partitions, *salting.join_keys)
    )
    cached_df = partitioned_df.sortWithinPartitions(*salting.join_keys).persist()
    try:
        cached_df.count()
        yield PrepartitionedRows(cached_df, salting)
    finally:
        cached_df.unpersist()
