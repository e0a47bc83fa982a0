"""Sparse feature vectors over a vocabulary of any size. The vocabulary is a DataFrame and is never collected."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    isnotnull,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from ratewright.operators.ranking import with_row_number
from ratewright.storage.scratch import scratch_scope


def index_features(df: DataFrame, key: str) -> DataFrame:
    """Assign each distinct value of `key` a zero-based feature index (`axis`), in sorted order."""
    with scratch_scope() as retain:
        indexed = with_row_number(df.select(key).distinct(), [key], name="axis")
        return retain(indexed.select(key, (col("axis") - 1).cast("int").alias("axis")))


def sparse_vector(size: int) -> Column:
    """Aggregate `axis` and `value` pairs into an MLlib sparse vector, ignoring rows with a null `axis`."""
    entries = sort_array(collect_list(when(isnotnull("axis"), struct("axis", "value"))))
    fields = {
        "type": lit(0),
        "size": lit(size),
        "indices": entries["axis"],
        "values": entries["value"],
    }
    udt_struct = struct(*[field.alias(name) for name, field in fields.items()])
    # No SQL function builds a sparse vector, but `from_json` can parse its serialised form, avoiding a Python UDF.
    return from_json(
        to_json(struct(udt_struct.alias("v"))), StructType().add("v", VectorUDT())
    )["v"]
