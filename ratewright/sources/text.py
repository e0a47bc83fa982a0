"""Read text files as numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from ratewright.operators.ranking import apply_slice_offsets


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as `line_id` and `line`, numbered from 1 in order of file name and position.

    File splits are read in parallel; a counting pass determines the starting line number of each split.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("offset"),
        monotonically_increasing_id().alias("line_id"),
        col("value").alias("line"),
    )
    return apply_slice_offsets(lines_df, ["file", "offset"], "line_id").select(
        "line_id", "line"
    )
