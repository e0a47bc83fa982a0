"""Build training sequences from raw documents: filter, deduplicate, decontaminate, sanitise and pack.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables. All stages but the
last preserve the input columns, including any extra ones, regardless of their names.

A null or empty text passes every filter and becomes a single one-token chunk. Rows with a null id are excluded from
deduplication but otherwise processed normally. Duplicate rows are reduced to one. Texts are never truncated, and
empty input tables produce an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ratewright.llm.columns import unique_column_name
from ratewright.llm.decontamination import decontaminate
from ratewright.llm.near_duplicates import drop_near_duplicates
from ratewright.llm.packing import pack_documents
from ratewright.llm.queries import TOKENIZER_FILE, read_training_labels
from ratewright.llm.sanitisation import sanitise
from ratewright.llm.tables import read_corpus_table
from ratewright.llm.tokens import TokenEncoder
from ratewright.llm.toxicity import fit_toxicity
from ratewright.storage.scratch import release, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return fit_toxicity(docs, read_training_labels(spark, sf_dir)).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (at least 80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and the terms that reveal them, then recompute `n_chars`."""
    spans_col = unique_column_name(docs, "spans")
    return (
        sanitise(docs, column=spans_col)
        .withColumn("n_chars", length("text").cast("bigint"))
        .drop(spans_col)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk, with its token ids, to a training sequence."""
    return pack_documents(docs, TokenEncoder(TOKENIZER_FILE))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order. Each result is materialized to shared storage and released once consumed."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as keep:
            previous_docs, docs = docs, keep(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
