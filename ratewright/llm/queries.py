"""The corpus operators with their production settings, as functions of `(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_sort,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from ratewright.llm.columns import text_or_empty
from ratewright.llm.decontamination import find_leaks
from ratewright.llm.identifiers import IDENTIFIER_TYPES
from ratewright.llm.licenses import scan_licenses
from ratewright.llm.near_duplicates import near_duplicate_groups
from ratewright.llm.odd_sketches import Sketcher
from ratewright.llm.packing import SEQUENCE_TOKENS, build_packing_plan
from ratewright.llm.repeated_passages import remove_repeats
from ratewright.llm.sanitisation import sanitise
from ratewright.llm.sharding import SlotMapStore, record_size, with_positions
from ratewright.llm.similar_embeddings import embedding_groups
from ratewright.llm.tables import read_corpus_table
from ratewright.llm.tokens import TokenEncoder, count_tokens
from ratewright.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from ratewright.llm.warc.pages import archive_pages, list_pages
from ratewright.storage.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
SHARDS = 8


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels of the documents that are not in the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the PII identifiers in each document, and list the spans of identifiers and disclosing terms."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return sanitise(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_TYPES
        ],
        sha2(format_spans(filter_spans(*IDENTIFIER_TYPES)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans("term")).cast("bigint").alias("n_term"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads, then read them back and list them."""
    path = new_scratch_path(spark, "archive")
    archive_pages(read_corpus_table(spark, data_dir, "pages"), path)
    return list_pages(spark, path)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items that each contaminated document contains."""
    return find_leaks(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the documents to eight shards balanced by byte size. `slot` is a document's position in its shard."""
    docs = read_corpus_table(spark, data_dir, "documents")
    slot_map = SlotMapStore(spark, new_scratch_path(spark, "slot-map")).rebalance(
        docs, SHARDS
    )
    checksum = crc32(text_or_empty().cast("binary"))
    assigned = slot_map.assign(docs).select(
        "doc_id",
        record_size().alias("size"),
        checksum.alias("text_crc32"),
        "shard",
        "virtual_slot",
    )
    return with_positions(assigned).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack the documents into 2,048-token sequences, aiming for the fewest, and list each chunk's placement."""
    return build_packing_plan(
        read_corpus_table(spark, data_dir, "documents"), TokenEncoder(TOKENIZER_FILE)
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses detected in each document, with the match spans and the highest license text coverage."""
    matches = col("matches")
    spans = transform(
        matches,
        lambda match: concat_ws(":", match["license"], match["start"], match["end"]),
    )
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        size(matches).cast("bigint").alias("n_matches"),
        array_join(array_sort(array_distinct(matches["license"])), ",").alias(
            "licenses"
        ),
        array_max(matches["coverage"]).alias("coverage"),
        array_join(spans, ",").alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each label's embeddings at a cosine similarity of 0.93 or more, and keep one per group."""
    return embedding_groups(read_corpus_table(spark, data_dir, "embeddings"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents with a word bigram similarity of at least 80%, and keep one per group."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), Sketcher(shingle_words=2)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those that exceed the training sequence length."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), TokenEncoder(TOKENIZER_FILE)
    )
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the holdout labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = fit_toxicity(docs, read_training_labels(spark, data_dir)).score(docs)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the 50-byte substrings that also occur in an earlier document, and report how much was removed."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
