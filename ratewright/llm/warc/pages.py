"""Write web pages to a WARC archive with payload deduplication, and list the archived pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    conv,
    lit,
    lpad,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    sha1,
    sha2,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from ratewright.llm.columns import text_or_empty
from ratewright.llm.warc.source import read_warc, write_warc
from ratewright.operators.lookup import lookup
from ratewright.storage.scratch import materialize, scratch_scope

HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAYLOAD_LENGTH_HEADER = "Payload-Length"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def archive_pages(
    pages_df: DataFrame, path: str, min_revisit_bytes: int = 0, date: str = UNKNOWN_DATE
) -> None:
    """Write one WARC record per row of `pages_df` (page_id, url, html) to the new directory `path`.

    The payload is the UTF-8 encoded html, or empty if html is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest ID is written as a response record and
    the others as revisit records that refer to it.

    Duplicate rows produce duplicate records, a page with a null ID is always a response, and a null url omits
    the target URI. Other columns are ignored. Empty input produces an archive with no data files. Pages are
    never truncated or split across records.
    """
    payload = col("payload")
    hashed_df = pages_df.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    ).withColumn(
        # Deduplicate on SHA-256: SHA-1 is the conventional WARC digest, but it has known collisions.
        "fingerprint",
        unhex(sha2(payload, 256)),
    )
    with scratch_scope():
        duplicate_groups_df = materialize(
            hashed_df.filter(F.length(payload) >= min_revisit_bytes)
            .groupBy("fingerprint")
            .agg(F.max("page_id").alias("original"), F.min("page_id").alias("first"))
            .filter(col("first") < col("original"))
            .drop("first")
        )
        is_revisit = col("page_id") < col("original")
        headers = {
            PAYLOAD_LENGTH_HEADER: F.length(payload).cast("string"),
            "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        }
        records_df = lookup(hashed_df, duplicate_groups_df, "fingerprint").select(
            when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            _format_record_id("page_id").alias("record_id"),
            lit(date).alias("date"),
            col("url").alias("target_uri"),
            lit(HTTP_RESPONSE_CONTENT_TYPE).alias("content_type"),
            concat(lit("sha1:"), base32_sha1(payload)).alias("payload_digest"),
            when(is_revisit, _format_record_id("original")).alias("refers_to"),
            map_from_arrays(lit(list(headers)), array(*headers.values())).alias(
                "headers"
            ),
            concat(lit(HTTP_HEADER_PREFIX), F.length(payload)).alias("http_head"),
            when(is_revisit, None).otherwise(payload).alias("payload"),
        )
        write_warc(records_df, path)


def list_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per archived page: page_id, payload_bytes, payload_digest, record_type, refers_to, url.

    Length and digest are computed from the stored payload for responses, and read from the headers for revisits.
    """
    responses_df = read_warc(spark, path, col("record_type") == "response")
    revisits_df = read_warc(
        spark, path, col("record_type") == "revisit", payloads=False
    )

    def select_metadata(
        records_df: DataFrame, length: Column, digest: Column
    ) -> DataFrame:
        return records_df.select(
            _parse_page_id("record_id").alias("page_id"),
            length.cast("bigint").alias("payload_bytes"),
            digest.alias("payload_digest"),
            "record_type",
            _parse_page_id("refers_to").alias("refers_to"),
            col("target_uri").alias("url"),
        )

    return select_metadata(
        responses_df, F.length("payload"), base32_sha1(col("payload"))
    ).unionByName(
        select_metadata(
            revisits_df,
            col("headers")[PAYLOAD_LENGTH_HEADER.lower()],
            substring_index("payload_digest", ":", -1),
        )
    )


def base32_sha1(data: Column) -> Column:
    """Return the SHA-1 digest in RFC 4648 base32. Every ten hex digits map to eight base32 characters."""
    hex_chunks = regexp_extract_all(sha1(data), lit(".{10}"), 0)
    base32_digits = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    return translate(
        base32_digits,
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _format_record_id(page_id_col: str) -> Column:
    return concat(
        lit("<urn:page:"),
        coalesce(col(page_id_col).cast("string"), lit("unknown")),
        lit(">"),
    )


def _parse_page_id(record_id_col: str) -> Column:
    return regexp_extract(record_id_col, r"^<urn:page:(-?[0-9]+)>$", 1).try_cast(
        "bigint"
    )
