import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import datasource as ds

from ratewright.llm.queries import archived_pages
from ratewright.llm.warc.pages import archive_pages, list_pages
from ratewright.llm.warc.records import (
    MalformedArchiveError,
    encode_record,
    gzip_member,
    read_records,
)
from ratewright.llm.warc.source import WarcReader, read_warc, write_warc
from ratewright.sizing import create_local_df
from tests.support import to_multiset, physical_plan

PAGES_SCHEMA = "page_id bigint, url string, html string"
BLOCKS = [
    b"",
    b"short",
    b"WARC/1.1\r\nContent-Length: 3\r\n\r\n\x1f\x8b\x08",
    random.Random(1).randbytes(200_000),
    b"\r\n",
]
RECORDS = [
    encode_record({"WARC-Type": f"type{index}"}, block)
    for index, block in enumerate(BLOCKS)
]
LAYOUTS = {
    "plain": b"".join(RECORDS),
    "members with skip lengths": b"".join(gzip_member(record, 3) for record in RECORDS),
    "bare members": b"".join(map(gzip.compress, RECORDS)),
    "one member": gzip.compress(b"".join(RECORDS)),
}


def read_blocks(data, header_filter=bool):
    return [block for _, block in read_records(io.BytesIO(data), header_filter)]


def expected_record_summary(page_id, html, original_page_id=None):
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        page_id,
        len(payload),
        digest,
        "response" if original_page_id is None else "revisit",
        original_page_id,
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_any_record_can_be_read_or_skipped(layout):
    assert read_blocks(LAYOUTS[layout]) == BLOCKS
    for index, block in enumerate(BLOCKS):
        assert read_blocks(
            LAYOUTS[layout],
            lambda headers, kind=f"type{index}": headers["warc-type"] == kind,
        ) == [block]


def test_members_decompress_with_standard_gzip():
    assert gzip.decompress(LAYOUTS["members with skip lengths"]) == LAYOUTS["plain"]


def test_skipped_payload_is_not_decompressed():
    # The middle of the large record is deliberately corrupted.
    data = bytearray(LAYOUTS["members with skip lengths"])
    data[100_000:100_100] = bytes(100)
    assert len(read_blocks(data, lambda headers: headers["warc-type"] != "type3")) == 4
    with pytest.raises(MalformedArchiveError):
        read_blocks(data)


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("wanted", [True, False])
def test_truncated_file_raises(layout, wanted):
    with pytest.raises(MalformedArchiveError):
        read_blocks(LAYOUTS[layout][:50_000], lambda headers: wanted)


def test_reader_pushes_down_header_filters_and_partitions_by_whole_files(tmp_path):
    for index in range(6):
        (tmp_path / f"{index}.warc").write_bytes(
            LAYOUTS["plain"][: None if index else 50_000]
        )
    reader = WarcReader(str(tmp_path), skip_damaged=True, min_partitions=3)
    payload_filter = ds.IsNotNull(("payload",))
    header_filters = [
        ds.Not(ds.In(("record_type",), ("type0", "type2"))),
        ds.LessThan(("content_length",), 100),
    ]
    assert reader.pushFilters([*header_filters, payload_filter]) == [payload_filter]
    assert [len(partition.value) for partition in reader.partitions()] == [2, 2, 2]
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    assert Counter(
        kind for batch in batches for kind in batch["record_type"].to_pylist()
    ) == {"type1": 6, "type4": 5}


def test_round_trip_with_predicate_pushdown_ignores_uncommitted_files(spark, tmp_path):
    rows = [
        ("resource", f"http://example.org/{index}", block)
        for index, block in enumerate(BLOCKS)
    ] + [("metadata", None, b"")]
    input_df = create_local_df(
        spark, rows, "record_type string, target_uri string, payload binary"
    )
    write_warc(input_df.coalesce(1), str(tmp_path), max_file_bytes=200)
    assert len(list(tmp_path.glob("*.warc.gz"))) > 1
    (tmp_path / "part-of-a-lost-executor.warc.gz").write_bytes(
        LAYOUTS["bare members"][:100]
    )

    condition = "target_uri != 'http://example.org/1' AND record_type = 'resource'"
    records_df = read_warc(spark, str(tmp_path), condition).select(input_df.columns)
    splits = [
        records_df.filter(predicate)
        for predicate in ("target_uri LIKE '%/0'", "target_uri NOT LIKE '%/0'")
    ]
    assert (
        to_multiset(splits[0].union(splits[1]))
        == to_multiset(records_df)
        == to_multiset(input_df.filter(condition))
    )
    # The entire condition is pushed down to the reader.
    assert "resource" not in physical_plan(records_df)


def test_deduplicates_identical_payloads(spark, tmp_path, as_if_large):
    hot_html = "<p>hot é</p>"
    long_html = "<p>long</p>\r\n\r\n" * 200_000
    pages = [(key, hot_html, 159 if key < 159 else None) for key in range(100, 160)]
    pages += [
        (-1, long_html, 2),
        (2, long_html, None),
        (2, long_html, None),
        (3, None, None),
        (4, "", None),
        (None, hot_html, None),
    ]
    rows = [
        (
            key,
            None if key == 3 else "http://example.org/\r\nWARC-Type: x",
            html,
            "extra",
        )
        for key, html, _ in pages
    ]
    archive_pages(
        create_local_df(spark, rows, f"{PAGES_SCHEMA}, payload string"),
        str(tmp_path),
        min_revisit_bytes=1,
    )
    assert to_multiset(list_pages(spark, str(tmp_path)).drop("url")) == Counter(
        expected_record_summary(*page) for page in pages
    )
    assert to_multiset(
        read_warc(spark, str(tmp_path), "record_type = 'revisit'").select("payload")
    ) == {(b"",): 60}


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(create_local_df(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert list_pages(spark, str(tmp_path)).isEmpty()


def test_archived_pages_query_matches_sample_data(spark, sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    assert to_multiset(archived_pages(spark, sample_dir).drop("url")) == Counter(
        expected_record_summary(page["page_id"], page["html"]) for page in pages
    )
