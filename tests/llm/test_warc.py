"""The pages and corrupt archives in these tests are synthetic."""

import gzip
import hashlib
from base64 import b32encode
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import datasource as ds
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from hearthcast.llm.archiving import read_archive_index, archive_pages, restore_pages
from hearthcast.llm.warc_records import serialize_record
from hearthcast.llm.warc_source import WarcReader, read_warc, write_warc
from hearthcast.sources.schemas import create_small_df
from tests.llm.corpus import generate_prose
from tests.llm.test_http_bodies import encode_chunked
from tests.support import collect_sorted_tuples

NESTED_WARC_TEXT = (
    "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
)
PAGES = [
    (1, "http://example.org/1", None),
    (2, None, ""),
    (3, "http://example.org/3", NESTED_WARC_TEXT),
    (4, "http://example.org/é" + "x" * 5000, generate_prose(4, 200_000)),
    (None, "http://example.org/none", "<p>same</p>"),
    *(
        (page_id, f"http://example.net/{page_id}", "<p>same</p>")
        for page_id in [*range(5, 300), 5, 6]
    ),
]


def make_pages_df(spark, rows):
    df = create_small_df(spark, rows, "page_id bigint, url string, html string")
    return df.withColumns(
        dict.fromkeys(["payload", "sha1", "first_id", "headers"], lit(0))
    )


def make_warc_record(record_type, uri, block, compress=False):
    headers = {"WARC-Type": record_type} | ({"WARC-Target-URI": uri} if uri else {})
    return serialize_record(headers, block, compress)


@pytest.mark.parametrize(("compression", "least"), [("gzip", 0), ("none", 1)])
def test_archive_round_trips_pages_and_deduplicates_payloads(
    spark, tmp_path, compression, least
):
    archive_dir = f"file://{tmp_path}/archive"
    archive_pages(
        make_pages_df(spark, PAGES),
        archive_dir,
        least,
        compression=compression,
        maxFileBytes=50_000,
    )
    assert len(list(tmp_path.glob("archive/part-*"))) > 2

    expected = Counter()
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        first_id = min(
            other_id
            for other_id, _, other_html in PAGES
            if other_id and (other_html or "") == (html or "")
        )
        is_duplicate = page_id not in (first_id, None) and len(payload) >= least
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = ("revisit", first_id) if is_duplicate else ("response", None)
        expected[page_id, len(payload), digest, *type_and_ref] += 1
    assert (
        Counter(map(tuple, read_archive_index(spark, archive_dir).collect()))
        == expected
    )
    original_df = (
        make_pages_df(spark, PAGES).select("page_id", "url", "html").fillna("", "html")
    )
    assert collect_sorted_tuples(
        restore_pages(spark, archive_dir)
    ) == collect_sorted_tuples(original_df)


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive_pages(make_pages_df(spark, []), f"{tmp_path}/archive")
    assert read_archive_index(spark, f"{tmp_path}/archive").count() == 0


def test_predicate_pushdown_matches_spark_filtering(spark, tmp_path):
    record_types = ("response", "request", "metadata")
    uris = ("http://a/1", "https://b/2", None)
    records = [
        make_warc_record(record_type, uri, b"x" * n)
        for record_type in record_types
        for n, uri in enumerate(uris)
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "empty.warc").touch()
    warc_df = read_warc(spark, str(tmp_path), maxPartitionBytes=1)
    in_memory_df = spark.createDataFrame(warc_df.toArrow())
    for condition in (
        "record_type IN ('response', 'request') AND content_length >= 1",
        "target_uri NOT LIKE 'https%' AND length(payload) = 0",
        "target_uri IS NULL",
    ):
        assert (
            collect_sorted_tuples(warc_df.filter(condition))
            == collect_sorted_tuples(in_memory_df.filter(condition))
            != []
        )
    partition_ids = warc_df.select(spark_partition_id()).collect()
    assert sorted(Counter(partition_ids).values()) == [9, 9, 9]


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_large_file_is_split_only_at_record_boundaries(spark, tmp_path, compression):
    rows = [
        (i, None, NESTED_WARC_TEXT * 9 + generate_prose(i, 9000 if i == 7 else 30))
        for i in range(60)
    ]
    options = {"compression": compression, "indexStepBytes": 2000}
    archive_pages(make_pages_df(spark, rows).coalesce(1), str(tmp_path), **options)
    warc_df = read_warc(
        spark, str(tmp_path), ["path", "payload"], maxPartitionBytes=9000
    )
    paths, payloads, partition_ids = zip(
        *warc_df.select("*", spark_partition_id()).collect()
    )
    assert sorted(payloads) == sorted(html.encode() for _, _, html in rows)
    assert len(set(paths)) == 1 and len(set(partition_ids)) > 3


def test_header_predicates_are_evaluated_before_reading_payload(spark, tmp_path):
    corrupt_record = serialize_record(
        {"WARC-IP-Address": "192.0.2.1"}, generate_prose(1, 20_000).encode(), True
    )
    matching_record = serialize_record({"WARC-IP-Address": "192.0.2.2"}, b"fine", True)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record[:-100] + bytes(100) + matching_record
    )
    warc_df = read_warc(spark, str(tmp_path), ["payload"], fields=["WARC-IP-Address"])
    assert warc_df.filter("warc_ip_address LIKE '%.2'").collect() == [
        (b"fine", "192.0.2.2")
    ]
    with pytest.raises(ValueError, match="date"):
        read_warc(spark, str(tmp_path), fields=["Date"])


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    corrupt_record = bytearray(
        make_warc_record(
            "request", None, generate_prose(1, 20_000).encode(), compress=True
        )
    )
    corrupt_record[-100:] = bytes(100)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + make_warc_record("response", None, b"fine", compress=True)
    )
    warc_df = read_warc(spark, str(tmp_path))
    assert warc_df.filter("record_type = 'response'").select("payload").collect() == [
        (b"fine",)
    ]
    assert read_warc(spark, str(tmp_path), ["record_type"]).count() == 2
    with pytest.raises(PySparkException, match=r"SourceError: .*a\.warc\.gz"):
        warc_df.collect()


def test_truncated_archive_raises_even_when_only_headers_are_read(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        make_warc_record("response", None, b"0123456789")[:-9]
    )
    with pytest.raises(PySparkException, match="SourceError"):
        read_warc(spark, f"{tmp_path}/a.warc", ["record_type"]).collect()


def test_serialized_record_is_valid_gzip_and_prevents_header_injection():
    decompressed = gzip.decompress(
        make_warc_record("response", "x\r\nWARC-Type: revisit", b"", compress=True)
    )
    assert (
        decompressed.startswith(b"WARC/1.1\r\n")
        and decompressed.count(b"\r\nWARC-Type") == 1
    )


def test_failed_write_commits_no_part_files(spark, tmp_path):
    block = when(col("id") == 3, raise_error("on purpose")).otherwise(lit(b"x"))
    records_df = spark.range(0, 4, 1, 2).selectExpr(
        "id", "map('WARC-Type', 'resource') AS headers"
    )
    with pytest.raises(PySparkException, match="on purpose"):
        write_warc(records_df.withColumn("block", block), str(tmp_path))
    assert not list(tmp_path.glob("part-*"))


def test_bodies_are_decoded_only_for_matching_status_and_media_type(
    spark, tmp_path, monkeypatch
):
    header_template = "HTTP/1.1 {}\r\nContent-Type: {}\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked"
    encoded_body = b"\r\n\r\n" + encode_chunked(gzip.compress(b"<p>a</p>"), 7)
    responses = [
        ("200 OK", "Text/HTML; charset=utf-8"),
        ("404", "text/html"),
        ("200", "image/png"),
    ]
    blocks = [
        header_template.format(*response).encode() + encoded_body
        for response in responses
    ]
    warc_headers = {"Content-Type": "application/http;msgtype=response"}
    records = [
        serialize_record(warc_headers, block, True)
        for block in [*blocks, blocks[0][:-20]]
    ]
    records.append(serialize_record({"Content-Type": "text/plain"}, b"a", True))
    (tmp_path / "a.warc.gz").write_bytes(b"".join(records))

    warc_df = read_warc(spark, str(tmp_path), ["http_status", "media_type", "body"])
    filtered_df = warc_df.filter("http_status = 200 AND media_type NOT LIKE 'image/%'")
    assert filtered_df.collect() == [
        (200, "text/html", b"<p>a</p>"),
        (200, "text/html", None),
    ]
    assert warc_df.filter("http_status IS NULL").collect() == [
        (None, "text/plain", b"a")
    ]

    decode_calls = []
    monkeypatch.setattr(
        "hearthcast.llm.warc_source.decoded_body",
        lambda *args: decode_calls.append(args),
    )
    reader = WarcReader(warc_df.schema, {"path": str(tmp_path)})
    assert reader.pushFilters([ds.EqualTo(("http_status",), 404)]) == []
    assert sum(map(len, reader.read(*reader.partitions()))) == len(decode_calls) == 1
