"""Archive web pages in WARC files, deduplicating identical payloads."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    conv,
    count,
    format_string,
    length,
    lit,
    lpad,
    map_from_arrays,
    md5,
    regexp_replace,
    substring,
    substring_index,
    translate,
    when,
)

from hearthcast.llm.keys import join_salted
from hearthcast.llm.text import bind_once, null_to_empty
from hearthcast.llm.warc_source import read_warc, write_warc
from hearthcast.operators.joins import broadcast_if_small
from hearthcast.sources.storage import stage_to_disk

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    **options: object,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row, timestamped now by default.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the lowest id is written
    as a response record and the rest as revisit records. Only digests are shuffled to find them.

    Null HTML becomes an empty payload, and payloads are never truncated. A null URL or id is
    omitted from its record, and a page without an id is always a response. Duplicate rows produce
    duplicate records. Other columns are ignored, and empty input produces an empty directory.
    """
    payload = null_to_empty("html").cast("binary").alias("payload")
    hashed_df = pages_df.select("page_id", "url", payload).withColumn(
        "sha1", F.sha1("payload")
    )
    eligible_df = hashed_df.filter(length("payload") >= min_revisit_bytes)
    revisits_df = _find_duplicate_payloads(
        stage_to_disk(eligible_df.select("page_id", "sha1"), "digests")
    )
    revisits_df = broadcast_if_small(revisits_df, revisits_df.count())
    records_df = hashed_df.join(revisits_df, ["page_id", "sha1"], "left")

    is_revisit = col("first_id").isNotNull()
    warc_date = (captured_at or datetime.now(UTC)).astimezone(UTC)
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(f"{warc_date:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("first_id")),
        "Page-ID": col("page_id").cast("string"),
        "Refers-To-Page-ID": col("first_id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    http_header = format_string(_HTTP_HEADER_TEMPLATE, length("payload")).cast("binary")
    block = when(is_revisit, http_header).otherwise(concat(http_header, "payload"))
    header_map = map_from_arrays(lit(list(headers)), array(*headers.values()))
    write_warc(
        records_df.select(header_map.alias("headers"), block.alias("block")),
        output_dir,
        **options,
    )


def read_archive_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each archived page's record type, referenced page, payload size and digest.

    For responses, the size and digest are computed from the stored payload. Revisits have no
    payload, so both are read from their headers.
    """
    records_df = _read_page_records(spark, archive_dir, "response", "revisit")
    is_response = col("record_type") == "response"
    declared_size = col("http_headers")["content-length"].cast("bigint")
    declared_digest = substring_index("payload_digest", ":", -1)
    return records_df.select(
        "page_id",
        when(is_response, length("payload"))
        .otherwise(declared_size)
        .alias("payload_bytes"),
        when(is_response, bind_once(F.sha1("payload"), _hex_to_base32))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        "record_type",
        col("headers")["refers-to-page-id"].cast("bigint").alias("refers_to"),
    )


def restore_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the ``page_id``, ``url`` and ``html`` of every archived page, resolving revisits."""
    responses_df = _read_page_records(spark, archive_dir, "response").select(
        "payload_digest", "payload"
    )
    payloads_df = responses_df.dropDuplicates(["payload_digest"])
    pages_df = _read_page_records(
        spark, archive_dir, "response", "revisit", content=False
    )
    pages_df = stage_to_disk(
        pages_df.select("page_id", "target_uri", "payload_digest"), "archived_pages"
    )
    return join_salted(
        pages_df, payloads_df, "payload_digest", spread_by="page_id"
    ).select(
        "page_id",
        col("target_uri").alias("url"),
        col("payload").cast("string").alias("html"),
    )


def _read_page_records(
    spark: SparkSession, archive_dir: str, *record_types: str, content: bool = True
) -> DataFrame:
    columns = ["record_type", "target_uri", "payload_digest", "headers"]
    records_df = read_warc(
        spark, archive_dir, columns + ["http_headers", "payload"] * content
    )
    page_id = col("headers")["page-id"].cast("bigint")
    return records_df.filter(col("record_type").isin(*record_types)).withColumn(
        "page_id", page_id
    )


def _find_duplicate_payloads(digests_df: DataFrame) -> DataFrame:
    """Return pages that duplicate a lower-id page's payload, with the lowest id as ``first_id``."""
    groups_df = digests_df.groupBy("sha1").agg(
        F.min("page_id").alias("first_id"), count("*").alias("n")
    )
    duplicates_df = join_salted(
        digests_df,
        groups_df.filter(col("n") > 1).drop("n"),
        "sha1",
        spread_by="page_id",
    )
    return stage_to_disk(
        duplicates_df.filter(col("page_id") > col("first_id")).distinct(), "revisits"
    )


def _record_id(id_col: str) -> Column:
    """Build a name-based UUID, so a revisit can reference its response without a lookup."""
    md5_hex = md5(concat_ws(":", col(id_col).cast("string"), "sha1"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5_hex, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 to RFC 4648 base32. Every ten hex digits map to eight characters."""
    chunks = (
        lpad(conv(substring(sha1, pos, 10), 16, 32), 8, "0") for pos in (1, 11, 21, 31)
    )
    alphabets = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    return translate(concat(*chunks), *alphabets)
