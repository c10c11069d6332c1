"""Tests for WARC archives: lossless round trips, revisit records and capture index lookups."""

import gzip
import json
import re
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pytest

from rainfare.llm.capture_index import url_key
from rainfare.llm.warc import WebArchive
from tests.building import values
from tests.failing import fail_first_task_attempt
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    pages,
    make_random_text,
    with_conflicting_columns,
)

HOSTS = [
    "example.org",
    "www.example.org:8080",
    "blog.example.org",
    "example-two.org",
    "example.com",
]
CRAWL = [
    (n, f"https://{HOSTS[n % 5]}/{n if n % 3 else 'hot'}", f"<p>page {n}</p>")
    for n in range(450)
]


@pytest.fixture
def crawl(spark, folder, as_if_large) -> WebArchive:
    archive = WebArchive(folder / "a crawl")
    archive.write(
        fail_first_task_attempt(pages(spark, CRAWL).coalesce(2)),
        archive_bytes=9000,
        block_lines=7,
    )
    return archive


def column(spark, column_name: str, *entries: str):
    return pages(spark, [(None, entry, None) for entry in entries]).selectExpr(
        f"url AS {column_name}"
    )


def read_archive_records(folder) -> list[tuple[dict[str, str], bytes]]:
    """Read the records of every WARC file sequentially, without using the index."""
    records = []
    for warc_path in Path(folder.uri).glob("*.warc.gz"):
        with gzip.open(warc_path) as stream:
            while version := stream.readline():
                headers = dict(
                    line.decode().rstrip("\r\n").split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                records.append((headers, stream.read(int(headers["Content-Length"]))))
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
    return records


def test_url_key_canonicalizes_urls_to_surt_form(spark):
    expected_keys = {
        "https://www.Example.org/a/?b=1&a=2#top": "org,example)/a?a=2&b=1",
        "http://user@blog.example.org:80": "org,example,blog)/",
        "http://example.org.:443/two words\n": "org,example:443)/two%20words%20",
        "example.org/é": "org,example)/é",
        "http://[::1]:8080/": "[::1]:8080)/",
        None: "",
    }
    assert (
        dict(values(column(spark, "url", *expected_keys).select("url", url_key("url"))))
        == expected_keys
    )


def test_edge_case_pages_round_trip_and_duplicates_become_revisit_records(
    spark, folder
):
    shared_markup = "é" * 50
    same_id_markup = "t" * 100
    small_markup = "s" * 99
    # Include a synthetic payload that looks like a WARC record boundary.
    unique_markups = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n",
        make_random_text(1, 300_000),
    ]
    responses = [
        *enumerate(unique_markups),
        (30, shared_markup),
        (40, small_markup),
        (41, small_markup),
        (50, same_id_markup),
        (None, "n" * 100),
    ]
    revisits = [
        (31, shared_markup, 30),
        (32, shared_markup, 30),
        (None, shared_markup, 30),
        (50, same_id_markup, 50),
        (50, same_id_markup, 50),
    ]
    urls = {
        0: None,
        1: "",
        2: "http://example.org/a b\r\nWARC-Type: x",
        3: "no url: é",
        31: "http://a.example.org",
    }
    pages_df = pages(
        spark,
        [
            (row[0], urls.get(row[0], "http://example.org"), row[1])
            for row in revisits + responses
        ],
    )
    archive = WebArchive(folder)
    archive.write(with_conflicting_columns(pages_df))

    def make_expected_row(page_id, markup, refers_to=None) -> tuple:
        payload = (markup or "").encode()
        record_type = "revisit" if refers_to else "response"
        return (
            page_id,
            record_type,
            refers_to,
            len(payload),
            sha256(payload).hexdigest(),
            None if refers_to else payload,
        )

    assert Counter(values(archive.read_urls(pages_df).drop("url"))) == Counter(
        make_expected_row(*r) for r in responses + revisits
    )
    headers_by_id = {
        headers["WARC-Record-ID"]: headers
        for headers, _ in read_archive_records(folder)
        if headers["WARC-Type"] != "warcinfo"
    }
    assert len(headers_by_id) == len(responses + revisits)
    for revisit in (
        headers
        for headers in headers_by_id.values()
        if headers["WARC-Type"] == "revisit"
    ):
        original = headers_by_id[revisit["WARC-Refers-To"]]
        assert (original["WARC-Type"], original["WARC-Payload-Digest"]) == (
            "response",
            revisit["WARC-Payload-Digest"],
        )


def test_lookups_return_each_capture_once_across_blocks_and_files(spark, crawl):
    hot_url, missing_urls = "http://EXAMPLE.org/hot/#x", [
        "https://example.org/ho",
        "http://a.a",
        "http://z.z",
    ]
    by_url_df = crawl.read_urls(
        column(spark, "url", hot_url, hot_url, CRAWL[7][1], *missing_urls)
    )
    assert sorted(values(by_url_df, "page_id")) == sorted([7, *range(0, 450, 15)])
    by_domain_df = crawl.read_domains(
        column(spark, "domain", "example.org", "blog.example.org")
    )
    expected = [
        (page_id, url, markup.encode())
        for page_id, url, markup in CRAWL
        if re.search(r"example\.org", url)
    ]
    assert sorted(values(by_domain_df, "page_id", "url", "payload")) == expected


def test_lookup_reads_only_matching_index_block(spark, crawl):
    key = "org,example,blog)/7"
    for metadata_path in Path(crawl.index.location.uri).glob("*.blocks.json"):
        with metadata_path.with_name(
            metadata_path.name.replace("blocks.json", "cdxj.gz")
        ).open("r+b") as index_file:
            for first_key, last_key, offset, length in json.loads(
                metadata_path.read_text()
            ):
                if not first_key <= key <= last_key:
                    index_file.seek(offset)
                    index_file.write(bytes(length))
    assert values(crawl.read_urls(column(spark, "url", CRAWL[7][1])), "page_id") == [7]


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, folder):
    archive = WebArchive(folder)
    archive.write(pages(spark, []))
    assert values(archive.read_urls(column(spark, "url", "http://example.org"))) == []
    with pytest.raises(FileExistsError):
        archive.write(pages(spark, CRAWL))
