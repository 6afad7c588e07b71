"""Test WARC archives and their index. All pages and URLs are fictional."""

import gzip
from base64 import b32encode
from datetime import datetime, timezone
from hashlib import sha1
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import documents, sort_rows, random_text, with_clashing_columns
from tillbook.llm import warc
from tillbook.llm.warc import index, write_archive
from tillbook.llm.warc.files import StorageFolder

PAGE_SCHEMA = "page_id long, url string, html string"


def make_url_df(spark, *urls: str):
    return documents(spark, [(url,) for url in urls], "url string")


def test_url_key_reverses_host_and_canonicalizes_url(spark):
    expected = {
        "HTTPS://user@www.Blog.Example.com:443/A?b=2&a=1#top": "com,example,blog)/a?a=1&b=2",
        "http://example.com": "com,example)/",
        "example.com:8080/x y?": "com,example:8080)/x%20y",
        "": ")/",
    }
    assert (
        dict(
            make_url_df(spark, *expected).select("url", index.url_key("url")).collect()
        )
        == expected
    )


def test_edge_case_pages_round_trip_and_revisits_refer_to_smallest_id(
    spark, as_if_large, tmp_path
):
    long_page = random_text(300_000, 1)
    special_chars_page = "é\r\n\r\nWARC/1.1\r\n\x00"
    expected = [
        (5, "http://a.example/", special_chars_page, "revisit", 3),
        (3, "http://b.example/ü?q= ", special_chars_page, "response", None),
        (None, "http://c.example/", special_chars_page, "revisit", 3),
        (1, None, None, "response", None),
        (2, "http://a.example/\r\nWARC-Type: forged", "", "revisit", 1),
        (7, "http://a.example/", long_page, "response", None),
        *[(8, "", "twice", "response", None)] * 2,
        (9, " ", "twice", "revisit", 8),
    ]
    pages_df = with_clashing_columns(
        documents(spark, [row[:3] for row in expected], PAGE_SCHEMA)
    )
    records = (
        write_archive(pages_df, str(tmp_path / "run 1%20 [é]"))
        .fetch(pages_df)
        .drop("url")
        .collect()
    )
    assert sort_rows(records) == sort_rows(
        (
            page_id,
            record_type,
            refers_to,
            b32encode(sha1((html or "").encode()).digest()).decode(),
            (html or "").encode(),
        )
        for page_id, _, html, record_type, refers_to in expected
    )


def test_writes_standard_warc_and_keeps_small_duplicates_as_responses(spark, tmp_path):
    rows = [
        (page_id, "http://example.org/", html)
        for page_id, html in enumerate(["xxx", "yyyy"] * 2)
    ]
    pages_df = documents(spark, rows, PAGE_SCHEMA)
    write_archive(
        pages_df,
        str(tmp_path),
        datetime(2024, 5, 6, tzinfo=timezone.utc),
        min_revisit_bytes=4,
        file_bytes=1,
    )
    records = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("warc/*.warc.gz")
    ]
    assert all(record.startswith(b"WARC/1.1\r\n") for record in records)
    assert all(b"WARC-Date: 2024-05-06T00:00:00Z" in record for record in records)
    assert sorted(record.split(b"\r\n\r\n")[2] for record in records) == [
        b"",
        b"xxx",
        b"xxx",
        b"yyyy",
    ]
    with pytest.raises(FileExistsError):
        write_archive(pages_df, str(tmp_path))


def test_lookup_reads_few_blocks_and_finds_url_spanning_shards(
    spark, as_if_large, tmp_path, monkeypatch
):
    urls = [
        f"http://site{n % 7}.example/{n}" if n % 3 else "http://site3.example/"
        for n in range(900)
    ]
    pages_df = documents(
        spark,
        [(page_id, url, f"page {page_id}") for page_id, url in enumerate(urls)],
        PAGE_SCHEMA,
    )
    archive = write_archive(pages_df, str(tmp_path), lines_per_block=10)
    lookup_df = make_url_df(
        spark,
        "https://www.site3.example",
        "http://site3.example/10",
        "http://a.example/",
        "http://zz.zz/",
    )
    assert sorted(row.page_id for row in archive.fetch(lookup_df).collect()) == sorted(
        [10, *range(0, 900, 3)]
    )

    shards = pq.read_table(tmp_path / "index" / "shards.parquet").to_pylist()
    read_calls = []
    read_member = index.read_member
    assert (
        sum(
            shard["first_key"] <= "example,site3)/" <= shard["last_key"]
            for shard in shards
        )
        >= 3
    )
    monkeypatch.setattr(
        index,
        "read_member",
        lambda *args: read_calls.append(args) or read_member(*args),
    )
    key = "example,site5)/5"
    (shard,) = (
        shard for shard in shards if shard["first_key"] <= key <= shard["last_key"]
    )
    folder = StorageFolder(str(tmp_path / "index"))
    matches = list(
        index._search_shard(folder, shard["blocks"], shard["directory"], [f"{key} "])
    )
    assert len(matches) == 1 and len(read_calls) <= 2


def test_prefix_and_domain_lookups_return_no_duplicates_or_false_matches(
    spark, as_if_large, tmp_path
):
    domain_hosts = ["shop.example", "eu.shop.example", "shop.example:8080"]
    hosts = [
        *domain_hosts,
        "shop-two.example",
        "shops.example",
        "myshop.example",
        "shop.example.test",
    ]
    paths = [
        "/",
        "/a",
        "/ab",
        *(f"/a/{name}" for name in "123é🙂"),
        "/a/1?page=2",
        "/b",
    ]
    url_parts = list(enumerate(product(hosts, paths)))
    pages_df = documents(
        spark,
        [
            (page_id, f"http://{host}{path}", path)
            for page_id, (host, path) in url_parts
        ],
        PAGE_SCHEMA,
    )
    archive = write_archive(pages_df, str(tmp_path), lines_per_block=3)

    prefixes_df = make_url_df(
        spark,
        "shop.example/a/",
        "shop.example/a/1",
        "shop.example/a/",
        "shop.example/c",
        None,
    )
    expected_ids = [
        page_id
        for page_id, (host, path) in url_parts
        if host == "shop.example" and path.startswith("/a/")
    ]
    assert (
        sorted(row.page_id for row in archive.captures(prefixes_df, "prefix").collect())
        == expected_ids
    )

    domains_df = make_url_df(
        spark, "https://www.Shop.example:81/any", "eu.shop.example", "hop.example"
    )
    fetched = archive.fetch(domains_df, "domain").select("page_id", "payload").collect()
    assert sorted(fetched) == [
        (page_id, path.encode())
        for page_id, (host, path) in url_parts
        if host in domain_hosts
    ]
    with pytest.raises(ValueError, match="scope"):
        archive.captures(domains_df, "continent")


def test_response_shared_by_many_revisits_is_read_once_per_task(
    spark, tmp_path, monkeypatch
):
    pages_df = documents(
        spark,
        [
            (page_id, f"http://example.org/{page_id}", "not found")
            for page_id in range(50)
        ],
        PAGE_SCHEMA,
    )
    response, *revisits = (
        write_archive(pages_df, str(tmp_path))
        .captures(pages_df)
        .orderBy("page_id")
        .toArrow()
        .to_pylist()
    )
    source = {name: response[name] for name in ("file", "offset", "length")}
    revisit_batch = pa.RecordBatch.from_pylist(
        [revisit | {"source": source} for revisit in revisits]
    )
    read_calls, read_member = [], warc.read_member
    monkeypatch.setattr(
        warc, "read_member", lambda *args: read_calls.append(args) or read_member(*args)
    )
    records = warc._iter_task_records(
        StorageFolder(str(tmp_path / "warc")), [revisit_batch[:20], revisit_batch[20:]]
    )
    assert [(record["refers_to"], record["payload"]) for record in records] == [
        (0, b"not found")
    ] * 49
    assert len(read_calls) == 50


def test_fetch_raises_on_truncated_file(spark, tmp_path):
    pages_df = documents(
        spark, [(1, "http://example.org/", random_text(50, 1))], PAGE_SCHEMA
    )
    archive = write_archive(pages_df, str(tmp_path))
    (file,) = tmp_path.glob("warc/*.warc.gz")
    # Truncate the file to simulate corruption.
    file.write_bytes(file.read_bytes()[:-20])
    with pytest.raises(Exception, match="EOFError"):
        archive.fetch(pages_df).collect()
