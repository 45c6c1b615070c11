"""Tests for WARC reading, writing and deduplication. All pages and archives are synthetic."""

import base64
import gzip
import hashlib
import io

import pytest

from footfall.llm import warc, warc_records
from tests.builders import frame
from tests.compare import assert_rows_equal, records
from tests.llm.corpus import add_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
HTML_WITH_WARC_HEADER = "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n</p>"


def round_trip_warc(spark, tmp_path, pages, **options):
    pages_df = add_conflicting_columns(
        frame(spark, pages, PAGE_SCHEMA).repartition(3), "payload"
    )
    assert warc.write_pages(pages_df, f"{tmp_path}/raw") == len(pages)
    assert warc.deduplicate(
        spark, f"{tmp_path}/raw", f"{tmp_path}/lean", **options
    ) == len(pages)
    return warc.resolve_revisits(warc.read(spark, f"{tmp_path}/lean", payloads=True))


def make_raw_record(block: bytes, **fields: str) -> bytes:
    headers = "".join(
        f"{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    return (
        f"WARC/1.0\r\n{headers}content-length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, tmp_path, join_strategy
):
    cases = [
        *((n, HTML_WITH_WARC_HEADER, 29) for n in range(29)),
        (29, HTML_WITH_WARC_HEADER, None),
        (29, HTML_WITH_WARC_HEADER, 29),
        (None, HTML_WITH_WARC_HEADER, 29),
        (40, None, 41),
        (41, "", None),
        (None, "x" * 3_000_000, None),
    ]
    urls = ["https://a.example/é", None, "https://a.example/\r\nWARC-Type: revisit"]
    pages = [(page_id, urls[n % 3], html) for n, (page_id, html, _) in enumerate(cases)]
    result_df = round_trip_warc(spark, tmp_path, pages)

    def make_expected_row(
        page_id: int | None, html: str | None, refers_to: int | None
    ) -> tuple:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if refers_to else "response"
        return page_id, record_type, refers_to, len(payload), digest, payload

    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert_rows_equal(
        result_df.select(*columns), [make_expected_row(*case) for case in cases]
    )
    records_by_id = {
        row["record_id"]: row for row in records(result_df.drop("payload"))
    }
    assert len(records_by_id) == len(cases)
    for row in records_by_id.values():
        assert (
            records_by_id.get(row["refers_to_record"], {}).get("page_id")
            == row["refers_to"]
        )
    raw_bytes, deduplicated_bytes = (
        b"".join(
            gzip.decompress(file.read_bytes()) for file in (tmp_path / name).iterdir()
        )
        for name in ("raw", "lean")
    )
    assert deduplicated_bytes.count(HTML_WITH_WARC_HEADER.encode()) == 1
    assert not any(record_id.encode() in raw_bytes for record_id in records_by_id)


def test_payloads_below_min_bytes_are_not_deduplicated(spark, tmp_path):
    pages = [(n, None, html) for n, html in enumerate(["abc", "abc", "abcd", "abcd"])]
    result_df = round_trip_warc(spark, tmp_path, pages, min_bytes=4)
    assert_rows_equal(
        result_df.select("page_id", "refers_to"),
        [(0, None), (1, None), (2, 3), (3, None)],
    )


def test_deduplication_preserves_third_party_records_and_references(spark, tmp_path):
    http_fields = {"content_type": "application/http"}
    response_header = b"HTTP/1.0 200 OK\n\n"
    body_digest = f"sha1:{warc_records.digest(b'body')}"
    raw_records = [
        make_raw_record(
            response_header + b"body",
            warc_type="response",
            warc_record_id="<a>",
            **http_fields,
        ),
        make_raw_record(
            b"GET /",
            warc_type="request",
            warc_record_id="<b>",
            warc_concurrent_to="<a>",
        ),
        make_raw_record(
            b"",
            warc_type="revisit",
            warc_payload_digest=body_digest,
            warc_refers_to="<a>",
        ),
        make_raw_record(
            b"",
            warc_type="revisit",
            warc_payload_digest="sha1:X",
            warc_refers_to="<far>",
        ),
        make_raw_record(
            response_header + b"body",
            warc_type="response",
            warc_record_id="<c>",
            **http_fields,
        ),
    ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(raw_records))
    warc.deduplicate(spark, str(tmp_path), f"{tmp_path}/lean")
    [file] = (tmp_path / "lean").iterdir()
    buffer = io.BytesIO(file.read_bytes())
    _, first, request, revisit, external_revisit, last = warc_records.read_records(
        buffer, file.name
    )
    assert (first.get("WARC-Type"), first.block) == ("revisit", response_header)
    assert request.get("WARC-Concurrent-To") == first.get("WARC-Record-ID") != "<a>"
    assert {r.get("WARC-Refers-To") for r in (first, revisit)} == {
        last.get("WARC-Record-ID")
    }
    assert external_revisit.get("WARC-Refers-To") == "<far>"
    resolved_df = warc.resolve_revisits(warc.read(spark, f"{tmp_path}/lean"))
    assert_rows_equal(
        resolved_df.select("payload_bytes", "resolved"),
        [*[(4, True)] * 3, (None, False)],
    )


@pytest.mark.parametrize(
    "content", [b"<html>", make_raw_record(b"payload")[:-8], b"WARC/1.1\r\nA: b"]
)
def test_corrupt_archive_raises_error(content):
    with pytest.raises(warc_records.CorruptArchiveError, match="bad.warc"):
        list(warc_records.read_records(io.BytesIO(content), "bad.warc"))


def test_handles_empty_input(spark, tmp_path):
    assert round_trip_warc(spark, tmp_path, []).isEmpty()
