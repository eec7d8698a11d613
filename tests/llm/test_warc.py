"""Test WARC round trips and reading archives from other crawlers. All records are synthetic."""

import gzip
import io

import pytest

from natalis.llm import jobs, warc
from natalis.llm.warc_format import format_record, parse_records
from tests.llm.corpus import PAGES, generate_text, with_conflicting_columns
from tests.support.tables import bag, frame, collect_tuples

LONG, SHORT = "é" * 500, "é" * 499 + "x"
ROWS = [
    *((n, f"http://a.test/{n}", LONG) for n in (3, 1, 2)),
    (None, None, LONG),
    *((n, "http://a.test/same", SHORT) for n in (4, 5)),
    *[(6, "http://a.test/twice", generate_text(6, 400))] * 2,
    (7, "no address", None),
    (
        8,
        "http://a.test/\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0",
    ),
    (9, "http://a.test/𝐀", "<p>" * 1_000_000),
]


def record(
    record_type: str, record_id: str, *concurrent_ids: str, block: bytes = b""
) -> bytes:
    serialized = format_record(
        {"warc-type": record_type, "WARC-Record-ID": record_id}, block
    )
    link_headers = "".join(
        f"\r\nWARC-Concurrent-To: {linked_id}" for linked_id in concurrent_ids
    )
    return serialized.replace(b"WARC/1.1", b"WARC/1.0" + link_headers.encode())


def test_round_trip_preserves_page_bytes(spark, tmp_path):
    output_dir = str(tmp_path / "new archive")
    pages = with_conflicting_columns(
        frame(spark, PAGES, ROWS), "digest", "original"
    ).repartition(3)
    assert warc.write_archives(pages, output_dir) == len(ROWS)
    captures = warc.resolve_revisits(
        warc.assemble_captures(warc.read_records(spark, output_dir))
    )
    actual = []
    for row in captures.collect():
        (request,), (metadata,), response = (
            row.requests,
            row.metadata,
            (row.original or row).response,
        )
        assert response.digest_ok and request.http_head.startswith("GET /")
        actual += [
            (dict(metadata.fields).get("page-id"), response.payload.decode())
        ] * row.copies
    assert bag(actual) == bag(
        (page_id and str(page_id), html or "") for page_id, _, html in ROWS
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, output_dir)


def test_large_duplicate_payloads_become_revisits_of_last_page(
    spark, tmp_path, as_if_hot
):
    frame(spark, PAGES, ROWS).write.parquet(f"{tmp_path}/pages.parquet")
    index = jobs.archive_index(spark, str(tmp_path))
    revisits = dict.fromkeys([1, 2, None], ("revisit", 3))
    assert bag(
        index.select("page_id", "payload_bytes", "record_type", "refers_to")
    ) == bag(
        (
            page_id,
            len((html or "").encode()),
            *revisits.get(page_id, ("response", None)),
        )
        for page_id, _, html in ROWS
    )


def test_groups_records_across_files_regardless_of_link_direction(spark, tmp_path):
    records_a = [
        record("warcinfo", "i"),
        record("request", "q1"),
        record("request", "q2", "r2"),
    ]
    records_a += [
        record("metadata", "m1", "q1"),
        record("metadata", "m2", "q2", "gone"),
    ] * 2
    records_b = [
        record("response", "r1", "q1"),
        record("response", "r2"),
        record("resource", "r3"),
    ]
    records_b += [record("metadata", "m3", "r1"), record("request", "q4", "gone")]
    (tmp_path / "a.warc").write_bytes(b"".join(records_a))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records_b)))
    captures = warc.assemble_captures(warc.read_records(spark, str(tmp_path)))
    id_exprs = (
        f"{name}.record_id AS {name}" for name in ("response", "requests", "metadata")
    )
    assert sorted(collect_tuples(captures.selectExpr("capture_id", *id_exprs))) == [
        ("q4", None, ["q4"], []),
        ("r1", "r1", ["q1"], ["m1", "m3"]),
        ("r2", "r2", ["q2"], ["m2"]),
        ("r3", "r3", [], []),
    ]


@pytest.mark.parametrize(
    "damaged", [b"<html>", record("response", "r", block=b"12345678")[:-8]]
)
def test_corrupt_archive_raises(damaged):
    with pytest.raises(ValueError):
        list(parse_records(io.BytesIO(damaged)))


def test_handles_empty_input(spark, tmp_path):
    frame(spark, PAGES, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert jobs.archive_index(spark, str(tmp_path)).collect() == []
