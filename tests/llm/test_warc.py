import gzip
from hashlib import sha256

import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, create_df
from tillworks.llm import warc

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(payload: bytes) -> bytes:
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {len(payload)}\r\n\r\n"
    )
    return header.encode() + payload + b"\r\n\r\n"


def read_payloads(spark, archive_dir, **options):
    records_df = warc.read_archives(
        warc.list_archive_files(spark, str(archive_dir)), **options
    )
    return [
        bytes(row.payload) for row in records_df.orderBy("path", "offset").collect()
    ]


@pytest.mark.parametrize("compress", [True, False])
def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path, compress):
    # The pages, including the header injection attempt in the first URL, are synthetic.
    embedded_records = (record(b"a quoted record") * 3).decode()
    pages = [
        (5, "http://a.example/\r\nWARC-Type: forged", "é" * 50, 2),
        (2, None, "é" * 50, None),
        (2, None, "é" * 50, None),
        (9, "http://b.example", "é" * 50, 2),
        (None, "http://c.example", "é" * 50, None),
        (10, "", "x" * 99, None),
        (11, "", "x" * 99, None),
        (12, "http://d.example", None, None),
        (13, "http://d.example", "", None),
        (14, "http://e.example", embedded_records, None),
        (-(2**40), "http://f.example", "<p>long</p>\r\n\r\n" * 300_000, None),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, [page[:3] for page in pages])
    )
    archive_dir = tmp_path / "two words"
    files_df = warc.write_archives(
        pages_df.coalesce(1), str(archive_dir), compress, archive_bytes=1500
    )
    assert files_df.count() > 1
    # Simulate an uncommitted file left behind by a failed task.
    (archive_dir / "pages-unfinished.warc").write_bytes(record(b"never committed"))

    expected = []
    for page_id, _, html, original_id in pages:
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        expected.append(
            (
                page_id,
                len(payload),
                sha256(payload).hexdigest(),
                record_type,
                original_id,
            )
        )
    records_df = warc.read_archives(warc.list_archive_files(spark, str(archive_dir)))
    assert_same_rows(warc.build_page_inventory(records_df), expected)
    assert records_df.filter("length(payload) = 100").count() == 3
    assert records_df.count() == len(pages)


@pytest.mark.parametrize("range_bytes", [150, 10**6])
def test_archives_nested_in_payloads_are_not_parsed_as_records(
    spark, tmp_path, range_bytes
):
    def wrap_in_gzip(data):
        return gzip.compress(data, compresslevel=0)

    # The last nested record ends at the same offset as its outer record, so it links to the next real one.
    nested_archives = [
        record(b"decoy") * 9,
        wrap_in_gzip(record(b"decoy")) * 5,
        record(b"decoy")[:-4],
    ]
    payloads = [
        b"first",
        *nested_archives,
        b"",
        b"WARC/1.0\r\nContent-Length: 99999999\r\n\r\n",
        b"last",
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(map(record, payloads)))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(wrap_in_gzip(record(payload)) for payload in payloads)
    )
    assert read_payloads(spark, tmp_path, range_bytes=range_bytes) == payloads * 2


def test_truncated_record_raises_unless_allow_damage_is_set(spark, tmp_path):
    # The second record is intentionally truncated.
    (tmp_path / "a.warc").write_bytes(record(b"whole") + record(b"cut off")[:-9])
    assert read_payloads(spark, tmp_path, allow_damage=True) == [b"whole"]
    with pytest.raises(Exception, match="no whole record at byte"):
        read_payloads(spark, tmp_path)


def test_empty_input_produces_no_archives(spark, tmp_path):
    files_df = warc.write_archives(
        create_df(spark, PAGES_SCHEMA, []), str(tmp_path / "archives")
    )
    assert warc.build_page_inventory(warc.read_archives(files_df)).collect() == []
