"""Tests for WARC round trips and fixity audits of deliberately corrupted replicas."""

import gzip
import random
import shutil
from datetime import UTC, datetime

import pytest

from loadstone.llm import fixity
from loadstone.llm.tables import SCHEMAS
from loadstone.llm.warc import read_warc, write_warc
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support import assert_rows, with_failing_column, frame

CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
INDEX_COLUMNS = ["file", "ordinal", "offset", "length", "sha256"]
PAGES = [
    (n, f"https://example.org/{n}", random_text(random.Random(n), 30))
    for n in range(600)
]


def write_archive(spark, archive_dir, rows, **options):
    pages = with_conflicting_columns(frame(spark, SCHEMAS["pages"], rows)).coalesce(1)
    return write_warc(pages, str(archive_dir), CAPTURED_AT, **options)


@pytest.fixture(scope="module")
def primary(spark, tmp_path_factory):
    """Write about twenty WARC files and return their directory and index."""
    archive_dir = tmp_path_factory.mktemp("primary")
    return archive_dir, write_archive(spark, archive_dir, PAGES, file_bytes=12_000)


def test_round_trips_edge_case_pages(spark, tmp_path):
    long_page = random_text(random.Random(1), 200_000)
    rows = [(1, "u", "é\r\n\r\nWARC/1.1\r\n")] * 2 + [(2, " u ", long_page)]
    archive_dir = tmp_path / "with space"
    index = write_archive(
        spark,
        archive_dir,
        [*rows, (None, None, None), (3, "u\r\nContent-Length: 0", "")],
    )
    records = read_warc(spark, str(archive_dir))
    expected = [*rows, (None, "", ""), (3, "u%0D%0AContent-Length: 0", "")]
    assert_rows(records.selectExpr("page_id", "url", "string(payload)"), expected)
    assert_rows(records.select(INDEX_COLUMNS), index.select(INDEX_COLUMNS).collect())
    dated_records = records.where("date = '2024-05-06T07:08:09Z'")
    assert dated_records.select("record_id").distinct().count() == 5


def test_reads_http_responses_from_third_party_archives(spark, tmp_path):
    http_response = b"HTTP/1.1 200 OK\r\nServer: test\r\n\r\n<p>hello</p>"
    warc_header = b"WARC/1.0\r\nwarc-type: response\r\nContent-Type: application/http; msgtype=response"
    record = warc_header + b"\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        len(http_response),
        http_response,
    )
    (tmp_path / "crawl 1.warc.gz").write_bytes(gzip.compress(record) * 2)
    result = read_warc(spark, str(tmp_path)).select("ordinal", "type", "url", "payload")
    assert_rows(result, [(n, "response", None, b"<p>hello</p>") for n in range(2)])


def test_rewrite_produces_same_file_names(spark, primary):
    archive_dir, index = primary
    write_archive(spark, archive_dir, PAGES, file_bytes=12_000)
    assert {path.name for path in archive_dir.iterdir()} == {
        row.file for row in index.collect()
    }


def test_audit_locates_all_corruption_types(spark, primary, tmp_path):
    archive_dir, index = primary
    records = {(row.file, row.ordinal): row for row in index.collect()}
    files = sorted({file for file, ordinal in records if ordinal == 20})
    altered, truncated, extended, missing = files[:4]
    for path in archive_dir.iterdir():
        content = bytearray(path.read_bytes())
        if path.name == altered:
            content[records[altered, 17].offset] ^= 1
        if path.name == truncated:
            del content[records[truncated, 19].offset + 1 :]
        if path.name != missing:
            (tmp_path / path.name).write_bytes(
                content + b"more" * (path.name == extended)
            )

    expected = [(altered, 17, "altered")]
    expected += [
        (file, n, "truncated") for file, n in records if file == truncated and n >= 19
    ]
    expected += [(file, n, "missing") for file, n in records if file == missing]
    expected += [(extended, sum(file == extended for file, _ in records), "trailing")]
    null_entry = frame(spark, "file string", [(None,)])
    edge_case_index = with_conflicting_columns(
        index.union(index).unionByName(null_entry, True)
    )
    report = fixity.audit_replicas(
        edge_case_index, {"home": str(archive_dir), "away": str(tmp_path)}
    )
    assert_rows(
        report.select("replica", "intact", "file", "ordinal", "fault"),
        [("away", ["home"], *fault) for fault in expected],
    )


def test_intact_replicas_are_compared_by_root_hash_only(primary):
    archive_dir, index = primary
    forest = fixity.build_merkle_forest(
        fixity.indexed_ranges(index), {"a": str(archive_dir), "b": str(archive_dir)}
    )
    roots, *lower_levels = forest.levels
    assert roots.count() == 3 and roots.select("sha256").distinct().count() == 1
    failing_levels = [with_failing_column(level, "sha256") for level in lower_levels]
    assert (
        fixity.diff_merkle_trees(
            forest._replace(levels=[roots, *failing_levels])
        ).collect()
        == []
    )


def test_merkle_diff_isolates_corrupt_byte_to_one_subtree(primary, tmp_path):
    archive_dir, index = primary
    mirror = shutil.copytree(archive_dir, tmp_path / "mirror")
    corrupt_file = next(mirror.iterdir())
    corrupt_file.write_bytes(b"?" + corrupt_file.read_bytes()[1:])
    forest = fixity.build_merkle_forest(
        fixity.indexed_ranges(index), {"mirror": str(mirror)}
    )
    assert (
        0 < fixity.diff_merkle_trees(forest).where("replica = 'mirror'").count() <= 16
    )


def test_empty_archive_passes_audit(spark, tmp_path):
    index = write_archive(spark, tmp_path, [])
    assert read_warc(spark, str(tmp_path)).collect() == []
    assert fixity.audit_replicas(index, {"only": str(tmp_path)}).collect() == []
