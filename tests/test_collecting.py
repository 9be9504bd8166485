"""Tests for feeds, bulk lists and stored tables. All malformed pages, lines and files are synthetic."""

import gzip
import json
import logging
import re
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    assert_same_rows,
    get_executed_plan,
    records,
    collect_sorted_rows,
    table,
    utc,
    write_tables,
)
from vulncast.operators.dedup import deduplicate_records
from vulncast.plans import archive, collect
from vulncast.sources import bulk_lists, feeds, store
from vulncast.sources.store import KeyedTable
from vulncast.sources.tables import create_literal_table, read_table

TOMORROW = datetime.now(timezone.utc) + timedelta(hours=30)


def page(page_id, body, status=200):
    text = body if isinstance(body, str | None) else json.dumps(body)
    return {
        "page_id": page_id,
        "fetched_at": utc(2024, 1, 1),
        "http_status": status,
        "body": text,
    }


def download(lists_dir, content: bytes):
    (lists_dir / "file_id=1").mkdir(parents=True)
    (lists_dir / "file_id=1" / "list.csv.gz").write_bytes(content)
    return str(lists_dir)


def test_page_outcomes(spark):
    cases = [
        ('{"vulns": [null]}', 200, "ok"),
        ('{"vulns": [{}]}', 206, "failed"),
        ('{"vulns": [{}]}', None, "failed"),
        ('{"vulns": [{}]} tail', 200, "malformed"),
        ('{"vulns": [{}]}}', 200, "malformed"),
        ('[{"vulns": [{}]}]', 200, "malformed"),
        ("{'vulns': [{}]}", 200, "malformed"),
        ('{"vulns": [{"id": "a"}, {"id"', 200, "malformed"),
        ('{"vulns": "none"}', 200, "malformed"),
        ('{"vulns": [{"affected": 3}]}', 200, "malformed"),
        (None, 200, "malformed"),
        ('\n{"errors": []}\n', 200, "empty"),
    ]
    pages_df = table(
        spark,
        "osv_pages",
        [page(n, body, status) for n, (body, status, _) in enumerate(cases)],
    )
    expected = [(n, outcome) for n, (_, _, outcome) in enumerate(cases)]
    assert_rows(feeds.parse_pages(pages_df, feeds.OSV), expected, "page_id", "outcome")


VALID_ADVISORIES = (
    '{"data":{"securityVulnerabilities":{"nodes":[{"advisory":{"ghsaId":"A"}}]}}}'
)
MALFORMED = {
    feeds.NVD: [
        '{"vulnerabilities":[{"cve":{"id":{"a":1}}}]}',
        '{"vulnerabilities":[{"cve":{"id":123}}]}',
        '{"vulnerabilities":[{"cve":{"id":true}}]}',
        '{"vulnerabilities":[{"cve":{"id":"A"}},{"cve":{"descriptions":[null,{"lang":"en","value":["a"]}]}}]}',
        '{"vulnerabilities":[{"cve":{"id":"A","metrics":{"cvssMetricV2":[{"baseScore":"5.0"}]}}}]}',
        '{"vulnerabilities":[{"cve":{"id":"A"}}]},"x":1',
        '{"vulnerabilities":[{"cve":{"id":"A"}}]},{}',
        '{"vulnerabilities":[{"cve":{"id":"A"}}]},{}]}',
        '{"vulnerabilities":[{"cve":{"id":"A"}}]},{}],"x":[1',
    ],
    feeds.OSV: [
        '{"vulns":[{"id":"A","affected":[1,"x",true]}]}',
        '{"vulns":[{"id":"A","affected":[""]}]}',
        '{"vulns":[{"id":"A","published":20240101}]}',
        '{"vulns":[{"id":{"a":1,"a":2}}]}',
        '{"vulns":[[]]}',
    ],
    feeds.ADVISORIES: [
        VALID_ADVISORIES + ',"errors":[{"message":"x"}]',
        VALID_ADVISORIES.replace('"A"', '"A","references":[{"url":1}]'),
        '{"errors":[{"message":429}]}',
    ],
}


@pytest.mark.parametrize("feed", MALFORMED, ids=lambda feed: feed.source)
def test_trailing_content_or_type_mismatch_marks_page_malformed(spark, feed):
    pages_df = table(
        spark,
        feed.table,
        [page(page_id, body) for page_id, body in enumerate(MALFORMED[feed])],
    ).repartition(2)
    expected = [(page_id, "malformed") for page_id in range(len(MALFORMED[feed]))]
    assert_rows(feeds.parse_pages(pages_df, feed), expected, "page_id", "outcome")
    assert_rows(feeds.extract_feed_records(pages_df, feed), [])


def test_accepts_json_like_strings_and_unknown_fields(spark):
    ids = ["123", "true", "null", '{"a":1}']
    entries = [
        {"id": vuln_id, "other": 1, "affected": [{"any": [1]}, None]} for vuln_id in ids
    ]
    result = feeds.extract_feed_records(
        table(spark, "osv_pages", [page(1, {"vulns": entries, "damage": 1})]), feeds.OSV
    )
    assert_rows(result, [(vuln_id, 4.0) for vuln_id in ids], "vuln_id", "severity")


def test_nvd_metric_fields_use_latest_available_cvss_version(spark):
    metrics = {
        "cvssMetricV31": [],
        "cvssMetricV30": [
            {"cvssData": {"baseScore": 7.5, "attackVector": "NETWORK"}},
            {"baseScore": 1},
        ],
        "cvssMetricV2": [{"baseScore": 5, "cvssData": {"attackComplexity": "LOW"}}],
    }
    descriptions = [
        {"lang": "fr", "value": "non"},
        {"lang": "en", "value": "weak cipher"},
        {"lang": "en", "value": "later"},
    ]
    body = {
        "vulnerabilities": [
            None,
            {"cve": {}},
            {"cve": {"metrics": metrics, "descriptions": descriptions}},
        ]
    }
    result = feeds.extract_feed_records(
        table(spark, "nvd_pages", [page(1, body)] * 2), feeds.NVD
    )
    assert_rows(
        result,
        [
            (
                1,
                2,
                "nvd",
                "",
                None,
                "weak cipher",
                7.5,
                "network",
                "",
                "Cryptographic Failures",
            )
        ],
    )


def test_strict_and_lenient_csv(spark):
    valid_lines = [' a ,x,"1, \\"2\\" \\\\"', 'f,,"' + 'word, \\"' * 30_000 + '"']
    malformed_lines = ["b,x", "", 'c,x,"open', 'd,x,st"ray']
    numbered_lines = enumerate(
        ["id,date,text", *valid_lines, *malformed_lines, "e,x,y,one too many"], start=1
    )
    lines_df = table(
        spark,
        "bulk_lines",
        [{"file_id": 1, "line_no": n, "raw_line": line} for n, line in numbered_lines],
    )
    unescaped_text = '1, "2" \\'
    long_row = ("f", 'word, "' * 30_000)

    strict_df = bulk_lists.parse_lines(lines_df)
    lenient_df = bulk_lists.parse_lines(lines_df, lenient=True)
    assert_rows(
        strict_df, [(" a ", unescaped_text), long_row], "vuln_id", "description"
    )
    assert_rows(
        lenient_df,
        [("a", unescaped_text), ("e", "y"), long_row],
        "vuln_id",
        "description",
    )


def test_long_lists_split_into_part_files_and_preserve_line_numbers(
    spark, odd_dir, tmp_path
):
    lines_df = read_table(spark, odd_dir, "bulk_lines").drop("fetched_at")
    bulk_lists.write_gzip_lists(lines_df, str(tmp_path / "lists"), lines_per_part=20)
    assert len(list(tmp_path.glob("lists/file_id=1/*/*.gz"))) == 4
    not_blank = F.col("raw_line") != ""
    loaded_df = bulk_lists.read_gzip_lists(spark, str(tmp_path / "lists"))
    assert_same_rows(loaded_df.filter(not_blank), lines_df.filter(not_blank))


@pytest.mark.parametrize(
    "name, pack", [("list.csv.gz", gzip.compress), ("list.csv", bytes)]
)
def test_large_file_is_numbered_in_order_and_parsed_in_parallel(
    spark, configure, tmp_path, name, pack
):
    configure("spark.sql.files.maxPartitionBytes", "100000")
    (tmp_path / "file_id=1").mkdir()
    (tmp_path / "file_id=1" / name).write_bytes(
        pack("".join(f"{n},,text\n" for n in range(1, 40_001)).encode())
    )
    parsed_df = bulk_lists.parse_lines(bulk_lists.read_gzip_lists(spark, str(tmp_path)))
    assert_rows(
        parsed_df, [(n, str(n)) for n in range(2, 40_001)], "line_no", "vuln_id"
    )
    assert (
        max(
            row_count
            for _, row_count in collect_sorted_rows(
                parsed_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 8000
    )


def test_bulk_cache_refreshes_only_after_expiry_with_valid_download(spark, tmp_path):
    def collect_ids(lists_dir, now=None):
        return collect_sorted_rows(
            collect.collect_bulk_list(spark, lists_dir, str(tmp_path / "cache"), now),
            "vuln_id",
        )

    first_dir = download(
        tmp_path / "first", gzip.compress(b"header\nA,2024-01-01,text\n")
    )
    second_dir = download(
        tmp_path / "second", gzip.compress(b'header\r\nB,2024-01-01,"text"\r\n')
    )
    missing_dir = str(tmp_path / "missing")

    with pytest.raises(AnalysisException):
        collect_ids(missing_dir)
    assert collect_ids(first_dir) == [("A",)]
    assert collect_ids(second_dir) == [("A",)]
    assert collect_ids(missing_dir, TOMORROW) == [("A",)]
    assert collect_ids(download(tmp_path / "broken", b"not gzip"), TOMORROW) == [("A",)]
    assert collect_ids(
        download(tmp_path / "empty", gzip.compress(b"header\n")), TOMORROW
    ) == [("A",)]
    assert collect_ids(second_dir, TOMORROW) == [("B",)]
    assert collect_ids(missing_dir) == [("B",)]


def test_collect_records_reports_rejected_pages_and_is_idempotent(
    spark, tmp_path, caplog
):
    osv_page = page(1, {"vulns": [{"id": "A"}, {"id": "B"}, {}, {}]})
    nvd_page = page(1, {"vulnerabilities": [{"cve": {"id": "A"}}]})
    inputs = {
        "nvd_pages": [nvd_page, page(2, "", 503)],
        "osv_pages": [osv_page, osv_page],
    }
    input_dir = write_tables(tmp_path / "in", inputs)
    output_dir = tmp_path / "out"
    with caplog.at_level(logging.INFO, "vulncast"):
        for _ in range(2):
            result = collect.collect_records(spark, input_dir, str(output_dir))
            assert_rows(
                result,
                [("nvd", "A"), ("osv", "B"), ("osv", ""), ("osv", "")],
                "source",
                "vuln_id",
            )

    assert sorted(
        partition_dir.name for partition_dir in output_dir.glob("records/source=*")
    ) == ["source=nvd", "source=osv"]
    assert_rows(
        spark.read.parquet(str(output_dir / "rejected_pages")), [("nvd", 2, "failed")]
    )
    assert_rows(
        spark.read.parquet(str(output_dir / "records_per_feed")),
        [("nvd", 1, 1), ("osv", 4, 3)],
    )
    assert "4 unique records in all" in caplog.text


def test_missing_feed_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        collect.collect_records(spark, str(tmp_path), str(tmp_path / "out"))


def test_save_snapshot_overwrites_previous_snapshot(spark, tmp_path):
    archive.save_snapshot(records(spark, {"source": "osv"}), str(tmp_path))
    latest_df = records(
        spark,
        {"source": "nvd", "severity": float("inf")},
        {"source": "NVD", "description": "\x00￿"},
    )
    archive.save_snapshot(latest_df, str(tmp_path))
    assert_same_rows(archive.load_snapshot(spark, str(tmp_path)), latest_df)


def test_deduplication_ignores_row_order_and_is_idempotent(spark, odd_dir):
    records_df = read_table(spark, odd_dir, "vuln_records")
    assert_same_rows(
        deduplicate_records(deduplicate_records(records_df.repartition(7))),
        deduplicate_records(records_df),
    )


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    existing_df = records(
        spark,
        *({"vuln_id": vuln_id, "source": "osv", "severity": 5.0} for vuln_id in "abc"),
    )
    incoming_df = records(
        spark,
        {"vuln_id": "a"},
        {"vuln_id": "b", "source": "osv"},
        {"vuln_id": "d"},
        {"vuln_id": ""},
    )
    record_store = archive.RecordStore(spark, str(tmp_path))
    record_store.start(existing_df)

    with pytest.raises(PySparkException):
        record_store.merge(
            incoming_df.withColumn(
                "description", F.raise_error(F.col("vuln_id")).cast("string")
            )
        )
    assert collect_sorted_rows(record_store.read(), "action") == [("kept",)] * 3

    expected = [
        ("a", None, "replaced"),
        ("b", 5.0, "kept"),
        ("c", 5.0, "kept"),
        ("d", None, "inserted"),
    ]
    for _ in range(2):
        record_store = archive.RecordStore(spark, str(tmp_path))
        record_store.start(existing_df)
        record_store.merge(incoming_df)
        assert_rows(record_store.read(), expected, "vuln_id", "severity", "action")


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_keyed_table_ignores_replayed_and_uncommitted_writes(spark, tmp_path):
    def make_counts_df(*rows):
        return create_literal_table(spark, rows, "key STRING, n LONG").coalesce(1)

    totals = KeyedTable(spark, str(tmp_path), ["key"], add_up, max_pending=2)
    with pytest.raises(FileNotFoundError):
        totals.read()
    totals.write(make_counts_df(("a", 1), (None, 1), ("c", 1), ("d", 1)), 0)
    make_counts_df(("a", 100)).write.parquet(str(tmp_path / "changes" / "1"))
    assert ("a", 1) in collect_sorted_rows(totals.read())

    for batch_id in (1, 1, 0):
        totals.write(make_counts_df(("a", 2)), batch_id)
    assert ("a", 3) in collect_sorted_rows(totals.read()) and totals.superseded() == []

    totals.write(make_counts_df((None, 5)), 2)
    assert_rows(
        spark.read.parquet(str(tmp_path / "full" / "2")),
        [("a", 3), (None, 6), ("c", 1), ("d", 1)],
    )
    assert totals.superseded() == [
        str(tmp_path / name) for name in ("full/0", "changes/1", "changes/2")
    ]


def make_unit_counts_df(spark, start, end):
    return spark.range(start, end, 1, 1).select(
        F.col("id").alias("key"), F.lit(1).cast("long").alias("n")
    )


def test_small_keyed_table_update_does_not_shuffle_unchanged_rows(
    spark, tmp_path, as_on_a_cluster, monkeypatch
):
    merge_input_counts = []
    totals = KeyedTable(
        spark,
        str(tmp_path),
        ["key"],
        lambda rows: merge_input_counts.append(rows.count()) or add_up(rows),
    )
    totals.write(make_unit_counts_df(spark, 0, 5000), 0)
    totals.write(make_unit_counts_df(spark, 4998, 5001), 1)
    expected = [(key, 2 if key in (4998, 4999) else 1) for key in range(5001)]

    current_df = totals.read()
    assert len(
        re.findall(r"\bExchange ", get_executed_plan(current_df))
    ) == 1 and merge_input_counts == [5]
    assert_rows(current_df, expected)
    monkeypatch.setattr(store, "MAX_BROADCAST_KEYS", 2)
    assert "Broadcast" not in get_executed_plan(totals.read())
    assert_rows(totals.read(), expected)


def test_small_writes_are_compacted_without_rewriting_full_snapshot(spark, tmp_path):
    totals = KeyedTable(spark, str(tmp_path), ["key"], add_up, max_pending=40)
    totals.write(make_unit_counts_df(spark, 0, 100_000), 0)
    for batch_id in range(1, 101):
        totals.write(
            make_unit_counts_df(spark, batch_id % 2, batch_id % 2 + 1), batch_id
        )
    assert [snapshot_dir.name for snapshot_dir in (tmp_path / "full").iterdir()] == [
        "0"
    ]
    assert totals.superseded() == [
        f"{tmp_path}/folded/40",
        *(f"{tmp_path}/changes/{n}" for n in range(1, 80)),
    ]
    assert_rows(totals.read().filter("n > 1"), [(0, 51), (1, 51)])

    totals.write(make_unit_counts_df(spark, 1, 200_000), 101)
    assert (
        spark.read.parquet(f"{tmp_path}/full/101").agg(F.sum("n")).first()[0]
        == 100_000 + 100 + 199_999
    )
    assert f"{tmp_path}/folded/79" in totals.superseded()
