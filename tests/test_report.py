from tests.support import (
    assert_same_rows,
    record_rows,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from vulncast.operators.advisories import with_severity
from vulncast.operators.dedup import deduplicate_records
from vulncast.plans.collect import read_history
from vulncast.plans.report import publish_report
from vulncast.queries import reports
from vulncast.queries.catalog import get_reference_sql
from vulncast.rules.forecast import RESERVED_RISKS
from vulncast.sources.tables import read_table

TABLES = {
    "near_list": f"SELECT * FROM ({get_reference_sql('unique_top_ten')}) WHERE target_year = 2025",
    "far_list": f"SELECT * FROM ({get_reference_sql('reserved_top_ten')}) WHERE target_year = 2029",
    "past_editions": get_reference_sql("ranked_lists"),
    "key_changes": get_reference_sql("key_changes"),
    "forecast_diff": get_reference_sql("forecast_diff"),
    "record_series": get_reference_sql("severity_series"),
    "advisory_series": get_reference_sql("advisory_series"),
    "cover_sheet": get_reference_sql("publish_report"),
}


def test_republishing_report_overwrites_all_tables(
    spark, sample_dir, odd_dir, tmp_path
):
    for data_dir in (sample_dir, odd_dir):
        candidates = read_table(spark, data_dir, "forecast_candidates")
        history = read_history(spark, data_dir)
        records = deduplicate_records(read_table(spark, data_dir, "vuln_records"))
        advisories = with_severity(read_table(spark, data_dir, "package_advisories"))
        publish_report(
            candidates, history, records, advisories, str(tmp_path), 2025, 2029
        )

    for name, statement in TABLES.items():
        assert_same_rows(
            spark.read.parquet(str(tmp_path / name)), run_sql(statement, odd_dir)
        )
    near_movement_df = spark.read.parquet(str(tmp_path / "rank_movement")).filter(
        "target_year = 2025"
    )
    assert_same_rows(
        near_movement_df,
        reports.rank_movement(spark, odd_dir).filter("target_year = 2025"),
    )


def test_each_document_matches_its_segment_data(spark, odd_dir):
    documents = dict(collect_sorted_rows(reports.report_documents(spark, odd_dir)))

    def get_section_lines(segment, heading):
        return (
            documents[segment]
            .partition(f"## {heading}\n\n")[2]
            .split("\n\n")[0]
            .splitlines()
        )

    forecast_df = reports.unique_top_ten(spark, odd_dir).filter("target_year = 2025")
    rows = collect_sorted_rows(
        forecast_df,
        "segment_id",
        "forecast_rank",
        "vulnerability",
        "confidence",
        "factors",
    )
    change_segments = [
        segment
        for (segment,) in collect_sorted_rows(
            reports.key_changes(spark, odd_dir), "segment_id"
        )
    ]
    assert set(documents) == {row[0] for row in rows}
    for segment, text in documents.items():
        expected_lines = [
            f"{rank}. {name} ({confidence:.1%})"
            + (f": {factors[0]}" if factors else "")
            for row_segment, rank, name, confidence, factors in rows
            if row_segment == segment
        ]
        assert get_section_lines(segment, "Forecast for 2025") == expected_lines
        assert len(
            get_section_lines(segment, "Changes from the current list")
        ) == change_segments.count(segment)
        assert "and 150 package advisories" in text and "null" not in text


def test_document_shows_factors_high_severity_share_and_largest_confidence_changes_first(
    spark, tmp_path
):
    candidates = [
        (2025, "AI/ML Security Vulnerabilities", 0.5, ["one reason", "another"]),
        (2025, "Slipping", 0.45, None),
        (2025, "Quantum Computing Threats", 0.42, []),
        (2029, "Slipping", 0.25, None),
    ]
    fields = ("target_year", "vulnerability", "confidence", "factors")
    tables = {
        "forecast_candidates": [
            {"candidate_id": n, "segment_id": 1, **dict(zip(fields, row))}
            for n, row in enumerate(candidates)
        ],
        "vuln_records": record_rows({"severity": 7.0}, {"severity": 1.0}, {}),
    }
    ((_, text),) = collect_sorted_rows(
        reports.report_documents(spark, write_tables(tmp_path, tables))
    )
    assert "3 records (mean severity 4.00, 1 or 33.3% of high severity)" in text
    assert (
        "1. AI/ML Security Vulnerabilities (50.0%): one reason; another\n2. Slipping (45.0%)\n"
        in text
    )
    assert text.partition("## From 2025 to 2029\n\n")[2].splitlines()[:2] == [
        "- Slipping goes from rank 2 to 6; confidence 45.0% to 25.0% (-20.0 points)",
        "- Injection goes from rank 4 to 7; confidence 40.0% to 20.0% (-20.0 points)",
    ]
    assert "- Supply Chain Integrity emerges at rank 3 with confidence 85.0%" in text

    tables["forecast_candidates"] = [
        {
            "candidate_id": n,
            "segment_id": 1,
            "target_year": year,
            "vulnerability": name,
            "confidence": 0.7 - n / 100,
        }
        for year in (2025, 2029)
        for n, name in enumerate(RESERVED_RISKS)
    ]
    ((_, text),) = collect_sorted_rows(
        reports.report_documents(spark, write_tables(tmp_path, tables))
    )
    assert (
        "- AI/ML Security Vulnerabilities stays at rank 1; confidence 70.0% to 95.0% (+25.0 points)"
        in text
    )
