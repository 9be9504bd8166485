"""End-to-end tests for the CLI commands."""

import shutil
from collections import Counter

import pytest

from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from vulncast.cli import main
from vulncast.queries import sql_fragments as sql
from vulncast.queries.catalog import QUERIES, get_reference_sql
from vulncast.rules.categories import CATEGORIES, CLASS_NAMES
from vulncast.rules.forecast import RESERVED_RISKS

pytestmark = pytest.mark.usefixtures("spark")

FORECAST_ARGS = ["--as-of", "2025-03-01", "--years", "2025", "2029"]


def run(command, input_dir, output_dir, *options):
    main([command, "--input", str(input_dir), "--output", str(output_dir), *options])


def test_list_and_query(sample_dir, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    main(["query", "top_categories", "--input", sample_dir])
    assert "Broken Access Control" in capsys.readouterr().out


def test_reruns_preserve_unrelated_files_in_output_dir(spark, odd_dir, tmp_path):
    (tmp_path / "mine.txt").write_text("kept")
    for _ in range(2):
        run("query", odd_dir, tmp_path, "latest_advisories")
        run("collect", odd_dir, tmp_path)
    assert (tmp_path / "mine.txt").read_text() == "kept"
    for table, query in {
        "latest_advisories": "latest_advisories",
        "advisories": "collect_package_advisories",
    }.items():
        assert_same_rows(
            spark.read.parquet(str(tmp_path / table)),
            run_sql(get_reference_sql(query), odd_dir),
        )
    rejection_reasons = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rejected_advisory_pages")), "outcome"
    )
    assert set(rejection_reasons) == {("failed",), ("malformed",), ("errors",)}


def test_report_with_built_in_history(spark, sample_dir, tmp_path, capsys):
    run(
        "report",
        sample_dir,
        tmp_path,
        *FORECAST_ARGS,
        "--built-in-history",
        "--show",
        "0",
    )
    assert "### 2021\n\n1. Broken Access Control\n" in capsys.readouterr().out

    def read_output(name, *columns):
        return collect_sorted_rows(spark.read.parquet(str(tmp_path / name)), *columns)

    records_sql = get_reference_sql("collect_vulnerability_records")
    counts = Counter(
        name
        for (name,) in collect_sorted_rows(
            run_sql(f"SELECT {sql.CATEGORY} FROM ({records_sql})", sample_dir)
        )
    )
    base_probs = dict(read_output("forecast", "vulnerability", "base_p"))
    for category, name in zip(CATEGORIES, CLASS_NAMES):
        share = counts[category] / counts.total()
        assert (
            share / 2
            <= base_probs[name]
            <= share + counts["Other"] / counts.total() + 0.05
        )

    names = [
        name
        for _, _, name in read_output(
            "final_lists", "target_year", "forecast_rank", "vulnerability"
        )
    ]
    assert sorted(names[:10]) == sorted(CLASS_NAMES)
    assert (
        names[10:15] == list(RESERVED_RISKS)
        and len(set(names[15:]) & set(CLASS_NAMES)) == 5
    )
    advisory_count_sql = (
        f"SELECT count(*) FROM ({get_reference_sql('collect_package_advisories')})"
    )
    totals_sql = f"SELECT count(*), avg(severity), {sql.HIGH_COUNT}, ({advisory_count_sql}) FROM ({records_sql})"
    (actual_totals,) = set(
        read_output(
            "final_lists", "records", "mean_severity", "high_count", "advisories"
        )
    )
    assert actual_totals == pytest.approx(
        collect_sorted_rows(run_sql(totals_sql, sample_dir))[0]
    )


def test_custom_keywords_apply_to_tagging_and_forecast_training(
    spark, odd_dir, tmp_path
):
    (tmp_path / "keywords.json").write_text(
        '{"Insecure Design": ["padding", "CATALOG"]}'
    )
    run(
        "forecast",
        odd_dir,
        tmp_path,
        *FORECAST_ARGS,
        "--built-in-history",
        "--keywords",
        str(tmp_path / "keywords.json"),
    )
    tags = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "records")), "impact_type"
    )
    assert set(tags) == {("Insecure Design",), ("Other",), (None,)}
    base_probs = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "forecast")).filter("base_p > 0"),
        "vulnerability",
        "base_p",
    )
    assert set(base_probs) == {("Insecure Design", 1.0)}


def test_train_then_classify(spark, odd_dir, tmp_path):
    run("train", odd_dir, tmp_path / "model", "--iterations", "2")
    run("classify", odd_dir, tmp_path, "--model", str(tmp_path / "model"))
    assert (
        spark.read.parquet(str(tmp_path / "classified"))
        .dropna(subset="primary_category")
        .count()
        == 200
    )


def test_ingest(spark, odd_dir, tmp_path):
    for table in ("nvd_pages", "advisory_pages", "osv_pages"):
        (tmp_path / "inbox" / table).mkdir(parents=True)
        shutil.copy(f"{odd_dir}/{table}.parquet", tmp_path / "inbox" / table)
    run("ingest", tmp_path / "inbox", tmp_path / "job")
    stored_df = spark.read.parquet(str(tmp_path / "job" / "table" / "full" / "0"))
    assert (
        stored_df.count()
        == run_sql(get_reference_sql("incremental_ingest"), odd_dir).num_rows
    )
