"""Check that streaming jobs match batch results despite out-of-order data, duplicate deliveries and crashes."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_rows, assert_same_rows, collect_sorted_rows, run_sql
from vulncast.plans.collect import read_history
from vulncast.queries.catalog import get_reference_sql
from vulncast.queries.forecasts import FORECASTER
from vulncast.sources import schemas
from vulncast.sources.feeds import JSON_FEEDS
from vulncast.sources.store import TableVersions
from vulncast.sources.tables import read_table
from vulncast.streaming import predictions, records
from vulncast.streaming.job import read_parquet_stream
from vulncast.streaming.replay import replay


def forecast_job(scores, folder, data_dir):
    return predictions.refresh_forecasts(
        scores, read_history(scores.sparkSession, data_dir), FORECASTER, folder
    )


JOBS = {
    "stream_best_records": (
        "vuln_records",
        lambda df, folder, _: records.best_records(df, folder),
    ),
    "stream_category_series": (
        "vuln_records",
        lambda df, folder, _: records.category_series(df, folder),
    ),
    "stream_forecast_refresh": ("class_scores", forecast_job),
}


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before the commit", "after the commit"]
)
@pytest.mark.parametrize("name", JOBS)
def test_failed_batch_is_applied_exactly_once_after_restart(
    spark, odd_dir, tmp_path, monkeypatch, name, committed
):
    source, job_factory = JOBS[name]
    table = pq.read_table(f"{odd_dir}/{source}.parquet")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    original_commit = TableVersions.commit

    def build_job():
        return job_factory(
            read_parquet_stream(spark, str(input_dir), schemas.TABLES[source]),
            str(tmp_path / "job"),
            odd_dir,
        )

    def fail_on_commit(versions, version):
        if committed:
            original_commit(versions, version)
        raise RuntimeError("made-up crash")

    pq.write_table(table.slice(70), input_dir / "newer.parquet")
    build_job().catch_up()
    pq.write_table(table.slice(0, 70), input_dir / "late.parquet")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableVersions, "commit", fail_on_commit)
        build_job().catch_up()

    resumed_job = build_job()
    resumed_job.catch_up()
    assert_same_rows(resumed_job.read(), run_sql(get_reference_sql(name), odd_dir))


def test_ingest_deduplicates_redelivered_pages_and_skips_processed_files(
    spark, odd_dir, tmp_path
):
    def copy_and_ingest(filename):
        for feed in JSON_FEEDS:
            (tmp_path / feed.table).mkdir(exist_ok=True)
            shutil.copy(
                f"{odd_dir}/{feed.table}.parquet", tmp_path / feed.table / filename
            )
        pages = {
            feed.table: read_parquet_stream(
                spark, str(tmp_path / feed.table), schemas.PAGES
            )
            for feed in JSON_FEEDS
        }
        job = records.ingest_pages(pages, str(tmp_path / "job"))
        job.catch_up()
        return job.read()

    copy_and_ingest("first.parquet")
    # Corrupt the processed file so that any attempt to reread it fails.
    (tmp_path / "nvd_pages" / "first.parquet").write_bytes(b"spoilt")
    assert_same_rows(
        copy_and_ingest("again.parquet"),
        run_sql(get_reference_sql("incremental_ingest"), odd_dir),
    )

    rejected_sql = f"SELECT source, outcome, sum(pages) FROM ({get_reference_sql('feed_health')}) WHERE outcome NOT IN ('ok', 'empty')"
    skipped_df = (
        records.skipped_pages(spark, str(tmp_path / "job"))
        .read()
        .groupBy("source", "outcome")
        .count()
    )
    assert_rows(
        skipped_df,
        collect_sorted_rows(run_sql(f"{rejected_sql} GROUP BY ALL", odd_dir)),
    )


def test_small_state_uses_fewer_partitions_than_session_config(
    spark, odd_dir, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", "5000")
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{odd_dir}/vuln_records.parquet", tmp_path / "inbox")
    stream = read_parquet_stream(spark, str(tmp_path / "inbox"), schemas.VULN_RECORDS)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            spark.conf,
            "set",
            lambda *setting: pytest.fail(f"The shared session was changed: {setting}"),
        )
        records.category_series(stream, str(tmp_path / "job")).catch_up()

    assert len(list(tmp_path.glob("job/progress/state/0/[0-9]*"))) == 32
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_small_backfill_preserves_partition_count_for_growing_state(
    spark, odd_dir, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", "41")
    scores = {"scores": read_table(spark, odd_dir, "class_scores")}
    replay(
        scores,
        str(tmp_path),
        lambda streams, folder: forecast_job(streams["scores"], folder, odd_dir),
        1,
    )
    assert len(list(tmp_path.glob("job/progress/state/0/[0-9]*"))) == 41
