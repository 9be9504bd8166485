import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    edge_case_rows,
    run_sql,
    with_extra_columns,
    write_table,
)
from tests.support import assert_rows, assert_same_rows
from vulncast.llm import bloom, exact_dedup, queries
from vulncast.llm.exact_dedup import drop_exact_duplicates, with_exact_duplicate_groups
from vulncast.operators import skew

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for members in map(sorted, groups.values()):
        yield from (
            (doc_id, members[0][2], len(members), not rank)
            for rank, (_, _, doc_id) in enumerate(members)
        )


def test_matches_brute_force_on_random_rows_and_edge_cases(spark):
    rng = random.Random(1)
    rows = edge_case_rows() + [
        (n, "".join(rng.choices("aé \n", k=rng.randrange(14))))
        for n in range(200, 2000)
    ]
    assert_rows(
        with_exact_duplicate_groups(documents(spark, rows), prefix_bytes=5),
        brute_force_groups(rows),
        *RESULT_COLUMNS,
    )


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_only_duplicate_candidates_are_fully_hashed_with_saturated_bloom_filters(
    spark, monkeypatch, may_broadcast
):
    def hash_or_fail_on_unique(content):
        return F.when(
            content.cast("string").contains("alone"), F.raise_error("hashed")
        ).otherwise(F.sha2(content, 256))

    monkeypatch.setattr(bloom, "MAX_BITS", 64)
    monkeypatch.setattr(exact_dedup, "full_hash", hash_or_fail_on_unique)
    if not may_broadcast:
        monkeypatch.setattr(skew, "collect_if_small", lambda *_: None)
    rows = [
        (n, f"{n:04} alone" if n % 3 == 0 else f"{n // 3:04} twin{n % 2 * (n % 5)}")
        for n in range(900)
    ]
    assert_rows(
        with_exact_duplicate_groups(documents(spark, rows), prefix_bytes=6),
        brute_force_groups(rows),
        *RESULT_COLUMNS,
    )


def test_each_refinement_step_separates_distinct_texts(spark):
    texts = [
        "longer than the others",
        "Xbcdef",
        "abcdeX",
        "abcdef",
        "a b\tc\r\nd\x0be\x0cf",
        "abc def",
        "abc\u00a0def",
    ]
    result = with_exact_duplicate_groups(
        documents(spark, enumerate(texts)), prefix_bytes=3
    )
    expected_unique = [(doc_id, doc_id, 1, True) for doc_id in (0, 1, 2, 6)]
    assert_rows(
        result,
        [*expected_unique, (3, 4, 3, False), (4, 4, 3, True), (5, 4, 3, False)],
        *RESULT_COLUMNS,
    )


def test_handles_ties_nulls_and_duplicate_rows(spark):
    rows = [
        (5, "é é"),
        (5, "é é"),
        (None, "é\té"),
        (6, " éé"),
        (9, None),
        (8, ""),
        (None, "alone"),
    ]
    expected_ties = [
        (5, 5, 4, True),
        (5, 5, 4, False),
        (None, 5, 4, False),
        (6, 5, 4, False),
    ]
    expected_others = [(9, 8, 2, False), (8, 8, 2, True), (None, None, 1, True)]
    assert_rows(
        with_exact_duplicate_groups(documents(spark, rows)),
        expected_ties + expected_others,
        *RESULT_COLUMNS,
    )


def test_handles_skewed_group_with_saturated_bloom_filters(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_BITS", 64)
    rows = [(n, "copy" if n % 3 == 0 else f"text {n // 3}") for n in range(3000)]
    expected = [
        (n, 0, 1000, n == 0) if n % 3 == 0 else (n, n - n % 3 + 1, 2, n % 3 == 1)
        for n in range(3000)
    ]
    assert_rows(
        with_exact_duplicate_groups(documents(spark, rows)), expected, *RESULT_COLUMNS
    )


def test_preserves_extra_columns(spark):
    extra_columns = (
        "row",
        "content",
        "claim",
        "tag",
        "digest",
        "size",
        "best",
        "length",
        "document",
    )
    docs = with_extra_columns(
        documents(spark, [(1, "a"), (2, "a"), (3, "b")]), "kept", *extra_columns
    )
    assert_extra_columns_preserved(with_exact_duplicate_groups(docs), *extra_columns)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df, [(1, "a", "kept"), (3, "b", "kept")], "doc_id", "text", "kept"
    )


def test_handles_empty_input(spark):
    assert_rows(with_exact_duplicate_groups(documents(spark, [])), [])


def test_query_matches_reference_sql(spark, larger_dir, tmp_path):
    for folder in (
        larger_dir,
        write_table(tmp_path, "documents", documents(spark, edge_case_rows())),
    ):
        expected = run_sql(queries.EXACT_DUPLICATES_SQL, folder, "documents")
        assert_same_rows(queries.exact_duplicates(spark, folder), expected)
