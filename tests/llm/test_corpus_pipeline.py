from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    documents,
    long_run_rows,
    edge_case_rows,
    packed,
    generate_text,
    tokenizer_path,
    with_extra_columns,
    write_table,
)
from tests.llm.test_line_dedup import brute_force_line_dedup as lines_by_brute_force
from tests.llm.test_packing import reference_token_ids
from tests.llm.test_quality import brute_force_passes_quality
from tests.support import assert_rows, collect_sorted_rows

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]
EDGE_CASE_ROWS = edge_case_rows() + [
    (200 + doc_id, text) for doc_id, text in long_run_rows()
]


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path):
    clean_text, shared_line, unique_line, secret_prefix = (
        generate_text(seed, 200, vocabulary=50_000) for seed in range(4)
    )
    rows = [
        (1, clean_text),
        (2, "too short"),
        (3, f"{shared_line}\n{unique_line}"),
        (4, clean_text),
        # Dummy credential for testing.
        (5, f"{secret_prefix} password = made-up-for-this-test\n{shared_line} again"),
        (
            6,
            " ".join(clean_text.split()[:100])
            + "\n"
            + " ".join(clean_text.split()[100:]),
        ),
    ]
    result = corpus_pipeline.run(
        spark, write_table(tmp_path, "documents", documents(spark, rows))
    )

    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    expected_texts = {
        1: clean_text,
        3: f"{shared_line}\n{unique_line}",
        5: f"{secret_prefix} password = [SECRET]",
    }
    expected = [
        (doc_id, packed([*tokenizer.encode(text, add_special_tokens=False).ids, 2]))
        for doc_id, text in expected_texts.items()
    ]
    assert_rows(result, expected, "doc_id", "ids")


def run_stage(spark, name, rows):
    docs = with_extra_columns(
        documents(spark, rows), "kept", "secrets", "n_lines", "tag", "key", "ids"
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "unused")
    assert name == STAGE_NAMES[-1] or result.dtypes == documents(spark, []).dtypes
    return result.toArrow()


def test_quality_rules_on_edge_cases(spark):
    expected = [row for row in EDGE_CASE_ROWS if brute_force_passes_quality(row[1])]
    assert_rows(
        run_stage(spark, "quality_rules", EDGE_CASE_ROWS), expected, "doc_id", "text"
    )


def test_line_dedup_on_edge_cases(spark):
    deduped_rows = [
        (doc_id, text)
        for doc_id, text, n_lines, removed in lines_by_brute_force(EDGE_CASE_ROWS)
        if not removed or len(removed) < n_lines
    ]
    expected = [
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in deduped_rows
    ]
    assert_rows(
        run_stage(spark, "line_dedup", EDGE_CASE_ROWS),
        expected,
        "doc_id",
        "text",
        "n_chars",
    )


def test_near_dedup_on_edge_cases(spark):
    # The only near duplicates in this data are texts with identical words.
    rows_by_id_desc = sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is None, row[0]), reverse=True
    )
    expected = {
        tuple((text or "").encode().split()): (doc_id, text)
        for doc_id, text in rows_by_id_desc
    }.values()
    assert_rows(
        run_stage(spark, "simhash_near_dedup", EDGE_CASE_ROWS),
        expected,
        "doc_id",
        "text",
    )


def test_secret_scans_on_edge_cases(spark):
    assert_rows(
        run_stage(spark, "secret_scans", EDGE_CASE_ROWS),
        EDGE_CASE_ROWS,
        "doc_id",
        "text",
    )


def test_packing_on_edge_cases(spark):
    pieces = collect_sorted_rows(
        run_stage(spark, "packing", EDGE_CASE_ROWS), "doc_id", "start", "ids"
    )
    decoded_pieces = [
        (doc_id, start, np.frombuffer(ids, "<u4").tolist())
        for doc_id, start, ids in pieces
    ]
    expected = Counter(
        (doc_id, *indexed_token)
        for doc_id, ids in reference_token_ids(EDGE_CASE_ROWS)
        for indexed_token in enumerate(ids)
    )
    assert (
        Counter(
            (doc_id, *indexed_token)
            for doc_id, start, ids in decoded_pieces
            for indexed_token in enumerate(ids, start)
        )
        == expected
    )


@pytest.mark.parametrize("name", STAGE_NAMES)
def test_stage_handles_empty_input(spark, name):
    assert_rows(run_stage(spark, name, []), [])


def test_redaction_recomputes_n_chars(spark):
    # Dummy credential for testing.
    docs = documents(spark, [(1, "é token: made-up-for-this-test"), (2, None)])
    result = corpus_pipeline.redact_secrets(spark, docs, "unused")
    assert_rows(result, [("é token: [SECRET]", 17), (None, None)], "text", "n_chars")
