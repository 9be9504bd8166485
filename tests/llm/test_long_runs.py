"""Test operators on runs of two million identical characters. Pipeline stages are covered by the pipeline tests."""

import hashlib
import zlib

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    documents,
    long_run_rows,
    packed,
    tokenizer_path,
    write_table,
)
from tests.llm.test_swap_packing import PIECE_COLUMNS, reference_pieces
from tests.llm.test_url_filter import pages
from tests.support import assert_rows
from vulncast.llm import queries, sentence_pieces, token_store

ROWS = long_run_rows()


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, rows=ROWS: query(
        spark, write_table(tmp_path, "documents", documents(spark, rows))
    ).toArrow()


def test_sentencepiece_round_trip(run):
    tokenizer = SentencePieceProcessor(
        model_file=tokenizer_path(sentence_pieces.DEFAULT_MODEL)
    )
    encoded_rows = [
        (
            doc_id,
            packed(tokenizer.encode(text, add_bos=True, add_eos=True)),
            text.encode(),
        )
        for doc_id, text in ROWS
    ]
    expected = [
        (doc_id, *(hashlib.sha256(payload).hexdigest() for payload in payloads))
        for doc_id, *payloads in encoded_rows
    ]
    assert_rows(
        run(queries.sentencepiece_round_trip),
        expected,
        "doc_id",
        "ids_sha256",
        "decoded_sha256",
    )


def test_url_verdicts(spark, tmp_path):
    folder = write_table(
        tmp_path,
        "pages",
        pages(spark, [f"http://{text}.net/es/{text}" for _, text in ROWS]),
    )
    expected = [(f"{text}.net", f"/es/{text}", "net/es/") for _, text in ROWS]
    assert_rows(queries.url_verdicts(spark, folder), expected, "host", "path", "rule")


def test_exact_duplicates(run):
    rows = [
        *ROWS,
        *((10 + doc_id, text + " ") for doc_id, text in ROWS),
        *((20 + doc_id, text[:-1] + "wxyz"[doc_id]) for doc_id, text in ROWS),
    ]
    expected = [(doc_id, doc_id + 10 if doc_id < 10 else doc_id) for doc_id, _ in rows]
    assert_rows(run(queries.exact_duplicates, rows), expected, "doc_id", "keep_id")


def test_token_files(run):
    tokenizer = Tokenizer.from_file(tokenizer_path(token_store.DEFAULT_TOKENIZER))
    expected = [
        (
            doc_id,
            zlib.crc32(
                packed([*tokenizer.encode(text, add_special_tokens=False).ids, 2])
            ),
        )
        for doc_id, text in ROWS
    ]
    assert_rows(run(queries.token_files), expected, "doc_id", "ids_crc32")


def test_secret_spans(run):
    # Dummy credential for testing.
    rows = [(doc_id, f"{text} token=made-up-for-this-test") for doc_id, text in ROWS]
    expected = [
        (doc_id, f"assign:{text.index('token=')}:{len(text)}") for doc_id, text in rows
    ]
    assert_rows(run(queries.secret_spans, rows), expected, "doc_id", "spans")


def test_pseudo_likelihoods(run):
    result = run(queries.pseudo_likelihoods)
    assert_rows(
        result,
        [(doc_id, len(text.split())) for doc_id, text in ROWS],
        "doc_id",
        "n_words",
    )
    assert all(1 < perplexity < 1000 for perplexity in result["perplexity"].to_pylist())


def test_best_fit_sequences(run):
    assert_rows(run(queries.best_fit_sequences), reference_pieces(ROWS), *PIECE_COLUMNS)
