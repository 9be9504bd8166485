import hashlib
import math
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    edge_case_rows,
    packed,
    sample_rows,
    tokenizer_path,
    with_extra_columns,
)
from tests.support import assert_rows, get_executed_plan
from vulncast.llm import queries, sentence_pieces
from vulncast.llm.batches import TokenIdLists
from vulncast.llm.sentence_pieces import DEFAULT_MODEL, PieceCodec, PrefixTable
from vulncast.llm.vocabularies import DistributedTokenizerFile

deterministic_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(DEFAULT_MODEL))


@pytest.fixture(scope="module")
def codec():
    return DistributedTokenizerFile.read(DEFAULT_MODEL, PieceCodec).get()


def reference_bpe_split(word, scores):
    symbols = list(word)
    while True:
        pair_scores = [
            scores.get(left + right, -math.inf)
            for left, right in zip(symbols, symbols[1:])
        ]
        if max(pair_scores, default=-math.inf) == -math.inf:
            return symbols
        merge_index = pair_scores.index(max(pair_scores))
        symbols[merge_index : merge_index + 2] = [
            "".join(symbols[merge_index : merge_index + 2])
        ]


@deterministic_settings
@given(
    st.dictionaries(st.text("ab", min_size=1, max_size=4), st.integers(0, 4)),
    st.text("aabbc", max_size=40),
)
def test_prefix_table_matches_reference_bpe_including_tied_scores(scores, word):
    assert PrefixTable(scores).split(word) == reference_bpe_split(word, scores)


@deterministic_settings
@given(
    st.lists(
        st.integers(259, 31_999)
        | st.text(" ▁\n\r.,ae", max_size=20)
        | st.text(max_size=4),
        max_size=30,
    )
)
def test_encode_matches_sentencepiece_for_mixed_pieces_and_characters(
    library, codec, parts
):
    text = "".join(
        part if isinstance(part, str) else library.id_to_piece(part).lstrip("▁")
        for part in parts
    )
    encoded = codec.encode(pa.array([text]), begin_and_end=False)
    assert encoded.ids.tolist() == library.encode(text)
    assert codec.decode(encoded).to_pylist() == [text.replace("▁", " ")]


@deterministic_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 1, 2, 35, 131, 172, 198, 229, 259, 272, 28705]),
            max_size=5,
        ),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(library, codec, id_lists):
    assert codec.decode(TokenIdLists.of(id_lists)).to_pylist() == [
        library.decode(ids) if ids else "" for ids in id_lists
    ]


def test_round_trip_on_edge_cases(spark, library):
    docs = with_extra_columns(
        documents(spark, edge_case_rows()), "ids", "n_tokens", "decoded", "struct"
    )
    encoded = [
        (doc_id, library.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in edge_case_rows()
    ]
    expected = [
        (doc_id, packed(ids), len(ids), library.decode(ids)) for doc_id, ids in encoded
    ]
    for result in (
        sentence_pieces.round_trip(docs),
        sentence_pieces.decode(sentence_pieces.encode(docs)),
    ):
        assert_rows(result, expected, "doc_id", "ids", "n_tokens", "decoded")
        assert_extra_columns_preserved(result, "struct")


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    docs = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert_rows(sentence_pieces.round_trip(docs).select("decoded"), [("a\ufffdb",)])


def test_null_ids_and_empty_tables(spark):
    assert_rows(
        sentence_pieces.decode(spark.sql("SELECT CAST(NULL AS BINARY) AS ids")),
        [(None, "")],
    )
    assert_rows(sentence_pieces.round_trip(documents(spark, [])), [])


def test_rejects_model_with_normalization():
    # Append a synthetic normalizer field that enables the removal of extra whitespace.
    with pytest.raises(ValueError, match="without normalisation"):
        PieceCodec(
            Path(tokenizer_path(DEFAULT_MODEL)).read_bytes() + b"\x1a\x02\x20\x01"
        )


def test_query_on_sample_documents(spark, library, larger_dir):
    expected = []
    for doc_id, text in sample_rows(larger_dir):
        ids = library.encode(text, add_bos=True, add_eos=True)
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (packed(ids), library.decode(ids).encode())
        ]
        expected.append((doc_id, len(ids), *digests))
    result = queries.sentencepiece_round_trip(spark, larger_dir)
    assert "Exchange" not in get_executed_plan(result)
    assert_rows(result, expected)
