import math
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.support import (
    documents,
    edge_case_rows,
    packed,
    generate_text,
    sample_rows,
    tokenizer_path,
    with_extra_columns,
)
from tests.support import assert_rows, collect_sorted_rows
from vulncast.llm import queries
from vulncast.llm.elias_fano import EliasFano
from vulncast.llm.token_store import (
    DEFAULT_TOKENIZER,
    read_document,
    read_store,
    write_store,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path(DEFAULT_TOKENIZER))
    return lambda text, end_id=2: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 3) | st.integers(0, 1 << 45), st.integers(1, 300)),
        min_size=1,
        max_size=12,
    )
)
def test_elias_fano_round_trips_offsets_with_random_access(gap_runs):
    offsets = np.cumsum(
        [gap for gap, run_length in gap_runs for _ in range(run_length)]
    )
    indices = np.random.default_rng(0).permutation(len(offsets))
    assert (
        EliasFano.from_bytes(EliasFano.of(offsets).to_bytes()).take(indices).tolist()
        == offsets[indices].tolist()
    )


def test_elias_fano_encoded_size_is_near_optimal():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    assert 8 * len(EliasFano.of(offsets).to_bytes()) / len(offsets) < 2.3 + math.log2(
        offsets[-1] / len(offsets)
    )


def test_elias_fano_rejects_invalid_input():
    with pytest.raises(ValueError):
        EliasFano.of([3, 2])
    with pytest.raises(ValueError):
        EliasFano.from_bytes(bytes(64))
    with pytest.raises(IndexError):
        EliasFano.of([0, 5]).take([2])


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_cases_round_trip_in_doc_id_order(spark, ids_of, tmp_path, end_id):
    docs = with_extra_columns(
        documents(spark, edge_case_rows()), "start", "ids", "name"
    )
    write_store(docs, str(tmp_path), end_id, shard_tokens=50)
    stored_df = read_store(spark, str(tmp_path))
    assert_rows(
        stored_df,
        [(doc_id, packed(ids_of(text, end_id))) for doc_id, text in edge_case_rows()],
        "doc_id",
        "ids",
    )
    starts, lengths, doc_ids = zip(
        *collect_sorted_rows(stored_df, "start", "n_tokens", "doc_id")
    )
    assert list(starts) == list(accumulate(lengths[:-1], initial=0))
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: math.inf if doc_id is None else doc_id
    )


def test_files_contain_raw_ids_and_only_manifest_shards_are_read(
    spark, ids_of, tmp_path
):
    rows = [(doc_id, generate_text(doc_id, 5)) for doc_id in range(2000)]
    store_uri = f"file://{tmp_path}"
    write_store(documents(spark, rows[::-1]), store_uri, 2)
    files = sorted((tmp_path / "shards").glob("*.ids"))
    assert np.concatenate([np.fromfile(file, "<u2") for file in files]).tolist() == [
        token for _, text in rows for token in ids_of(text)
    ]
    first_shard = (
        spark.read.parquet(f"{store_uri}/manifest")
        .orderBy("part", "number")
        .first()
        .asDict()
    )
    assert read_document(store_uri, first_shard, 130).tolist() == ids_of(rows[130][1])

    (tmp_path / "shards" / "000000-0000-lost.ids").write_bytes(
        b"left by an attempt that never finished"
    )
    assert read_store(spark, store_uri).count() == len(rows)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_store(documents(spark, rows), store_uri, 2)


def test_empty_table(spark, tmp_path):
    write_store(documents(spark, []), str(tmp_path), 2)
    assert_rows(read_store(spark, str(tmp_path)), [])


def test_query_on_sample_documents(spark, ids_of, larger_dir, as_on_a_cluster):
    expected, start = [], 0
    for doc_id, text in sorted(sample_rows(larger_dir)):
        ids = ids_of(text)
        expected.append((doc_id, start, len(ids), zlib.crc32(packed(ids))))
        start += len(ids)
    assert_rows(queries.token_files(spark, larger_dir), expected)
