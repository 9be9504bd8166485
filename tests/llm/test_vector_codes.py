import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_extra_columns_preserved,
    with_extra_columns,
    write_table,
)
from tests.support import assert_rows, collect_sorted_rows
from vulncast.features.state import NotFittedError
from vulncast.llm import queries, vector_codes
from vulncast.llm.corpus import EMBEDDINGS_SCHEMA, read_embeddings
from vulncast.sources.tables import create_literal_table


def brute_force_vector_codes(rows):
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    subvectors = np.array(
        [[math.floor(1024 * x) for x in vector] for _, vector, _ in valid_rows]
    ).reshape(len(valid_rows), 4, -1)
    codebooks = subvectors[:256].swapaxes(0, 1).copy()
    for remaining_rounds in range(4, -1, -1):
        distances = ((subvectors[:, :, None] - codebooks) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        errors = distances.min(axis=2).sum(axis=1).tolist()
        for subspace, cluster in (
            np.ndindex(codebooks.shape[:2]) if remaining_rounds else ()
        ):
            if len(members := subvectors[codes[:, subspace] == cluster, subspace]):
                codebooks[subspace, cluster] = members.sum(axis=0) // len(members)
    error_by_label = Counter()
    for (_, _, label), error in zip(valid_rows, errors):
        error_by_label[label] += error
    digest = hashlib.sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        ).encode()
    ).hexdigest()
    encoded_rows = zip(valid_rows, codes.tolist(), errors)
    return [
        (vec_id, bytes(code).hex(), error, error_by_label[label], digest)
        for (vec_id, _, label), code, error in encoded_rows
    ]


def table(spark, rows):
    return create_literal_table(spark, rows, EMBEDDINGS_SCHEMA)


@pytest.mark.parametrize("largest", [3, 600, 10**8])
def test_codebook_distances_match_squared_euclidean(largest):
    subvectors, centroids = (
        np.random.default_rng(n).integers(-largest, largest, (n, 5)) for n in (700, 40)
    )
    assert (
        vector_codes.compute_codebook_distances(subvectors, centroids)
        == ((subvectors[:, None] - centroids) ** 2).sum(axis=2)
    ).all()


def test_quantization_rounds_down_and_decodes_to_centroids(spark):
    rows = [
        (1, [-0.5, 0.0], 1),
        (2, [8.0, 0.0], 1),
        (3, [-2.0, 3.0], None),
        (4, [], 1),
        (5, [1.0] * 4, None),
    ]
    vectors_df = with_extra_columns(
        table(spark, rows), "code", "error", "vector", "length", "key", "row"
    )
    codebooks = vector_codes.fit_codebooks(
        vectors_df, parts=2, entries=2, rounds=1, scale=1
    )
    assert codebooks.entries.tolist() == [[[-2], [8]], [[1], [0]]]

    result = vector_codes.with_label_errors(codebooks.encode(vectors_df))
    result = result.withColumn("back", codebooks.decode(F.col("code")))
    expected = [
        (1, b"\0\1", 1, 1, [-2.0, 0.0]),
        (2, b"\1\1", 0, 1, [8.0, 0.0]),
        (3, b"\0\0", 4, 4, [-2.0, 1.0]),
        (4, None, None, 1, None),
        (5, None, None, 4, None),
    ]
    assert_rows(result, expected, "vec_id", "code", "error", "label_error", "back")
    assert_extra_columns_preserved(result, "vector", "length", "key", "row")


@pytest.mark.parametrize("count", [20, 900])
def test_ties_and_edge_cases_match_brute_force(spark, tmp_path, as_on_a_cluster, count):
    rng = random.Random(count)
    vectors = [[rng.randint(-9, 9) / 2048 for _ in range(12)] for _ in range(count)]
    rows = [
        (n - 5, vector, rng.choice([0, 0, n, None])) for n, vector in enumerate(vectors)
    ]
    rows += [
        (-100 - n, [0.5] * 11 + [invalid_value], 0)
        for n, invalid_value in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    rows += [
        (-200, None, 0),
        (None, [0.25] * 12, None),
        (None, None, None),
        *rows[:3],
        (0, [-0.25] * 12, 7),
    ]
    data_dir = write_table(tmp_path, "embeddings", table(spark, rows))
    assert_rows(
        queries.compressed_vectors(spark, data_dir), brute_force_vector_codes(rows)
    )


def test_codebooks_are_independent_of_partitioning(spark, larger_dir):
    vectors_df = read_embeddings(spark, larger_dir)
    first, second = (
        vector_codes.fit_codebooks(df, entries=16)
        for df in (vectors_df, vectors_df.repartition(7))
    )
    assert (first.entries == second.entries).all()


def test_codebooks_save_load_round_trip(spark, tmp_path):
    with pytest.raises(NotFittedError):
        vector_codes.Codebooks.load(spark, str(tmp_path))
    vectors_df = table(
        spark, [(1, [-0.5, 0.25], 1), (2, [8.0, 0.0], None), (3, [1.0], 1)]
    )
    vector_codes.fit_codebooks(vectors_df.limit(0)).save(spark, str(tmp_path))
    assert vector_codes.Codebooks.load(spark, str(tmp_path)).entries.shape == (4, 0, 0)

    vector_codes.fit_codebooks(vectors_df, parts=2, rounds=1, scale=4).save(
        spark, str(tmp_path)
    )
    loaded = vector_codes.Codebooks.load(spark, str(tmp_path))
    result = loaded.encode(vectors_df).select(
        "vec_id", "code", loaded.decode(F.col("code")).alias("back")
    )
    assert_rows(
        result, [(1, b"\0\0", [-0.5, 0.25]), (2, b"\1\1", [8.0, 0.0]), (3, None, None)]
    )


def test_handles_empty_input_and_rejects_oversized_components(spark, tmp_path):
    assert_rows(
        queries.compressed_vectors(
            spark, write_table(tmp_path, "embeddings", table(spark, []))
        ),
        [],
    )
    empty_vector_df = table(spark, [(1, [], 0)])
    assert_rows(
        vector_codes.fit_codebooks(empty_vector_df).encode(empty_vector_df),
        [(1, None, None)],
        "vec_id",
        "code",
        "error",
    )
    with pytest.raises(ValueError, match="too large"):
        vector_codes.fit_codebooks(table(spark, [(1, [1e30] * 4, 0)]))


def test_compressed_vectors_matches_brute_force_on_sample_embeddings(spark, larger_dir):
    expected = brute_force_vector_codes(
        collect_sorted_rows(read_embeddings(spark, larger_dir))
    )
    assert_rows(queries.compressed_vectors(spark, larger_dir), expected)
