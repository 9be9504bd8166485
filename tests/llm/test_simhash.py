import random
import re
import string
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    sample_rows,
    with_extra_columns,
)
from tests.support import assert_rows, collect_sorted_rows
from vulncast.llm import queries, simhash
from vulncast.sources.tables import create_literal_table


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_groups(rows):
    fingerprints, groups = [reference_fingerprint(text) for _, text in rows], []
    for value in set(fingerprints):
        matching_groups = [
            group
            for group in groups
            if any((value ^ other).bit_count() <= 2 for other in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {value}.union(*matching_groups)
        ]
    result = []
    for group in groups:
        members = [
            (doc_id, value)
            for (doc_id, _), value in zip(rows, fingerprints)
            if value in group
        ]
        members.sort(key=lambda member: (member[0] is None, member[0] or 0))
        result += [
            (doc_id, f"{value:016x}", members[0][0], n == 0)
            for n, (doc_id, value) in enumerate(members)
        ]
    return result


def generate_near_duplicate_chain():
    """Generate texts that each differ from the previous one by a word, so the first and last are dissimilar."""
    words = generate_text(1, 600, vocabulary=100_000).split()
    rows = []
    for step in range(60):
        words[10 * step] = f"change{step}"
        rows.append((1000 - step, " ".join(words)))
    return rows


@pytest.mark.parametrize("segments, distance", [(6, 0), (6, 2), (3, 2), (8, 2), (6, 3)])
def test_near_duplicate_pairs_share_a_key_and_pass_chain_filter(
    spark, segments, distance
):
    segment_masks = simhash.SegmentMasks.over(-1, segments, distance)
    differences = [
        to_signed_int64(sum(1 << bit for bit in bits))
        for bits in combinations(range(64), distance)
    ]
    key_masks = segment_masks.key_masks()
    assert all(
        any(difference & mask == 0 for mask in key_masks) for difference in differences
    )
    differences_df = create_literal_table(
        spark, [[difference] for difference in differences], "difference BIGINT"
    )
    assert differences_df.filter(
        ~segment_masks.has_viable_chain(F.col("difference"))
    ).isEmpty()


def test_chain_filter_prunes_candidate_pairs_sharing_a_key(spark):
    segment_masks = simhash.SegmentMasks.over(-1, 6, 2)
    difference = 0b11 | 0b11 << 32
    assert len(segment_masks.key_masks()) == 15 and any(
        difference & mask == 0 for mask in segment_masks.key_masks()
    )
    assert (
        spark.range(1)
        .filter(segment_masks.has_viable_chain(F.lit(difference)))
        .isEmpty()
    )


@pytest.mark.parametrize("distance, crowded", [(2, 1000), (2, 3), (3, 20)])
def test_pairs_in_dense_clusters_match_brute_force(
    spark, as_on_a_cluster, distance, crowded
):
    rng, fingerprints = random.Random(1), set()
    for variable_bits in (range(12), range(0, 64, 5), range(52, 64)):
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 6)))
            for _ in range(250)
        }
    expected = [
        sorted([to_signed_int64(a), to_signed_int64(b)])
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]
    fingerprints_df = create_literal_table(
        spark,
        [[to_signed_int64(value)] for value in fingerprints],
        "fingerprint BIGINT",
    )
    assert_rows(
        simhash.find_near_duplicate_pairs(fingerprints_df, distance, crowded=crowded),
        map(tuple, expected),
    )


def test_chains_hot_keys_and_edge_cases_match_brute_force(spark, as_on_a_cluster):
    duplicates = [
        (2000 + n, "The SAME short\ttext" if n % 2 else "two WORDS") for n in range(99)
    ]
    rows = edge_case_rows() + generate_near_duplicate_chain() + duplicates
    docs = with_extra_columns(
        documents(spark, rows), "fingerprint", "tag", "kept", "row"
    )
    expected = brute_force_groups(rows)
    assert_rows(simhash.near_duplicate_groups(docs), expected)
    assert (
        len({fingerprint for _, fingerprint, _, _ in expected})
        > sum(is_canonical for *_, is_canonical in expected) + 10
    )

    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df,
        [(doc_id, "tag") for doc_id, _, _, is_canonical in expected if is_canonical],
        "doc_id",
        "tag",
    )
    assert set(collect_sorted_rows(deduplicated_df, "doc_id", "text")) <= set(rows)


def test_fingerprint_of_text_spanning_multiple_hash_blocks():
    text = generate_text(1, 70_000)
    assert simhash.compute_fingerprint(text.encode()) == to_signed_int64(
        reference_fingerprint(text)
    )


def test_empty_table(spark):
    assert_rows(simhash.near_duplicate_groups(documents(spark, [])), [])


def test_query_on_sample_documents(spark, sample_dir):
    assert_rows(
        queries.simhash_groups(spark, sample_dir),
        brute_force_groups(sample_rows(sample_dir)),
    )
