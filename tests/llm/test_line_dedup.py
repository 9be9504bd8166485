import random
from fractions import Fraction
from itertools import count

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    invented_word,
    edge_case_rows,
    sample_rows,
    with_extra_columns,
)
from tests.support import assert_rows
from vulncast.llm import existence_join, line_dedup, queries, similarity_join
from vulncast.llm.line_dedup import remove_repeated_lines
from vulncast.sources.filesystem import Folder

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "removed_lines")


def brute_force_line_dedup(rows, threshold=Fraction(4, 5)):
    def sort_key(row):
        signed_hash = xxhash.xxh64_intdigest((row[1] or "").encode(), 42) ^ 1 << 63
        return row[0] is None, row[0] or 0, signed_hash

    seen_word_sets, results = [], {}
    numerator, denominator = threshold.as_integer_ratio()
    for doc_id, text in sorted(set(rows), key=sort_key):
        lines, removed, doc_start = (text or "").split("\n"), [], len(seen_word_sets)
        for line_number, line in enumerate(lines):
            if words := set(line.encode().split()):
                overlaps = (
                    (len(words & seen_words), len(seen_words))
                    for seen_words in seen_word_sets
                )
                if any(
                    overlap * denominator >= (len(words) + size - overlap) * numerator
                    for overlap, size in overlaps
                ):
                    removed.append(line_number)
                seen_word_sets.append(words)
        deduped_text = "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text if removed else text,
            len(seen_word_sets) - doc_start,
            removed,
        )
    return [results[row] for row in rows]


def generate_near_duplicate_lines(seed):
    """Generate documents from clusters of lines in every size tier, with similarities close to the threshold."""
    rng, lines = random.Random(seed), []
    for size in [
        *range(1, 12),
        20,
        45,
        48,
        50,
        58,
        61,
        105,
        112,
        120,
        129,
        250,
        260,
        320,
        700,
    ] * 2:
        cluster = [rng.sample(range(4 * size + 20), size)]
        for _ in range(14):
            words = list(rng.choice(cluster))
            for _ in range(rng.randint(0, size // 4 + 1)):
                index = rng.randrange(len(words) + 1)
                words[index : index + rng.randint(0, 1)] = rng.sample(
                    range(5000), rng.randint(0, 1)
                )
            cluster.append(words)
        lines += [" ".join(map(invented_word, words)) for words in cluster]
    rng.shuffle(lines)
    return [
        (start, "\n".join(lines[start : start + 6]))
        for start in range(0, len(lines), 6)
    ]


def test_removes_near_duplicate_lines(spark, assert_no_python):
    rows = [
        (1, "a b c d\n\nx y z\nx y z"),
        (2, "a b c d e\n \nd\tc b  a a\r\nA B C D"),
        (3, "a b c d e f\nx y z w"),
        (None, "z y x"),
    ]
    expected = [
        (1, "a b c d\n\nx y z", 3, [3]),
        (2, " \nA B C D", 3, [0, 2]),
        (3, "x y z w", 2, [0]),
        (None, "", 1, [0]),
    ]
    extra_columns = (
        "row",
        "lines",
        "stay",
        "removed",
        "document",
        "content",
        "id",
        "place",
    )
    result = remove_repeated_lines(
        with_extra_columns(documents(spark, rows), "n_lines", *extra_columns)
    )
    assert_rows(result, expected, *RESULT_COLUMNS)
    assert_extra_columns_preserved(result, *extra_columns)
    assert_no_python(result)


@pytest.mark.parametrize(
    "threshold, block_rows",
    [(Fraction(4, 5), 1), (Fraction(4, 5), 1000), (Fraction(2, 3), 4)],
)
def test_matches_brute_force_on_near_duplicates_and_edge_cases(
    spark, as_on_a_cluster, threshold, block_rows
):
    rows = generate_near_duplicate_lines(block_rows) + edge_case_rows()
    result = remove_repeated_lines(documents(spark, rows), float(threshold), block_rows)
    assert_rows(result, brute_force_line_dedup(rows, threshold), *RESULT_COLUMNS)


def test_distinguishes_words_with_colliding_32_bit_hashes(spark):
    word_by_hash = {}
    for word_b in map(invented_word, count()):
        if (
            word_a := word_by_hash.setdefault(
                xxhash.xxh64_intdigest(word_b.encode(), 42) % 2**32, word_b
            )
        ) != word_b:
            break
    lines = [
        word_a,
        word_b,
        f"{word_a} {word_b} a b",
        f"{word_b} {word_a} a b c",
        f"{word_a} x y z",
        f"{word_b} x y z",
    ]
    result = remove_repeated_lines(documents(spark, [(1, "\n".join(lines))]))
    assert_rows(result, [(6, [3])], "n_lines", "removed_lines")


def test_counting_and_sketching_scan_lines_once_and_leave_nothing_cached(
    spark, monkeypatch
):
    read_count = spark.sparkContext.accumulator(0)
    read_count_after_stage = {}
    original_store = Folder.store
    count_reads_udf = F.udf(
        lambda words: read_count.add(1) or words
    ).asNondeterministic()

    def spy_store(folder, name, df, **options):
        stored_df = original_store(folder, name, df, **options)
        read_count_after_stage[name] = read_count.value
        return (
            stored_df.withColumn("words", count_reads_udf("words"))
            if name == "lines"
            else stored_df
        )

    monkeypatch.setattr(Folder, "store", spy_store)
    rows = [(n, f"line {n}") for n in range(50)]
    cached_before = set(spark._jsc.getPersistentRDDs())
    assert_rows(
        remove_repeated_lines(documents(spark, rows)),
        brute_force_line_dedup(rows),
        *RESULT_COLUMNS,
    )
    assert read_count_after_stage["sketches"] == len(rows)
    assert set(spark._jsc.getPersistentRDDs()) <= cached_before


def test_only_documents_with_candidate_duplicate_lines_are_reprocessed(
    spark, monkeypatch
):
    sentinel = F.expr(
        "named_struct('n_lines', -1L, 'removed_lines', array(-1), 'new_text', '')"
    )
    monkeypatch.setattr(line_dedup, "_outcome", lambda lines, retained_lines: sentinel)
    rows = [
        (1, "a b\n\nc d\n"),
        (2, "e f\na b"),
        (3, "g h"),
        (3, "g h"),
        (4, "i j\ni j"),
    ]
    expected = [(1, 2, []), (2, -1, [-1]), (3, 1, []), (3, 1, []), (4, -1, [-1])]
    assert_rows(
        remove_repeated_lines(documents(spark, rows)),
        expected,
        "doc_id",
        "n_lines",
        "removed_lines",
    )


def test_each_token_flips_the_bitmap_bit_indexed_by_its_low_bits(spark, configure):
    def build_reference_bitmap(tokens):
        words = [0] * 8
        width = next(
            tier.words
            for tier in similarity_join.SIZE_TIERS
            if len(tokens) <= tier.most
        )
        for token in tokens:
            words[(0, 2, 1, 3, 4, 6, 5, 7)[token >> 6 & 7] % width] ^= 1 << token % 64
        return [word - (word >> 63 << 64) for word in words]

    configure("spark.sql.ansi.enabled", "false")
    rng = random.Random(0)
    sizes = (1, 64, 65, 160, 161, 384, 385)
    token_sets = [rng.sample(range(-(2**31), 2**31), size) for size in sizes]
    token_sets += [
        [256 * n + low_byte for n in range(size)]
        for size in sizes
        for low_byte in (0, 63, 64, 127, 128, 191, 192, 255)
    ]
    df = spark.createDataFrame(enumerate(token_sets), "id INT, tokens ARRAY<INT>")
    non_null_tokens = F.transform("tokens", lambda token: F.coalesce(token, F.lit(0)))
    result = similarity_join._with_bitmap(df.withColumn("tokens", non_null_tokens))
    expected = [
        (set_id, *build_reference_bitmap(tokens))
        for set_id, tokens in enumerate(token_sets)
    ]
    assert_rows(result, expected, "id", *similarity_join._BITMAP_COLUMNS)


@pytest.fixture
def joins(monkeypatch):
    """Record (total probe rows, maximum probe rows per block) for each existence join."""
    join_stats = []
    original_join = existence_join._answers

    def spy_join(probe_df, *args):
        join_stats.append(
            probe_df.groupBy("block")
            .count()
            .selectExpr("nvl(sum(count), 0)", "nvl(max(count), 0)")
            .first()
        )
        return original_join(probe_df, *args)

    monkeypatch.setattr(existence_join, "_answers", spy_join)
    return join_stats


def test_skewed_groups_are_split_across_blocks_without_pairwise_join(spark, joins):
    shared_words = " ".join(map(invented_word, range(40)))
    template = f"the very same line\n{shared_words} own{{0}}\nposted by user{{0}} on day{{0}}\nall rights with user{{0}} only"
    rows = [(n, template.format(n)) for n in range(3000)] + [
        (3000, "all rights with only")
    ]
    original_conf = spark.conf.getAll
    result = remove_repeated_lines(documents(spark, rows), block_rows=64)
    assert_rows(
        result,
        [(n, [0, 1] if n else []) for n in range(3000)] + [(3000, [0])],
        "doc_id",
        "removed_lines",
    )
    # Each document has 13 prefix tokens, and two of its lines are compared in full.
    assert sum(n_probes for n_probes, _ in joins) <= 20 * len(rows)
    assert max(max_block_probes for _, max_block_probes in joins) < 0.6 * len(rows)
    assert spark.conf.getAll == original_conf


def test_probe_count_scales_subquadratically_on_loosely_similar_lines(spark, joins):
    def generate_cluster(size):
        rng = random.Random(size)
        for doc_id in range(size):
            edits = {
                index: rng.randrange(100, 150) for index in rng.sample(range(40), 4)
            }
            yield doc_id, " ".join(
                invented_word(edits.get(index, index)) for index in range(40)
            )

    assert_rows(
        remove_repeated_lines(documents(spark, generate_cluster(1000))),
        brute_force_line_dedup([*generate_cluster(1000)]),
        *RESULT_COLUMNS,
    )
    baseline_probes = sum(n_probes for n_probes, _ in joins)
    remove_repeated_lines(documents(spark, generate_cluster(4000)))
    # A pairwise join would produce 16x the rows for 4x the lines.
    assert (
        sum(n_probes for n_probes, _ in joins) - baseline_probes < 6 * baseline_probes
    )


def test_handles_document_with_many_lines_and_downstream_filter(spark):
    lines = [f"line {line_number % 50_000}" for line_number in range(100_000)]
    result = remove_repeated_lines(documents(spark, [(1, "\n".join(lines))])).filter(
        "size(removed_lines) < n_lines"
    )
    assert_rows(
        result,
        [(1, "\n".join(lines[:50_000]), 100_000, list(range(50_000, 100_000)))],
        *RESULT_COLUMNS,
    )


def test_handles_empty_input(spark):
    assert_rows(remove_repeated_lines(documents(spark, [])), [])


def test_query_matches_brute_force_on_sample_documents(spark, sample_dir):
    assert_rows(
        queries.deduplicated_lines(spark, sample_dir),
        brute_force_line_dedup(sample_rows(sample_dir)),
        *RESULT_COLUMNS,
    )
