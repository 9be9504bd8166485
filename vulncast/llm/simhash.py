"""Near-duplicate detection using SimHash fingerprints and the pigeonring principle.

If two fingerprints within Hamming distance d are split into a ring of m segments, there is a starting segment from
which every chain of l consecutive segments differs in at most l*d/m bits (Qin and Xiao, "Pigeonring", 2018). The
matching segments of such a chain form the join keys, and the per-length bit budgets prune candidate pairs before their
full Hamming distance is computed.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulncast.functions.basic import any_of, case_when, lookup
from vulncast.llm.batches import with_batch_columns
from vulncast.llm.bloom import bloom_prefilter, without
from vulncast.llm.corpus import doc_id_sort_fields, text_or_empty
from vulncast.llm.expressions import constant_array
from vulncast.operators.aliases import connected_components
from vulncast.operators.skew import salted_left_join
from vulncast.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
SEGMENTS = 6
MAX_BUCKET_SIZE = 512
_HASH_BATCH_SIZE = (1 << 16) - 1


@dataclass(frozen=True)
class SegmentMasks:
    """Bit masks for a ring of segments, with the maximum Hamming ``distance`` allowed across them."""

    segments: tuple[int, ...]
    distance: int

    @classmethod
    def over(cls, mask: int, num_segments: int, distance: int) -> SegmentMasks:
        """Split the bits of ``mask`` into ``num_segments`` segments. Masks are signed, like Spark's 64-bit integers."""
        if not 0 <= distance < num_segments:
            raise ValueError("A ring needs more segments than bits may differ.")
        bits = [
            bit
            for bit in [*(1 << position for position in range(63)), -1 << 63]
            if mask & bit
        ]
        boundaries = [
            len(bits) * index // num_segments for index in range(num_segments + 1)
        ]
        return cls(
            tuple(
                sum(bits[start:end]) for start, end in zip(boundaries, boundaries[1:])
            ),
            distance,
        )

    def budget(self, length: int) -> int:
        return length * self.distance // len(self.segments)

    def chains(self) -> list[tuple[int, ...]]:
        """Return each rotation of the ring minus its last segment; the full distance check covers the whole ring."""
        return [
            (self.segments[start:] + self.segments[:start])[:-1]
            for start in range(len(self.segments))
        ]

    def key_masks(self) -> list[int]:
        """Return the join key masks: the matching segments for each mismatch pattern within a chain's budgets."""
        masks = [
            sum(chain) - sum(chain[index] for index in mismatch_indices)
            for chain in self.chains()
            for mismatch_indices in combinations(
                range(len(chain)), self.budget(len(chain))
            )
            if all(
                count <= self.budget(index + 1)
                for count, index in enumerate(mismatch_indices, start=1)
            )
        ]
        return list(dict.fromkeys(masks))

    def has_viable_chain(self, diff_bits: Column) -> Column:
        """Return whether any chain stays within the bit budget at every prefix length."""

        def exceeds_budget(chain: tuple[int, ...]) -> Column:
            # Among prefixes with the same budget, only the longest needs to be checked.
            mask_by_budget = {
                self.budget(length): sum(chain[:length])
                for length in range(1, len(chain) + 1)
            }
            return any_of(
                F.bit_count(diff_bits.bitwiseAND(mask)) > budget
                for budget, mask in mask_by_budget.items()
            )

        return any_of(~exceeds_budget(chain) for chain in self.chains())


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of the lowercased text as a signed integer: the bitwise majority of XXH64 shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, shift, None)
                for shift in range(min(shingle_words, len(words)))
            ]
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_hashes = 0
    while len(batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_hashes += len(batch)
    return int(np.packbits(2 * bit_counts > num_hashes).view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit ``fingerprint`` of each full text.

    Text with fewer than ``shingle_words`` words forms a single shingle. Text with no words has fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> list:
        return [
            [compute_fingerprint(text, shingle_words) for text in texts.to_pylist()]
        ]

    return with_batch_columns(
        docs, text_or_empty().cast("binary"), "fingerprint BIGINT", fingerprint_batch
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    num_segments: int = SEGMENTS,
    crowded: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return all pairs ``a < b`` of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    The defaults produce 15 join keys of about 43 bits, so unrelated texts rarely collide even among billions of rows.
    A hot key shared by more than ``crowded`` fingerprints is split using a second ring over its remaining bits, after
    which no bucket can hold more than 256. Buckets are never truncated.
    """
    ring = SegmentMasks.over(-1, num_segments, max_distance)
    masks = ring.key_masks()
    refined_masks = {
        mask: constant_array(
            [
                mask | submask
                for submask in SegmentMasks.over(
                    ~mask, num_segments, max_distance
                ).key_masks()
            ],
            "bigint",
        )
        for mask in masks
    }
    fingerprint = F.col("fingerprint")
    keyed = fingerprints.select(
        fingerprint, F.explode(constant_array(masks, "bigint")).alias("mask")
    )
    keyed = keyed.withColumn("bits", fingerprint.bitwiseAND(F.col("mask")))
    hot_keys = keyed.groupBy("mask", "bits").count().filter(F.col("count") > crowded)
    bucket_masks = F.when(F.col("count").isNull(), F.array("mask")).otherwise(
        lookup(F.col("mask"), refined_masks)
    )
    exploded = keyed.join(hot_keys, ["mask", "bits"], "left").select(
        fingerprint, "mask", F.explode(bucket_masks).alias("used")
    )
    buckets = exploded.select(
        F.xxhash64("mask", "used", fingerprint.bitwiseAND(F.col("used"))),
        "mask",
        fingerprint,
    )

    left = buckets.toDF("bucket", "mask", "a")
    right = buckets.toDF("bucket", "mask", "b")
    diff_bits = F.col("a").bitwiseXOR(F.col("b"))
    first_matching_mask = case_when(
        ((diff_bits.bitwiseAND(mask) == 0, mask) for mask in masks), None
    )
    candidates = left.join(right, ["bucket", "mask"]).filter(F.col("a") < F.col("b"))
    viable_pairs = candidates.filter(ring.has_viable_chain(diff_bits))
    matches = viable_pairs.filter(
        (F.bit_count(diff_bits) <= max_distance)
        & (F.col("mask") == first_matching_mask)
    )
    return matches.select("a", "b").distinct()


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, hexadecimal ``fingerprint``, ``component_id`` and ``kept`` flag for every row.

    Groups are connected components of near-duplicate pairs. ``component_id`` is the smallest ``doc_id`` in the
    component, and is null only if all of its ids are null. Exactly one row per component is kept, even among duplicate
    rows. Null, empty and blank texts have fingerprint zero and are matched like any other. Fingerprints are
    deduplicated before the pair search. Long text is not truncated, and empty input produces empty output.
    """
    groups = _assign_duplicate_groups(
        _materialize_fingerprints(docs.select("doc_id", "text"), shingle_words),
        max_distance,
    )
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return groups.select("doc_id", hex_fingerprint, "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups``, preserving the input schema.

    Only keys and fingerprints are materialized.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("content")).alias("key")
    groups = _assign_duplicate_groups(
        _materialize_fingerprints(docs.select("doc_id", "text", key), shingle_words),
        max_distance,
    )
    keep_flags = groups.groupBy("key").agg(
        F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay")
    )
    keys_with_drops = materialize(keep_flags.filter(~F.col("all_stay")))
    keyed_docs = docs.select(key, F.struct("*").alias("row"))
    keys_to_restore = keys_with_drops.filter("one_stays").select("key")
    deduplicated = without(keyed_docs, keys_with_drops.select("key"))
    if not keys_to_restore.isEmpty():
        deduplicated = deduplicated.union(
            bloom_prefilter(keyed_docs, keys_to_restore)
            .join(keys_to_restore, "key", "semi")
            .dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Materialize rows with ``text`` replaced by ``fingerprint`` and a unique ``tag`` to distinguish duplicates."""
    fingerprinted = with_fingerprints(docs, shingle_words).drop("text")
    return materialize(fingerprinted.withColumn("tag", F.monotonically_increasing_id()))


def _assign_duplicate_groups(df: DataFrame, max_distance: int) -> DataFrame:
    fingerprints = materialize(
        df.groupBy("fingerprint").agg(
            F.min(F.struct(*doc_id_sort_fields(), "tag")).alias("first")
        )
    )
    pairs = find_near_duplicate_pairs(
        fingerprints, max_distance, max(SEGMENTS, max_distance + 2)
    )
    edges = pairs.select(F.col("a").cast("string"), F.col("b").cast("string"))
    components = connected_components(edges).select(
        F.col("node").cast("long").alias("fingerprint"), "component"
    )
    first_docs = (
        components.join(fingerprints, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("first_linked"))
    )
    representatives = fingerprints.join(
        salted_left_join(components, first_docs, "component", "fingerprint"),
        "fingerprint",
        "left",
    ).select("fingerprint", F.coalesce("first_linked", "first").alias("leader"))
    return salted_left_join(
        df, representatives, "fingerprint", spread_by="tag"
    ).withColumns(
        {
            "component_id": F.col("leader.doc_id"),
            "kept": F.col("leader.tag") == F.col("tag"),
        }
    )
