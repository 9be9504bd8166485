"""Predefined queries that each apply one operator to a full ``documents``, ``pages`` or ``embeddings`` table.

Large outputs such as token ids are returned as digests, which is enough to compare two runs or two tokenizers.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulncast.llm import (
    exact_dedup,
    line_dedup,
    packing,
    pseudo_likelihood,
    quality,
    secret_scan,
    sentence_pieces,
    simhash,
    swap_packing,
    token_store,
    url_filter,
    vector_codes,
)
from vulncast.llm.corpus import read_documents, read_embeddings, read_pages
from vulncast.llm.pieces import tokenize_into_pieces
from vulncast.session import new_run_folder

END_ID = 2
BEST_FIT_END_ID = 0
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    return sentence_pieces.round_trip(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page and return the allow or block verdict with the matching rule."""
    rules_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES])
    rules = spark.range(1).select(F.inline(rules_array)).toDF("verdict", "host", "path")
    verdicts = url_filter.apply_url_rules(read_pages(spark, data_dir), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
parsed AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
decided AS (
    SELECT p.host, p.path, arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
        arg_max(r.verdict, length(r.host || r.path)) AS verdict
    FROM parsed p JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    GROUP BY ALL)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN decided USING (host, path)
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring whitespace, and identify the one to keep from each group."""
    docs = read_documents(spark, data_dir)
    hashed_docs = docs.select(
        "doc_id",
        "text",
        F.sha2(exact_dedup.normalised_text(), 256).alias("text_sha256"),
    )
    return exact_dedup.with_exact_duplicate_groups(hashed_docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


EXACT_DUPLICATES_SQL = r"""
WITH digested AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
    row_number() OVER best_first = 1 AS kept, text_sha256
FROM digested
WINDOW best_first AS (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id NULLS LAST)
"""


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to a token store, read it back, and return each document's offset, length and checksum."""
    output_dir = new_run_folder(spark, "tokens")
    token_store.write_store(read_documents(spark, data_dir), output_dir, END_ID)
    stored = token_store.read_store(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts and a digest of the pattern-based matches."""
    kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return secret_scan.find_secrets(
        read_documents(spark, data_dir), whole_matches=True
    ).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the placement of each piece."""
    placed = packing.pack_documents(
        read_documents(spark, data_dir), END_ID, keep_ids=False
    )
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, tokenizer fertility and quality filter result."""
    return quality.evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        *quality.WordStatistics._fields,
        "base_failed",
        "kept",
        "reason",
        "script",
        "fertility",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicate lines across the corpus and return each document's text and removed line numbers."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs).select(
        "doc_id", "n_lines", "removed_lines", "text"
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on all documents and score each one by pseudo-likelihood."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return pseudo_likelihood.fit(docs).score(docs)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint, its near-duplicate group, and whether it is kept."""
    return simhash.near_duplicate_groups(read_documents(spark, data_dir))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's four-byte code and quantisation error, its label's total error, and a codebook digest."""
    vectors = read_embeddings(spark, data_dir)
    codebooks = vector_codes.fit_codebooks(vectors)
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel())).encode()
    ).hexdigest()
    encoded = codebooks.encode(vectors).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label"
    )
    return (
        vector_codes.with_label_errors(encoded)
        .drop("label")
        .withColumn("codebooks_sha256", F.lit(digest))
    )


def best_fit_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document placements in 2,048-token sequences, splitting only documents that exceed that length."""
    docs = read_documents(spark, data_dir)
    tokenizer = swap_packing.DEFAULT_TOKENIZER
    pieces = tokenize_into_pieces(
        docs, BEST_FIT_END_ID, tokenizer, swap_packing.CAPACITY, short_first=True
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return swap_packing.pack_pieces(
        pieces.select("doc_id", "piece", "start", "length", checksum)
    )
