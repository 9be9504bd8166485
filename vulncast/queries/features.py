"""Queries that expose classifier features as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulncast.features import encoding, text_scores
from vulncast.features.long_matrix import LongMatrix
from vulncast.features.matrices import ForecastFeatures
from vulncast.features.scaling import Scaling
from vulncast.features.tfidf import (
    VOCABULARY_SIZE,
    Vocabulary,
    with_words,
    with_unigrams_and_bigrams,
)
from vulncast.functions import text, time
from vulncast.functions.scores import zero_if_missing
from vulncast.functions.tagging import topic_flags
from vulncast.operators import emerging, sketches
from vulncast.plans import classify
from vulncast.queries import sql_fragments as sql
from vulncast.queries.records import DEDUP_RECORDS_SQL
from vulncast.queries.settings import AS_OF, SENTIMENT_MODEL_SETTING, TRAINING_CUTOFF
from vulncast.rules.categories import TOPIC_PATTERNS
from vulncast.session import new_run_folder
from vulncast.sources.tables import read_table, ensure_min_partitions


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vuln_records")


def _read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each description to lower-case ASCII words."""
    return ensure_min_partitions(_read_records(spark, data_dir)).select(
        "record_id", text.clean_text(F.col("description")).alias("cleaned")
    )


CLEAN_TEXT_SQL = """
    SELECT record_id, trim(regexp_replace(lower(coalesce(description, '')), '[^a-z]+', ' ', 'g')) AS cleaned
    FROM vuln_records"""


def assemble_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each advisory's top-level and nested text fields into one model input."""
    text_columns = map(
        F.col, ("description", "advisory.description", "advisory.summary")
    )
    advisories = read_table(spark, data_dir, "package_advisories")
    return advisories.select(
        "node_id", text.model_text(*text_columns).alias("model_text")
    )


def _model_text_sql(text_columns: str) -> str:
    return f"coalesce(nullif(trim(concat_ws(' ', {text_columns}), {sql.WHITESPACE}), ''), 'No description available')"


ASSEMBLE_TEXT_SQL = f"""
    SELECT node_id, {_model_text_sql("description, advisory.description, advisory.summary")} AS model_text
    FROM package_advisories"""


def pattern_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which of the ten technology topics each record's description matches."""
    flags = topic_flags(F.col("description"))
    return (
        ensure_min_partitions(_read_records(spark, data_dir))
        .withColumns(flags)
        .select("record_id", *flags)
    )


PATTERN_FLAGS_SQL = "SELECT record_id, {} FROM vuln_records".format(
    ", ".join(
        f"CAST(regexp_matches(coalesce(description, ''), '{'|'.join(patterns)}', 'i') AS INTEGER) AS {flag}"
        for flag, patterns in TOPIC_PATTERNS.items()
    )
)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, month and day of week from each record's publication date."""
    date_parts = time.calendar_features(F.col("published_date"))
    return (
        _read_records(spark, data_dir)
        .withColumns(date_parts)
        .select("record_id", *date_parts)
    )


CALENDAR_FEATURES_SQL = f"""
    SELECT record_id, CAST(coalesce(year(d), 0) AS INTEGER) AS year, CAST(coalesce(month(d), 0) AS INTEGER) AS month,
           CAST(coalesce(isodow(d) - 1, 0) AS INTEGER) AS day_of_week
    FROM (SELECT record_id, {sql.PUBLISHED_DAY} AS d FROM vuln_records)"""


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each record's source, attack vector and attack complexity in long format."""
    return encoding.one_hot(_read_records(spark, data_dir))


_INDICATORS = """
    SELECT * FROM (
        SELECT record_id, collected_at, unnest([1, 2, 3]) AS part,
               unnest(['source_' || source, 'attack_vector_' || attack_vector,
                       'attack_complexity_' || attack_complexity]) AS feature
        FROM vuln_records)
    WHERE feature IS NOT NULL"""

ONE_HOT_SQL = f"""
    SELECT record_id, feature, CAST(dense_rank() OVER (ORDER BY part, feature) - 1 AS INTEGER) AS feature_idx
    FROM ({_INDICATORS})"""


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each record's label as a class index and decode the index back to its label."""
    return encoding.with_label_index(_read_records(spark, data_dir)).select(
        "record_id", "label_idx", "label_name"
    )


LABEL_ENCODE_SQL = """
    SELECT record_id,
           CASE WHEN impact_type IS NOT NULL
                THEN CAST(dense_rank() OVER (ORDER BY impact_type NULLS LAST) - 1 AS INTEGER) END AS label_idx,
           impact_type AS label_name
    FROM vuln_records"""


def standardize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert severity, impact and exploitability to z-scores after imputing missing values with 0."""
    records = _read_records(spark, data_dir)
    columns = {
        "severity_z": "severity",
        "impact_z": "impact_score",
        "exploitability_z": "exploitability_score",
    }
    scores = {name: zero_if_missing(F.col(column)) for name, column in columns.items()}
    return records.withColumns(Scaling.fit(records, scores).apply(scores)).select(
        "record_id", *scores
    )


def _z_score_sql(column: str) -> str:
    x = f"CASE WHEN NOT isnan({column}) THEN {column} ELSE 0 END"
    return f"""CASE WHEN min({x}) OVER () = max({x}) OVER () THEN 0
                    ELSE ({x} - avg({x}) OVER ()) / stddev_pop({x}) OVER () END"""


STANDARDIZE_SCORES_SQL = f"""
    SELECT record_id, {_z_score_sql("severity")} AS severity_z, {_z_score_sql("impact_score")} AS impact_z,
           {_z_score_sql("exploitability_score")} AS exploitability_z
    FROM vuln_records"""


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each description's TF-IDF weights over the 1,000 most frequent words."""
    documents = with_words(ensure_min_partitions(_read_records(spark, data_dir)))
    return Vocabulary.fit(documents).term_weights(documents)


def _tfidf_sql(documents: str, fit_filter: str = "true") -> str:
    return f"""
        WITH counts AS (
            SELECT record_id, fitted, term, count(*) AS n
            FROM (SELECT record_id, {fit_filter} AS fitted, unnest(terms) AS term FROM ({documents})) GROUP BY ALL
        ), vocabulary AS (
            SELECT term, ln((1 + (SELECT count(*) FROM vuln_records WHERE {fit_filter})) / (1 + count(*))) + 1 AS idf
            FROM counts WHERE fitted GROUP BY term ORDER BY sum(n) DESC, term LIMIT 1000
        )
        SELECT record_id, term, n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY record_id)) AS weight
        FROM counts JOIN vocabulary USING (term)"""


_WORDS = rf"""
    SELECT *, regexp_extract_all(lower({_model_text_sql("description")}), '[\pL\pN_]{{2,}}') AS terms
    FROM vuln_records"""

TFIDF_SQL = _tfidf_sql(_WORDS)


def tfidf_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights per description over the top 1,000 unigrams and bigrams, excluding stop words."""
    documents = with_unigrams_and_bigrams(
        ensure_min_partitions(_read_records(spark, data_dir)),
        _read_stop_words(spark, data_dir),
    )
    return Vocabulary.fit(documents).term_weights(documents)


WORDS_AND_PAIRS_SQL = """
    SELECT *, words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))] AS terms
    FROM (SELECT record_id, collected_at, list(word ORDER BY seat) AS words
          FROM (SELECT record_id, collected_at, unnest(runs) AS word, generate_subscripts(runs, 1) AS seat
                FROM (SELECT *, regexp_extract_all(lower(description), '[a-z]+') AS runs FROM vuln_records))
          WHERE length(word) > 1 AND word NOT IN (SELECT word FROM stop_words) GROUP BY ALL)"""

TFIDF_NGRAMS_SQL = _tfidf_sql(WORDS_AND_PAIRS_SQL)


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1,000 most frequent unigrams and bigrams without counting every term."""
    documents = with_unigrams_and_bigrams(
        ensure_min_partitions(_read_records(spark, data_dir)),
        _read_stop_words(spark, data_dir),
    )
    return sketches.approx_frequent_terms(documents, VOCABULARY_SIZE)


def emerging_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unigrams and bigrams that became more frequent in the last 30 days, with category keyword coverage."""
    return emerging.emerging_terms(
        _read_records(spark, data_dir), _read_stop_words(spark, data_dir), AS_OF
    )


EMERGING_TERMS_SQL = f"""
    WITH dated AS (
        SELECT record_id, published_date, {sql.CATEGORY} AS category,
               published_date >= TIMESTAMPTZ '2025-01-30 00:00:00Z' AS is_recent
        FROM ({DEDUP_RECORDS_SQL}) WHERE published_date <= TIMESTAMPTZ '2025-03-01 00:00:00Z'
    ), counted AS (
        SELECT term, count(*) FILTER (is_recent) AS recent, count(*) FILTER (NOT is_recent) AS earlier,
               count(*) FILTER (is_recent AND category = 'Other') AS uncategorized,
               min(published_date) AS first_published,
               (SELECT greatest(count(*), 1) FROM dated WHERE is_recent) AS all_recent,
               (SELECT greatest(count(*), 1) FROM dated WHERE NOT is_recent) AS all_earlier
        FROM dated JOIN (SELECT DISTINCT record_id, unnest(terms) AS term FROM ({WORDS_AND_PAIRS_SQL}))
        USING (record_id) GROUP BY term
    )
    SELECT term, recent, earlier, recent / all_recent AS recent_share, earlier / all_earlier AS earlier_share,
           uncategorized, first_published
    FROM counted WHERE recent * all_earlier > earlier * all_recent"""


def text_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forecast feature matrix in long format: TF-IDF weights and four standardised scores."""
    records = ensure_min_partitions(_read_records(spark, data_dir))
    return ForecastFeatures.fit(records).long_form(records)


TEXT_NUMERIC_FEATURES_SQL = f"""
    SELECT record_id, 'text_' || term AS feature, weight AS value FROM ({TFIDF_SQL})
    UNION ALL
    SELECT record_id, unnest(['severity', 'impact_score', 'exploitability_score', 'sentiment']),
           unnest([severity_z, impact_z, exploitability_z, 0])
    FROM ({STANDARDIZE_SCORES_SQL})"""


def engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-record classifier's feature matrix in long format, with each record's label index."""
    stop_words = _read_stop_words(spark, data_dir)
    return classify.labelled_matrix(
        _read_records(spark, data_dir), stop_words, new_run_folder(spark, "legend")
    )


def _record_features_sql(fit_filter: str) -> str:
    return f"""
        SELECT * FROM (
            SELECT record_id, 'text_' || term AS feature, weight AS value
            FROM ({_tfidf_sql(WORDS_AND_PAIRS_SQL, fit_filter)})
            UNION ALL
            SELECT record_id, unnest(['year', 'month', 'day_of_week', 'severity']),
                   unnest([year, month, day_of_week, {sql.IMPUTED_SEVERITY}])
            FROM vuln_records JOIN ({CALENDAR_FEATURES_SQL}) USING (record_id)
            UNION ALL
            SELECT record_id, feature, 1 FROM ({_INDICATORS})
            WHERE feature IN (SELECT feature FROM ({_INDICATORS}) WHERE {fit_filter})
            UNION ALL
            SELECT * FROM (UNPIVOT ({PATTERN_FLAGS_SQL}) ON COLUMNS(* EXCLUDE (record_id))))
        WHERE value <> 0"""


ENGINEERED_FEATURES_SQL = f"""
    SELECT record_id, feature, value, label_idx
    FROM ({_record_features_sql("true")}) JOIN ({LABEL_ENCODE_SQL}) USING (record_id)"""


def apply_fitted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit features on records before the training cutoff, save the state and reload it to encode later records."""
    records = ensure_min_partitions(_read_records(spark, data_dir))
    features_dir = new_run_folder(spark, "features")
    is_training = F.col("collected_at") < TRAINING_CUTOFF
    LongMatrix.fit(records.filter(is_training), _read_stop_words(spark, data_dir)).save(
        spark, features_dir
    )
    return LongMatrix.load(spark, features_dir).encode(records.filter(~is_training))


_IS_OLDER = "collected_at < TIMESTAMPTZ '2024-07-01 00:00:00Z'"

APPLY_FITTED_FEATURES_SQL = f"""
    SELECT * FROM ({_record_features_sql(_IS_OLDER)})
    WHERE record_id IN (SELECT record_id FROM vuln_records WHERE NOT {_IS_OLDER})"""


def batch_text_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each description using its letter ratio as the text model, with a neutral score on failure."""
    scored = text_scores.score_texts(
        _read_records(spark, data_dir), text_scores.letter_share
    )
    return scored.select("record_id", "scored_length", "score", "failed")


BATCH_TEXT_SCORE_SQL = f"""
    SELECT record_id, CAST(length(seen) AS INTEGER) AS scored_length,
           CAST(CASE WHEN letters = 0 THEN 0.5 ELSE letters / length(seen) END AS DOUBLE) AS score,
           letters = 0 AS failed
    FROM (SELECT record_id, left({_model_text_sql("description")}, 512) AS seen,
                 length(regexp_replace(seen, '[^A-Za-z]', '', 'g')) AS letters
          FROM vuln_records)"""


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment model's confidence for each description, from 0.5 to 1.

    No model is bundled: set the Spark config ``spark.vulncast.sentimentModel`` to a model directory.
    """
    model_dir = spark.conf.get(SENTIMENT_MODEL_SETTING, None)
    if not model_dir:
        raise ValueError(
            f"Set {SENTIMENT_MODEL_SETTING} to a folder with model.onnx and tokenizer.json."
        )
    scored = text_scores.score_texts(
        _read_records(spark, data_dir), text_scores.OnnxSentiment(model_dir)
    )
    return scored.select(
        "record_id", F.col("score").alias("sentiment"), "failed", "error"
    )
