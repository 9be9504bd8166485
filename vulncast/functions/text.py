"""Column expressions for cleaning, concatenating and tokenising text."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from vulncast.rules.feeds import NO_DESCRIPTION

PADDING = " \t"
WHITE_SPACE = " \t\n\r"


def strip(text: Column, characters: str = WHITE_SPACE) -> Column:
    """Trim the given characters from both ends of ``text``."""
    return F.btrim(text, F.lit(characters))


def empty_if_null(text: Column) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def non_empty(text: Column) -> Column:
    """Replace the empty string with null."""
    return F.nullif(text, F.lit(""))


def clean_text(text: Column) -> Column:
    """Normalise to lowercase ASCII words joined by single spaces, treating all other characters as delimiters."""
    return F.trim(F.regexp_replace(F.lower(empty_if_null(text)), "[^a-z]+", " "))


def model_text(*columns: Column) -> Column:
    """Join the non-null values with spaces and trim, returning a placeholder if the result is empty."""
    return F.coalesce(
        non_empty(strip(F.concat_ws(" ", *columns))), F.lit(NO_DESCRIPTION)
    )


def unicode_words(text: Column) -> Column:
    """Extract lowercase tokens of two or more Unicode letters, numbers or underscores."""
    # Listing a-z first avoids a Unicode category lookup for most characters.
    return F.regexp_extract_all(
        F.lower(empty_if_null(text)), F.lit(r"[a-z\p{L}\p{N}_]{2,}"), 0
    )


def ascii_words(text: Column, stop_words: Collection[str] = ()) -> Column:
    """Extract lowercase tokens of two or more ASCII letters, excluding stop words."""
    words = F.regexp_extract_all(F.lower(empty_if_null(text)), F.lit("[a-z]{2,}"), 0)
    return (
        F.filter(words, lambda word: ~word.isin(list(stop_words)))
        if stop_words
        else words
    )


def append_bigrams(words: Column) -> Column:
    """Append bigrams to a token array. ``words`` is evaluated repeatedly, so pass a named column."""
    next_words = F.slice(words, 2, F.size(words))
    return F.concat(
        words,
        F.transform(
            next_words, lambda word, index: F.concat(words[index], F.lit(" "), word)
        ),
    )


def numbered_list(rank: Column, name: Column) -> Column:
    """Aggregate a group's entries into lines like ``3. Injection``, sorted by rank and then name."""
    entries = F.sort_array(
        F.collect_list(F.struct(rank.alias("rank"), name.alias("name")))
    )
    lines = F.transform(
        entries,
        lambda entry: F.concat(
            entry["rank"].cast("string"), F.lit(". "), entry["name"]
        ),
    )
    return F.array_join(lines, "\n")


def inverse_document_frequency(num_docs: Column, doc_freq: Column) -> Column:
    """Return the smoothed IDF of a term found in ``doc_freq`` of ``num_docs`` documents. It is always at least 1."""
    return F.log((1 + num_docs) / (1 + doc_freq)) + 1
