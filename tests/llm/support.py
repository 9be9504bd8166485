"""Helpers and small edge-case corpora for testing the corpus operators. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_dir_from_env, collect_sorted_rows
from vulncast.llm.corpus import DOCUMENTS_SCHEMA
from vulncast.sources.tables import create_literal_table

Row = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\x0b\x0c",
    "word",
    "two words",
    "  Leading, and trailing.  \n",
    "It's 12,345.67 — isn't it?\r\nÉlan İstanbul ΟΔΟΣ e\u0301 ﬁn.",
    "no\u00a0 break \u2003 wide\u3000 and \u0085 next \x1c \x1f line",
    "日本語のテキスト。 한국어 텍스트 😀\U0010fffd \x00 \ufeff\ufffd",
    "<s> </s> <0x41> <unk> ▁ ▁▁x  <|endoftext|> <|startoftext|>x",
    " " * 70 + "indented" + "." * 70,
    "x" * 20_000,
]


def generate_text(seed: int, n_words: int, vocabulary: int = 3000) -> str:
    """Generate text from synthetic words with a heavily skewed frequency distribution."""
    rng = random.Random(seed)
    return " ".join(
        invented_word(int(vocabulary ** rng.random())) for _ in range(n_words)
    )


def invented_word(number: int) -> str:
    syllables = "ta ren mi los ke dun pra wi sol ne bur fa gi hom stu el".split()
    return "".join(syllables[int(digit, 16)] for digit in f"{number:x}")


def edge_case_rows() -> list[Row]:
    """Return rows covering edge-case texts, a very long text, duplicate rows, and null, duplicate and negative ids."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (100, generate_text(1, 30_000)),
        (-7, generate_text(2, 40)),
    ]
    duplicates = [(101, generate_text(3, 60))] * 2 + [
        (101, generate_text(4, 60)),
        (102, generate_text(3, 60)),
    ]
    return (
        rows
        + duplicates
        + [
            (None, generate_text(5, 50)),
            (None, generate_text(3, 60)),
            (None, None),
            (None, None),
        ]
    )


def long_run_rows() -> list[Row]:
    """Return rows whose texts contain two million consecutive spaces, newlines, letters or punctuation marks."""
    return [
        (doc_id, f"a b{character * 2_000_000}c end{doc_id}")
        for doc_id, character in enumerate(" \nq!")
    ]


def documents(
    spark: SparkSession, rows: Iterable[Row], lang: str | None = None
) -> DataFrame:
    return create_literal_table(
        spark,
        [(doc_id, text, lang, None, None) for doc_id, text in rows],
        DOCUMENTS_SCHEMA,
    )


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns, plus one whose name needs quoting, each set to its own name as a literal."""
    return df.withColumns({name: F.lit(name) for name in (*column_names, "odd.name")})


def assert_extra_columns_preserved(result: DataFrame, *column_names: str) -> None:
    table = result.toArrow()
    assert len(set(table.column_names)) == table.num_columns
    for name in (*column_names, "odd.name"):
        assert set(table[name].to_pylist()) == {name}


def sample_rows(folder: str) -> list[Row]:
    table = pq.read_table(f"{folder}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def write_table(folder: Path, table_name: str, df: DataFrame) -> str:
    pq.write_table(df.toArrow(), folder / f"{table_name}.parquet")
    return str(folder)


def run_sql(statement: str, folder: str, table_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{folder}/{table_name}.parquet'"
        )
        return connection.sql(statement).to_arrow_table()


def tokenizer_path(name: str) -> str:
    return os.path.join(get_dir_from_env("TOKENIZER_DIR"), name)


def packed(ids: Sequence[int]) -> bytes:
    return np.asarray(ids, "<u4").tobytes()


def make_pieces_df(spark: SparkSession, lengths: Iterable[int | None]) -> DataFrame:
    rows = [
        (doc_id, 0, length, packed([doc_id] * (length or 0)))
        for doc_id, length in enumerate(lengths)
    ]
    return create_literal_table(
        spark, rows, "doc_id BIGINT, start BIGINT, length BIGINT, ids BINARY"
    )


def sequence_lengths(placements: DataFrame | pa.Table) -> dict[int, int]:
    """Return lengths by sequence id, asserting that each sequence's pieces are contiguous from offset 0."""
    lengths = {}
    for sequence_id, offset, length in collect_sorted_rows(
        placements, "sequence_id", "offset", "length"
    ):
        assert offset == lengths.get(sequence_id, 0)
        lengths[sequence_id] = offset + length
    return lengths
