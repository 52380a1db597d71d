"""Small synthetic corpora. All texts, names, addresses and credentials in these tests are fictitious."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bcdfglmnprstv" for vowel in "aeioué"
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        word + "." * (i % 11 == 10) for i, word in enumerate(words)
    ).capitalize()


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(partitions)


def run_sql(data_dir: Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, duplicate rows and IDs, extreme IDs and unusual characters."""
    return [
        (None, generate_text(900, 30)),
        (None, None),
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, generate_text(901, 40)),
        (9004, generate_text(901, 40)),
        (9005, generate_text(902, 40)),
        (9005, generate_text(903, 40)),
        (9006, generate_text(904, 50_000)),
        (9007, "a" * 20_000),
        (9008, "İSTANBUL ǅ ß \x00 \x1c\x85\xa0 😀😀 日本語 é"),
        (-(2**63), "one"),
        (2**62, "two words"),
    ]
