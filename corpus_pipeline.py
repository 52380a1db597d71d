"""Pipeline from raw documents to token IDs: filter by quality, deduplicate, decontaminate, then tokenize.

Each stage takes a Spark session, the previous stage's output, and the directory containing `labels` and
`benchmark`. Every stage except the last only filters rows, preserving any extra columns regardless of their names.
Texts are never truncated, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.llm import bpe
from bateia.llm.decontamination import drop_contaminated
from bateia.llm.exact_dedup import DigestIndex
from bateia.llm.frames import materialize
from bateia.llm.quality import fit_and_filter
from bateia.llm.queries import (
    INDEX_BATCHES,
    public_vocabulary,
    read_table,
    training_labels,
)
from bateia.llm.simhash import drop_near_duplicates
from bateia.session import new_scratch_path, scratch_scope
from bateia.sources.files import Folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labeled subset. Keep all if there are no labels.

    Null and empty texts are scored as having no words. Identical texts are either all kept or all dropped.
    """
    return fit_and_filter(docs, training_labels(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the document with the largest ID.

    Null text is treated as empty, non-null IDs take precedence over null IDs, and identical rows collapse to one.
    """
    return DigestIndex.scratch(spark).drop_duplicates(docs, INDEX_BATCHES)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest ID in each cluster.

    Clusters are connected components of SimHash fingerprints linked by a Hamming distance of at most 3.
    Null texts and texts with no words form one cluster, non-null IDs take precedence over null IDs, and identical
    rows collapse to one.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Keep all documents if the benchmark is empty.

    Null and empty texts never match. Identical texts are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning `doc_id`, token `ids`, `n_tokens` and the SHA-256 of the decoded text.

    Null and empty texts yield no tokens. Null and duplicate document IDs pass through, and extra columns are ignored.
    """
    return bpe.encode(docs, public_vocabulary(), and_decode=True).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet.

    Once a stage's output is written, its temporary files and the previous stage's output are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_paths = []
    for _, stage in STAGES:
        output_paths.append(new_scratch_path(spark))
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), output_paths[-1])
        if len(output_paths) > 1:
            Folder(spark, output_paths[-2]).remove()
    return docs
