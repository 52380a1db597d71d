import hashlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from bateia.session import get_checkpoint_dir
from tests.llm.corpus import make_edge_case_rows
from tests.support import collect_rows

CORPUS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def write_corpus(data_dir, rows, labels, benchmark_texts) -> str:
    docs = [
        {"doc_id": doc_id, "text": text, "source": "made up"} for doc_id, text in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(docs, CORPUS_SCHEMA), data_dir / "documents.parquet"
    )
    doc_ids = pa.array(labels, pa.int64())
    quality_labels = pa.array(labels.values(), pa.int32())
    pq.write_table(
        pa.table({"doc_id": doc_ids, "quality": quality_labels}),
        data_dir / "labels.parquet",
    )
    item_ids = pa.array(range(len(benchmark_texts)), pa.int64())
    texts = pa.array(benchmark_texts, pa.string())
    pq.write_table(
        pa.table({"item_id": item_ids, "text": texts}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_edge_case_rows_without_labels_or_benchmark(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_corpus(tmp_path, make_edge_case_rows(), {}, [])
    )
    # Among texts with no words, 9002 survives exact deduplication, then has the smallest ID in its near-duplicate group.
    assert [doc_id for doc_id, in collect_rows(result, "doc_id")] == [
        -(2**63),
        9002,
        9004,
        9005,
        9005,
        9006,
        9007,
        9008,
        2**62,
        None,
    ]


def test_empty_corpus_returns_no_rows_and_cleans_up_intermediate_data(spark, tmp_path):
    get_checkpoint_dir(spark)
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    existing_paths = set(checkpoint_dir.glob("bateia-*"))
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, [], {}, []))
    assert len(set(checkpoint_dir.glob("bateia-*")) - existing_paths) == 1
    assert result.collect() == [] and result.columns == [
        "doc_id",
        "ids",
        "n_tokens",
        "decoded_sha256",
    ]
