"""Test operators on empty tables and on inputs whose column names collide with internal columns."""

import pytest
from bateia.llm.decontamination import drop_contaminated, find_leaks
from bateia.llm.exact_dedup import DigestIndex
from bateia.llm.frames import select_rows_by_key, row_key, materialize
from bateia.llm.licenses import find_licenses
from bateia.llm.pii import find_personal_data
from bateia.llm.quality import fit_quality_model
from bateia.llm.secret_scan import find_secrets
from bateia.llm.simhash import drop_near_duplicates
from bateia.llm.suffix_dedup import remove_repeated_passages
from bateia.session import session_settings
from tests.llm.corpus import documents, generate_text
from tests.support import make_df, get_physical_plan, collect_rows

INTERNAL_COLUMNS = "key _key _Key_ row _row id version data digest _spans _fields _leaks _score label value a.b".split()
OUTPUT_COLUMNS = "leaks score secrets kept licenses personal_data".split()


def benchmark(docs):
    return make_df(
        docs.sparkSession, "item_id long, text string", [(1, generate_text(77, 30))]
    )


def model(docs):
    return fit_quality_model(
        docs, make_df(docs.sparkSession, "doc_id long, quality int", [(1, 1), (2, 1)])
    )


FILTERS = {
    "quality filter": lambda docs: model(docs).keep_good(docs),
    "exact filter": lambda docs: DigestIndex.scratch(docs.sparkSession).drop_duplicates(
        docs
    ),
    "near filter": drop_near_duplicates,
    "leak filter": lambda docs: drop_contaminated(docs, benchmark(docs)),
}
ANNOTATORS = {
    "leaks": lambda docs: find_leaks(docs, benchmark(docs)),
    "score": lambda docs: model(docs).score(docs),
    "secrets": find_secrets,
    "kept": remove_repeated_passages,
    "licenses": find_licenses,
    "personal_data": find_personal_data,
}


def test_select_rows_by_key_shuffles_each_side_once(spark):
    docs = make_df(spark, "doc_id long, text string", [(1, "a"), (1, "a"), (2, "b")])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        selected_df = select_rows_by_key(
            docs, materialize(docs.filter("doc_id = 1").select(row_key().alias("key")))
        )
        assert get_physical_plan(selected_df).count("Exchange") == 2 and collect_rows(
            selected_df
        ) == [(1, "a")]
