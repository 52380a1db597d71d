import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from bateia.llm import phrases as counting
from bateia.llm import sql
from bateia.llm.collocations import find_collocations, rank_collocations
from bateia.llm.phrases import Chunk, PhraseCounts, count_phrases
from bateia.llm.tasks import compress
from tests.llm.corpus import make_edge_case_rows
from tests.support import make_df, collect_rows

TEXT_SCHEMA = "lang string, text string"


def make_corpus() -> list[tuple]:
    rng = random.Random(5)
    words = [
        "New York",
        "new york city",
        "of",
        "the",
        "É",
        "é",
        "😀",
        "a-b",
        "x\x00",
        "\xa0",
        "￿",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", " , ", "\r\n", "\x0b", "?!"]
    rows = [
        (lang, "".join(rng.choice(words) + rng.choice(separators) for _ in range(60)))
        for lang in ["en", "fr", None, "und", ""] * 8
    ]
    return [
        *rows,
        *(("odd", text) for _, text in make_edge_case_rows()),
        ("la", "la " * 70_000),
        ("none", "..."),
    ]


def reference_ngram_counts(rows: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for size in range(1, max_words + 1):
                ngrams = zip(*(words[offset:] for offset in range(size)))
                counts.update(
                    ("und" if lang is None else lang, ngram) for ngram in ngrams
                )
    return counts


def reference_collocations(counts: Counter, min_count: int, top_k: int) -> list[tuple]:
    collocations = []
    for lang in sorted({lang for lang, _ in counts}):
        lang_counts = {
            ngram: count
            for (ngram_lang, ngram), count in counts.items()
            if ngram_lang == lang
        }
        total = sum(count for ngram, count in lang_counts.items() if len(ngram) == 1)
        candidates = {
            " ".join(ngram): ngram
            for ngram, count in lang_counts.items()
            if len(ngram) > 1 and count >= min_count
        }
        scored = []
        for phrase, ngram in candidates.items():
            containing_ngrams = {
                longer
                for text, longer in candidates.items()
                if f" {phrase} " in f" {text} "
            } - {ngram}
            if 2 * max(map(lang_counts.get, containing_ngrams), default=0) < (
                count := lang_counts[ngram]
            ):
                splits = [
                    (k, lang_counts[ngram[:k]], lang_counts[ngram[k:]])
                    for k in range(1, len(ngram))
                ]
                score, _, left, right = min(
                    (10**6 * count**2 // (split[1] * split[2]), *split)
                    for split in splits
                )
                scored.append((phrase, count, left, right, total, score))
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        collocations += [
            (lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)
        ]
    return collocations


@pytest.mark.parametrize(
    ("chunk_bytes", "fingerprint_bits"), [(10**6, 64), (700, 64), (700, 4)]
)
def test_counts_are_exact_despite_hash_collisions(spark, chunk_bytes, fingerprint_bits):
    docs = make_df(spark, TEXT_SCHEMA, make_corpus()).repartition(3)
    counts = count_phrases(
        docs, 3, 4, chunk_bytes=chunk_bytes, fingerprint_bits=fingerprint_bits
    )
    expected = [
        (lang, " ".join(ngram), n)
        for (lang, ngram), n in reference_ngram_counts(make_corpus(), 3).items()
        if n >= 4
    ]
    assert collect_rows(counts.phrases) == sorted(expected)


def test_frequent_phrase_does_not_skew_buckets(spark):
    text = compress(Chunk.of([b"cookies. " * 5]).data.tobytes())
    chunks = make_df(
        spark,
        "lang string, chunk long, text binary",
        [("en", chunk_id, text) for chunk_id in range(400)],
    )
    frequent_hashes = spark.sparkContext.broadcast(
        counting._sample_frequent_hashes(chunks, 3, 10, 64)
    )
    bucketed = pa.Table.from_batches(
        counting._bucket_fingerprints(
            3, 40, 64, frequent_hashes, chunks.toArrow().to_batches()
        )
    )
    assert (
        len(bucketed) == 400
        and max(Counter(bucketed["bucket"].to_pylist()).values()) <= 25
    )
    assert len(counting._find_frequent_pointers(bucketed[:1], 10)) == 1


def test_distinguishes_words_with_same_polynomial_hash():
    # A Thue-Morse word and its complement collide modulo 2 ** 64 for every odd base.
    first, second = (
        bytes(letters[n.bit_count() % 2] for n in range(2048))
        for letters in (b"ab", b"ba")
    )
    chunk = Chunk.of([b" ".join([first, second, first, first, second])])
    _, hashes, starts, counts = next(chunk.distinct_grams(1))
    phrases = chunk.phrases(starts, 1).to_pylist()
    assert len(set(hashes)) == 1
    assert Counter(
        phrase for phrase, count in zip(phrases, counts) for _ in range(count)
    ) == {first: 3, second: 2}


@pytest.mark.parametrize("max_words", [3, 4])
def test_collocations_match_brute_force(spark, max_words):
    docs = make_df(spark, TEXT_SCHEMA, make_corpus()).selectExpr(
        "*", "1 AS chunk", "2 AS phrase", "3 AS rank"
    )
    result_df = find_collocations(docs, max_words=max_words, min_count=4, top=25)
    assert collect_rows(result_df) == reference_collocations(
        reference_ngram_counts(make_corpus(), max_words), 4, 25
    )


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**15
    phrases = [("en", "a b", count), ("en", "a", count + 1), ("en", "b", count)]
    counts = PhraseCounts(
        make_df(spark, "lang string, phrase string, count long", phrases),
        make_df(spark, "lang string, n_words long", [("en", 3 * count)]),
    )
    assert collect_rows(rank_collocations(counts, 50, 10)) == [
        ("en", 1, "a b", count, count + 1, count, 3 * count, 999_999)
    ]


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", "")]])
def test_input_without_words_has_no_collocations(spark, rows):
    assert find_collocations(make_df(spark, TEXT_SCHEMA, rows)).isEmpty()
