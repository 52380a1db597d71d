"""Extract collocations by comparing the frequency of a phrase with the frequencies of its two parts.

The score is the symmetric conditional probability of da Silva and Lopes (1999), minimized over all split points.
Counts come from `phrases`; all later steps are DataFrame operations on the frequent phrases only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bateia.llm.frames import materialize
from bateia.llm.phrases import PhraseCounts, count_phrases
from bateia.operators.ranking import running_totals
from bateia.operators.skew import HOT_KEYS, look_up

MAX_SCORE = 1_000_000


def find_collocations(
    docs: DataFrame,
    *,
    max_words: int = 3,
    min_count: int = 10,
    nested_percent: int = 50,
    top: int = 2_000,
) -> DataFrame:
    """Return the `top` collocations per `lang` that have 2 to `max_words` words and occur at least `min_count` times.

    See `count_phrases` for tokenization and the handling of nulls, duplicate rows and empty input.
    See `rank_collocations` for the output schema and tie-breaking.
    """
    return rank_collocations(
        count_phrases(docs, max_words, min_count), nested_percent, top
    )


def rank_collocations(counts: PhraseCounts, nested_percent: int, top: int) -> DataFrame:
    """Score the phrases and return the `top` ranked for each language.

    The output has `lang`, `rank`, `phrase`, `count`, `left_count`, `right_count`, `n_words` (the language's total
    word count) and `score`.

    Each split of a phrase scores floor(1,000,000 * count^2 / (left_count * right_count)), in exact arithmetic. The
    lowest-scoring split is used, with ties going to the leftmost. A phrase is dropped if a longer frequent phrase
    contains it and has at least `nested_percent` percent of its count. Phrases are ranked by descending score, then
    descending count, then byte order.
    """
    candidates = counts.phrases.withColumn("words", F.split("phrase", " ")).filter(
        F.size("words") > 1
    )
    scored = materialize(
        _score_weakest_splits(
            _drop_nested_phrases(candidates, nested_percent), counts.phrases
        )
    )
    sort_order = [F.desc("score"), F.desc("count"), F.asc("phrase")]
    ranked = running_totals(scored, ["lang"], sort_order, {"rank": F.lit(1)}).filter(
        F.col("rank") <= top
    )
    columns = [
        "lang",
        "rank",
        "phrase",
        "count",
        "left_count",
        "right_count",
        "n_words",
        "score",
    ]
    return ranked.join(counts.totals, "lang").select(columns)


def _drop_nested_phrases(candidates: DataFrame, nested_percent: int) -> DataFrame:
    """Drop phrases contained in a longer phrase that has at least `nested_percent` percent of their count.

    A phrase is at least as frequent as any phrase containing it, so only phrases one word longer need checking.
    """
    subphrase_length = F.size("words") - 1
    subphrase = F.explode(
        F.array(_join_words(1, subphrase_length), _join_words(2, subphrase_length))
    ).alias("phrase")
    parent_counts = candidates.filter(subphrase_length > 1).select(
        "lang", subphrase, "count"
    )
    parent_counts = parent_counts.groupBy("lang", "phrase").agg(
        F.max("count").alias("holder")
    )
    is_nested = 100 * _to_decimal("holder") >= nested_percent * _to_decimal("count")
    return candidates.join(parent_counts, ["lang", "phrase"], "left").filter(
        F.col("holder").isNull() | ~is_nested
    )


def _score_weakest_splits(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """Score every split of each candidate and keep the lowest-scoring one.

    Both parts of a frequent phrase are also frequent, so they are always in `phrases`. They are looked up by digest,
    and the most frequent are broadcast.
    """
    split_pos = F.col("cut")
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    )
    counts_by_digest = materialize(
        phrases.select(_phrase_digest(F.col("phrase")).alias("part"), "count")
    )
    for count_col, part in {
        "left_count": _join_words(1, split_pos),
        "right_count": _join_words(split_pos + 1, F.size("words")),
    }.items():
        part_counts = counts_by_digest.withColumnRenamed("count", count_col)
        splits = splits.withColumn("part", _phrase_digest(part))
        splits = look_up(
            splits,
            part_counts,
            "part",
            count_col,
            F.col(count_col),
            max_broadcast_rows=HOT_KEYS,
        )
    numerator = MAX_SCORE * _to_decimal("count") * _to_decimal("count")
    denominator = _to_decimal("left_count") * _to_decimal("right_count")
    score = F.call_function("div", numerator, denominator).alias("score")
    weakest_split = F.min(F.struct(score, "cut", "left_count", "right_count")).alias(
        "weakest"
    )
    return (
        splits.groupBy("lang", "phrase", "count")
        .agg(weakest_split)
        .select("lang", "phrase", "count", "weakest.*")
    )


def _join_words(start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def _phrase_digest(phrase: Column) -> Column:
    return F.unhex(F.sha2(F.concat_ws("\n", phrase, "lang"), 256))


def _to_decimal(col_name: str) -> Column:
    return F.col(col_name).cast("decimal(19, 0)")
