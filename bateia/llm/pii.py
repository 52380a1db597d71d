"""Detect personal data (PII) with rules, then bootstrap further matches from the contexts of the rule matches.

Rule matches are the seeds. The words around each identifier form lexical patterns, and patterns and identifiers form
a bipartite graph over the whole corpus. As in Snowball (Agichtein and Gravano, 2000) and Espresso (Pantel and
Pennacchiotti, 2006), each iteration scores a pattern by how consistently it matches identifiers of one kind, and an
identifier by the mean confidence of all the contexts it occurs in. Accepted identifiers in turn support further
patterns, until convergence. For example, if full phone numbers follow "call me on" in the corpus, a local number after
those words is flagged too, while a date that appears there once is outweighed by its other contexts.

The text is scanned once to extract the slots (candidate identifiers). Graph edges are deduplicated, so a duplicate
page counts once.
"""

import logging
import re
from collections.abc import Iterator
from itertools import count

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bateia.llm.frames import attach_findings, join_by_key, row_key, materialize
from bateia.llm.tasks import map_texts

log = logging.getLogger(__name__)

RULE_KINDS = ("email", "ip", "card", "phone")
LEARNED_PREFIX = "learned_"

# The leading assertions only skip start positions that cannot match, which keeps the search linear on long runs.
_EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
)
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A slot is anything but a plain word: an obfuscated email address, a run of digit groups, or a token containing _MARK.
_MARK = r"[0-9@_.(\[](?:(?<=[0-9@_])|(?<=\w.)(?=\w))"
_TOKEN_CHAR = r"""[^\s,;:"'<>=]"""
_OBFUSCATED_EMAIL = (
    r"[\w.+-]++ [(\[]?at[)\]]? [\w-]++(?:(?: [(\[]?dot[)\]]? |\.)[\w-]++)++"
)
_DIGIT_GROUPS = r"[+(#]*+[0-9][0-9()./-]*+(?:(?<!\.) \(?[0-9][0-9()./-]*+)+(?!\w)"
_SLOT = re.compile(
    rf"(?<!{_TOKEN_CHAR})(?:{_OBFUSCATED_EMAIL}|{_DIGIT_GROUPS}|(?={_TOKEN_CHAR}*?{_MARK}){_TOKEN_CHAR}++)"
)
_ANY_MARK = re.compile(_MARK)
_NOT_DIGIT = re.compile(r"[^0-9]")
_CONTEXT_TOKEN = re.compile(r"\w+|[^\w\s]")
_CONTEXT_CHARS = 60
_MENTIONS_SCHEMA = "array<struct<kind: string, start: long, end: long, value: string, patterns: array<string>>>"


def find_personal_data(
    docs: DataFrame,
    *,
    iterations: int | None = None,
    min_support: int = 3,
    min_confidence: float = 0.6,
) -> DataFrame:
    """Add a `personal_data` column of spans (`kind`, `start`, `end` in code points), sorted by kind and then start.

    The kinds are `email`, `ip`, `card` and `phone` for rule matches, followed by `learned_email` and so on for
    identifiers detected from context alone. A pattern is trusted once at least `min_support` distinct known identifiers
    of one kind make up `min_confidence` of all the identifiers it matches. An identifier becomes known once half its
    contexts are trusted, and is reported in those; it is reported everywhere if the mean confidence of its contexts
    reaches `min_confidence`. Bootstrapping runs until convergence, or stops with a warning at the `iterations` limit.

    Null and empty texts have no spans, rows with a null or duplicate id each get their own spans, other columns pass
    through, and an empty input returns no rows.
    """
    extracted = docs.select(
        row_key().alias("key"),
        map_texts(docs.sparkSession, _extract_mentions_batch, _MENTIONS_SCHEMA).alias(
            "mentions"
        ),
    )
    # Replace values with their digests to bound their size in shuffles.
    digests = {
        "value": F.unhex(F.md5("value")),
        "context": F.unhex(F.md5(F.concat_ws("\n", "value", "patterns"))),
    }
    mentions = materialize(
        extracted.select("key", F.inline("mentions")).withColumns(digests)
    )
    accepted = bootstrap(mentions, iterations, min_support, min_confidence)

    seeds = mentions.filter(F.col("kind").isNotNull())
    learned = join_by_key(
        mentions.filter(F.col("kind").isNull()).drop("kind"),
        accepted,
        "context",
        "mentions",
    )
    learned = learned.withColumn("kind", F.concat(F.lit(LEARNED_PREFIX), "kind"))
    kinds = F.lit([*RULE_KINDS, *(LEARNED_PREFIX + kind for kind in RULE_KINDS)])
    span = F.struct(
        F.array_position(kinds, F.col("kind")).alias("order"), "start", "end", "kind"
    )
    sorted_spans = F.transform(
        F.sort_array(F.collect_set(span)),
        lambda s: F.struct(*(s[f].alias(f) for f in ("kind", "start", "end"))),
    )
    spans = (
        seeds.unionByName(learned.select(*seeds.columns))
        .groupBy("key")
        .agg(sorted_spans.alias("personal_data"))
    )
    return attach_findings(docs, spans, "personal_data")


def bootstrap(
    mentions: DataFrame, iterations: int | None, min_support: int, min_confidence: float
) -> DataFrame:
    """Return each `context` in which a learned identifier should be reported, with its `kind` and `mentions` count.

    A context is a value together with its surrounding patterns. A known value never changes kind, so scores never
    decrease and the iteration converges.
    """
    aggregations = [F.min("kind").alias("kind"), F.count("*").alias("mentions")]
    contexts = materialize(
        mentions.groupBy("context", "value", "patterns").agg(*aggregations)
    )
    values = materialize(
        contexts.groupBy("value").agg(
            F.min("kind").alias("kind"), F.count("*").alias("contexts")
        )
    )
    edges = contexts.select("context", "value", F.explode("patterns").alias("pattern"))
    distinct_edges = materialize(edges.select("value", "pattern").distinct())
    pattern_sizes = materialize(
        distinct_edges.groupBy("pattern")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_support)
    )

    known = values.filter(F.col("kind").isNotNull())
    candidates = values.filter(F.col("kind").isNull()).drop("kind")
    for iteration in count(1):
        support = (
            join_by_key(distinct_edges, known, "value", "contexts")
            .groupBy("pattern", "kind")
            .count()
            .join(pattern_sizes, "pattern")
        )
        # Add 1 to the denominator as smoothing, so patterns with few identifiers are not overconfident.
        support = support.withColumn("confidence", F.col("count") / (F.col("size") + 1))
        trusted = support.filter(
            (F.col("count") >= min_support) & (F.col("confidence") >= min_confidence)
        )
        trusted = (
            trusted.groupBy("pattern", "size")
            .agg(_best_scoring_kind("confidence"))
            .select("pattern", "size", "best.*")
        )
        context_scores = join_by_key(edges, trusted, "pattern", "size").groupBy(
            "context", "value", "kind"
        )
        context_scores = materialize(
            context_scores.agg(F.max("confidence").alias("confidence"))
        )
        scores = context_scores.groupBy("value", "kind").agg(
            F.sum("confidence").alias("sum"), F.count("*").alias("trusted")
        )
        scores = scores.join(candidates, "value").withColumn(
            "score", F.round(F.col("sum") / F.col("contexts"), 9)
        )
        added = scores.filter(2 * F.col("trusted") >= F.col("contexts")).join(
            known, "value", "left_anti"
        )
        added = materialize(
            added.groupBy("value", "contexts")
            .agg(_best_scoring_kind("score"))
            .select("value", "best.kind", "contexts")
        )
        if added.isEmpty():
            break
        known = materialize(known.unionByName(added))
        if iteration == iterations:
            log.warning(
                "Stopped after %d iterations, though identifiers were still being learned",
                iteration,
            )
            break

    learned = scores.join(known.select("value", "kind"), ["value", "kind"]).select(
        "value", "kind", "score", "contexts"
    )
    learned_contexts = join_by_key(contexts.drop("kind"), learned, "value", "contexts")
    learned_contexts = learned_contexts.join(
        context_scores.drop("value"), ["context", "kind"], "left"
    )
    is_reported = F.col("confidence").isNotNull() | (F.col("score") >= min_confidence)
    return learned_contexts.filter(is_reported).select("context", "kind", "mentions")


def find_rule_spans(text: str) -> list[tuple[str, int, int]]:
    """Return each rule's leftmost non-overlapping matches. Matches that fail validation are dropped, not retried."""
    matches = [
        _EMAIL.finditer(text) if "@" in text else (),
        (m for m in _IP.finditer(text) if all(map(_is_octet, m[0].split(".")))),
        (m for m in _CARD.finditer(text) if _is_card(_NOT_DIGIT.sub("", m[0]))),
        (m for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15),
    ]
    return [
        (kind, *match.span())
        for kind, rule_matches in zip(RULE_KINDS, matches)
        for match in rule_matches
    ]


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + pos % 2), 10))
            for pos, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _best_scoring_kind(score_col: str) -> Column:
    return F.max(F.struct(score_col, "kind")).alias("best")


def _is_card(digits: str) -> bool:
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_octet(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def _extract_mentions_batch(texts: list[str]) -> list[list[tuple]]:
    return [
        list(_extract_mentions(text)) if _ANY_MARK.search(text) or "dot" in text else []
        for text in texts
    ]


def _find_slots(text: str) -> Iterator[tuple[int, int]]:
    """Yield the span of each slot, with surrounding sentence punctuation stripped."""
    for match in _SLOT.finditer(text):
        content = match[0].rstrip(".!?)]")
        prefix_len = 0 if ")" in content else len(content) - len(content.lstrip("(["))
        yield match.start() + prefix_len, match.start() + len(content)


def _extract_mentions(text: str) -> Iterator[tuple]:
    """Yield the rule matches as seeds, then all other slots as candidates with a null kind."""
    spans = find_rule_spans(text)
    covered = bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    spans += [
        (None, start, end)
        for start, end in _find_slots(text)
        if covered.find(1, start, end) < 0
    ]
    for kind, start, end in spans:
        left = _CONTEXT_TOKEN.findall(
            text[max(0, start - _CONTEXT_CHARS) : start].lower()
        )[-2:]
        right = _CONTEXT_TOKEN.findall(text[end : end + _CONTEXT_CHARS].lower())[:2]
        # Skip patterns of one word and closing punctuation, such as "on <> .", because they are too generic.
        windows = (
            [*left, "<>"],
            [*left[-1:], "<>", *filter(str.isalpha, right[:1])],
            ["<>", *right],
        )
        patterns = [
            " ".join(window)
            for window in windows
            if len(window) == 3 and any(map(str.isalpha, window))
        ]
        yield kind, start, end, text[start:end].lower(), patterns
