import hashlib
import random
import re
import time
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from bateia.llm import pii
from bateia.llm.pii import RULE_KINDS, find_personal_data, passes_luhn, find_rule_spans
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

# All addresses and numbers here are synthetic test data.
FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    ".",
    "-",
    " ",
    "+1",
    "(",
    "255",
    "256",
    "007",
    "1.2.3",
    "4111 1111",
    "1111",
    "é",
]


def reference_rule_spans(text: str) -> list[tuple]:
    def extract_digits(match: re.Match) -> str:
        return re.sub("[^0-9]", "", match[0])

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: max(map(int, m[0].split("."))) <= 255,
        ),
        (
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(extract_digits(m)) <= 15),
    ]
    return [
        (kind, *m.span())
        for kind, (regex, is_valid) in zip(RULE_KINDS, rules)
        for m in re.finditer(regex, text)
        if is_valid(m)
    ]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_rule_spans_match_reference(text):
    assert find_rule_spans(text) == reference_rule_spans(text)


def test_detects_adjacent_email_addresses():
    assert find_rule_spans("a@b.c_d@e.f") == [("email", 0, 5), ("email", 5, 11)]


def test_luhn():
    assert (
        passes_luhn("4111111111111111")
        and passes_luhn("79927398713")
        and not passes_luhn("4111111111111112")
    )


def test_long_repetitive_inputs_take_linear_time():
    start_time = time.process_time()
    pii._extract_mentions_batch(
        [
            "a" * 300_000 + "@",
            "1" * 300_000,
            "1.1.1." + "9" * 300_000,
            "a." * 150_000 + "1",
            "+1" + " " * 300_000,
        ]
    )
    assert time.process_time() - start_time < 5


def test_bootstrapping_learns_new_patterns_from_previous_iteration(spark):
    texts = [f"Please ring me on +1 (555) 010-{n:04} today{'x' * n}" for n in range(20)]
    texts += [f"Or ring me on 555-020{n} if{'y' * n} late" for n in range(5)]
    texts += [f"His desk line 555-020{n} z{'z' * n}" for n in range(5)]
    texts += [f"His desk line +1 (555) 010-{n:04} w{'w' * n}" for n in range(2)]
    texts += [
        "Her desk line 555-0999 too",
        "😀 555-0999",
        "The order number 555-0777 shipped",
        *["His order number a@b.example"] * 9,
    ]
    docs = documents(spark, [*enumerate(texts), *make_edge_case_rows()])

    def collect_learned_values(**options) -> set[tuple]:
        rows = find_personal_data(docs, **options).collect()
        assert len(rows) == len(texts) + len(make_edge_case_rows())
        return {
            (span.kind, row.text[span.start : span.end])
            for row in rows
            for span in row.personal_data
            if span.kind not in RULE_KINDS
        }

    first_iteration_values = {("learned_phone", f"555-020{n}") for n in range(5)}
    assert collect_learned_values(iterations=1) == first_iteration_values
    assert collect_learned_values() == first_iteration_values | {
        ("learned_phone", "555-0999")
    }


def collect_learned_spans(spark, texts: list[str]) -> set[tuple]:
    rows = find_personal_data(documents(spark, enumerate(texts))).collect()
    spans = (
        (row.doc_id, s.kind, row.text[s.start : s.end])
        for row in rows
        for s in row.personal_data
    )
    return {span for span in spans if span[1] not in RULE_KINDS}


def reference_bootstrap(texts: list[str]) -> tuple[set[tuple], int]:
    """Return the learned spans and the number of iterations that labelled new values."""
    mentions = [
        (n, *mention)
        for n, text in enumerate(texts)
        for mention in pii._extract_mentions(text)
    ]
    labels = {value: kind for _, kind, _, _, value, _ in mentions if kind}
    contexts = defaultdict(set)
    pattern_values = defaultdict(set)
    for *_, value, patterns in mentions:
        contexts[value].add(tuple(patterns))
        for pattern in patterns:
            pattern_values[pattern].add(value)

    def confidence(patterns: tuple, kind: str) -> float:
        votes = (
            (
                Counter(map(labels.get, pattern_values[pattern]))[kind],
                len(pattern_values[pattern]) + 1,
            )
            for pattern in patterns
        )
        return max(
            (
                count / size
                for count, size in votes
                if count >= 3 and count / size >= 0.6
            ),
            default=0,
        )

    def mean_confidence(value: str, kind: str) -> float:
        return sum(confidence(patterns, kind) for patterns in contexts[value]) / len(
            contexts[value]
        )

    def has_context_support(value: str, kind: str) -> bool:
        return 2 * sum(
            confidence(patterns, kind) > 0 for patterns in contexts[value]
        ) >= len(contexts[value])

    iterations = 0
    while new_labels := {
        v: kind
        for v in contexts.keys() - labels
        for kind in RULE_KINDS
        if has_context_support(v, kind)
    }:
        labels, iterations = labels | new_labels, iterations + 1
    return {
        (n, f"learned_{labels[value]}", texts[n][start:end])
        for n, kind, start, end, value, patterns in mentions
        if not kind
        and value in labels
        and (
            confidence(patterns, labels[value])
            or mean_confidence(value, labels[value]) >= 0.6
        )
    }, iterations


def test_detects_varied_identifier_formats_among_hard_negatives(spark):
    rng, lines, expected = random.Random(8), [], set()
    for n in range(40):
        lines += [f"call me on +1 555 010 {n:04}", f"write to user{n}@example.org"]
        lines += [f"order number 555 7{n:03}", f"see section {n}.1 and notes_{n}.txt"]
        lines += [
            f"it opened on 2024-03-{n % 28:02}",
            f"the meeting of 2024-03-{n % 28:02}",
            f"about {n % 5} days",
        ]
    lines += [
        "call me on 2024-03-21",
        "call me on 3",
        "write to notes_1.txt",
        "open notes_1.txt",
    ]
    identifier_formats = {
        ("call me on", "phone"): ["555 019{}", "(555) 010 018{}", "x4{}", "555.01.7{}"],
        ("write to", "email"): [
            "ana{}(at)example.org",
            "bia{} [at] example [dot] org",
            "@caio{}",
            "davi{}@localhost",
        ],
    }
    for (context, kind), formats in identifier_formats.items():
        for value in (
            fmt.format(suffix)
            for fmt in formats
            for suffix in ("012" if kind == "phone" else ["", "x", "y"])
        ):
            expected.add((len(lines), f"learned_{kind}", value))
            lines.append(f"{context} {value}")
    texts = [
        f"{generate_text(n, 9)} {line}{rng.choice('.,! ')} {generate_text(n + 999, 9)}"
        for n, line in enumerate(lines)
    ]
    assert (
        collect_learned_spans(spark, texts) == reference_bootstrap(texts)[0] == expected
    )


def test_bootstrapping_converges_without_propagating_outlier_mention(spark):
    texts = [f"ring a +1 555 010 {n:04}" for n in range(45)]
    for size, (context, next_context) in zip(
        [24, 13, 7, 3, 1], ["ab", "bc", "cd", "de", "ef"]
    ):
        texts += [
            f"ring {word} {size}-{n}"
            for n in range(size)
            for word in (context, next_context)
        ]
    texts += ["ring a 2024-03-21", "The shop opened on 2024-03-21."]
    expected, iterations = reference_bootstrap(texts)
    assert collect_learned_spans(spark, texts) == expected and iterations == 5
    assert {n for n, _, value in expected if value == "2024-03-21"} == {len(texts) - 2}
