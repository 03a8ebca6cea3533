import random
from os.path import commonprefix

import pytest

from tallyhouse.llm.lines import drop_repeated_lines
from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def is_within_edit_distance(a, b, max_edits):
    prefix_len = len(commonprefix([a, b]))
    a, b = a[prefix_len:], b[prefix_len:]
    suffix_pairs = ((a[1:], b[1:]), (a[1:], b), (a, b[1:]))
    return a == b or (
        max_edits > 0
        and any(is_within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs)
    )


def brute_force_line_dedup(texts, max_edits, min_chars):
    def is_duplicate(line, other):
        return is_within_edit_distance(
            line, other, max_edits if min(len(line), len(other)) >= min_chars else 0
        )

    seen_lines = []
    for doc_id, text in enumerate(texts):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            is_blank = not line.strip(" \t\r\x0b\x0c")
            if is_blank or not any(is_duplicate(line, other) for other in seen_lines):
                retained_lines.append(line)
            if not is_blank:
                seen_lines.append(line)
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def add_typos(line, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_lines_with_random_typos_match_brute_force(spark, edits):
    rng = random.Random(edits)
    base_lines = ["a" * 14, *(generate_text(n, 1 + n % 4, "abé") for n in range(25))]
    texts = [
        "\n".join(
            add_typos(rng.choice(base_lines), rng.randrange(4), rng) for _ in range(8)
        )
        for _ in range(40)
    ]
    texts += EDGE_CASE_TEXTS * 2
    result_df = drop_repeated_lines(documents(spark, texts), edits, min_chars=6)
    assert_same_rows(result_df, brute_force_line_dedup(texts, edits, 6))


def test_lines_with_word_edits_match_brute_force(spark):
    rng = random.Random(0)
    vocabulary = generate_text(0, 5, "abé😀").split()
    base_lines = [
        ["same"] * 11,
        *(rng.choices(vocabulary, k=size) for size in range(8, 30)),
    ]
    lines = []
    for _ in range(400):
        words = list(rng.choice(base_lines))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = rng.sample(
                vocabulary, rng.randrange(2)
            )
        lines.append(
            rng.choice([" ", " ", "\t "]).join(words) + rng.choice(["", "", "\r"])
        )

    def is_duplicate(line, other):
        a, b = tuple(line.split()), tuple(other.split())
        return is_within_edit_distance(line, other, 1) or (
            min(len(a), len(b)) >= 10 and is_within_edit_distance(a, b, 1)
        )

    is_dropped = [
        any(is_duplicate(line, other) for other in lines[:n])
        for n, line in enumerate(lines)
    ]
    expected = [
        (n, "" if is_dropped[n] else line, 1, int(is_dropped[n]))
        for n, line in enumerate(lines)
    ]
    assert_same_rows(drop_repeated_lines(documents(spark, lines)), expected)


def test_handles_hot_keys_and_very_long_lines(spark, as_if_huge):
    long_line = generate_text(0, 40_000)
    skewed_texts = [
        f"one hot line in all\n\npage {chr(0x4E00 + n)} of the same site"
        for n in range(150)
    ]
    texts = [
        *skewed_texts,
        long_line,
        f"{long_line[:200_000]}!{long_line[200_001:]}\n!{long_line}!\n{long_line[:-1]}",
    ]
    assert_same_rows(
        drop_repeated_lines(documents(spark, texts)),
        brute_force_line_dedup(texts, 1, 12),
    )


def test_duplicate_rows_count_as_one_document(spark):
    rows = [(1, "a\nb\na"), (1, "a\nb\na"), (None, "no id")]
    docs_df = with_conflicting_columns(
        table(spark, rows), "kept line line_no key n_lines"
    )
    assert_same_rows(drop_repeated_lines(docs_df), [(1, "a\nb", 3, 1)])


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0
