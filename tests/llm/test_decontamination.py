"""Compare the prefix-filtered join with a brute-force search for every window at every position."""

import hashlib
import re
from collections import defaultdict

from slotwise.llm.decontamination import detect_contamination, drop_contaminated
from slotwise.llm.queries import benchmark_contamination
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    random_text,
    stored_rows,
    with_conflicting_columns,
)
from tests.tables import make_df

ITEM = random_text(0, 30).split()


def benchmark(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(rows, items):
    windows = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, bool(words))):
            windows[words[start : start + 13]].add(item_id)
    lengths = set(map(len, windows))
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        covered, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in windows:
                    covered.update(range(start, start + length))
                    matched_ids |= windows[words[start : start + length]] - {None}
        yield doc_id, len(words), len(covered), sorted(matched_ids), bool(
            covered
        ) and 20 * len(covered) >= len(words)


def test_edge_case_rows(spark, without_broadcasts):
    item_text = " ".join(ITEM)
    window = " ".join(ITEM[5:18])
    long_word = "x" * 10 + "a" + "y" * 10
    similar_word = "x" * 10 + "b" + "y" * 10
    items = [
        (1, item_text),
        (1, item_text),
        (10, window),
        (2, "Écho"),
        (3, "to be"),
        (4, "q r s t u"),
        (5, None),
        (6, "?!"),
    ]
    items += [(None, "no id here"), (7, "z " * 20), (8, long_word)]
    texts = [
        None,
        "",
        "...",
        item_text.upper(),
        ",\n".join(ITEM[:13]),
        " ".join(ITEM[:12]),
        " ".join(ITEM[12:24]),
    ]
    texts += [
        "Écho écho",
        "to",
        "be to_be",
        "q r s t",
        "u q r s t u",
        "No ID here",
        "z " * 500,
        long_word,
        similar_word,
    ]
    texts += [
        f"{window} {random_text(1, 247)}",
        f"{random_text(1, 248)} {window}",
        f"{random_text(2, 100_000)} {item_text}",
    ]
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (3, "same id, other text"),
        *[(None, item_text)] * 200,
    ]
    df = with_conflicting_columns(
        documents(spark, rows), "n_words", "document", "window", "scan"
    )
    report = detect_contamination(
        df, with_conflicting_columns(benchmark(spark, items), "window")
    )
    assert_same_rows(report, list(brute_force(rows, items)))


def test_lower_containment_threshold_matches_text_with_one_changed_word(spark):
    def replace_words(*positions):
        return " ".join(
            "other" if position in positions else word
            for position, word in enumerate(ITEM[:13])
        )

    # Changing a word at the edge affects one of the ten shingles; changing one in the middle affects four.
    df = documents(
        spark,
        enumerate(
            [
                replace_words(),
                replace_words(0),
                replace_words(6),
                replace_words(0, 6),
                replace_words(3, 9),
            ]
        ),
    )
    clean_df = drop_contaminated(
        df, benchmark(spark, [(1, replace_words())]), min_containment=0.6
    )
    assert_same_rows(clean_df.select("doc_id"), [(3,), (4,)])


def test_empty_tables(spark):
    assert detect_contamination(
        documents(spark, []), benchmark(spark, [(1, "a b")])
    ).isEmpty()
    assert_same_rows(
        detect_contamination(documents(spark, [(1, "a b")]), benchmark(spark, [])),
        [(1, 2, 0, [], False)],
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_folder):
    rows = stored_rows(sample_folder, "documents", "doc_id", "text")
    expected = [
        (
            *counts,
            len(matched_ids),
            hashlib.sha256(
                ",".join(sorted(map(str, matched_ids))).encode()
            ).hexdigest(),
            is_contaminated,
        )
        for *counts, matched_ids, is_contaminated in brute_force(
            rows, stored_rows(sample_folder, "benchmark", "item_id", "text")
        )
    ]
    assert any(is_contaminated for *_, is_contaminated in expected)
    assert_same_rows(benchmark_contamination(spark, sample_folder), expected)
