"""Test greedy string tiling against a reference implementation, and the seeded search against all-pairs tiling."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.arrays import mix_hash64
from tallyloom.llm.decontamination import (
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contamination,
)
from tallyloom.llm.queries import benchmark_contamination
from tallyloom.llm.string_tiling import greedy_tiles
from tallyloom.llm.tables import read_corpus_table
from tests.llm.corpus import EDGE_CASE_ROWS, prose, words
from tests.support import assert_rows

ITEMS_SCHEMA = "item_id long, text string"


def reference_tiles(pattern, text, min_match):
    pattern, text, tiles = [*pattern, "end of pattern"], [*text, "end of text"], []

    def match_length(start, text_start):
        return next(
            n for n in range(len(pattern)) if pattern[start + n] != text[text_start + n]
        )

    while True:
        matches = [
            (-match_length(i, j), i, j)
            for i, a in enumerate(pattern)
            for j, b in enumerate(text)
            if a == b
        ]
        neg_len, start, text_start = min(matches, default=(0, 0, 0))
        if -neg_len < min_match:
            return tiles
        tiles.append((start, text_start, -neg_len))
        pattern[start : start - neg_len], text[text_start : text_start - neg_len] = [
            "marked"
        ] * -neg_len, ["taken"] * -neg_len


@settings(deadline=None)
@given(st.text("abc", max_size=25), st.text("abc", max_size=40), st.integers(1, 4))
def test_greedy_tiles_match_reference(pattern, text, min_match):
    tokens = [
        mix_hash64(np.array(list(value.encode()), np.uint64))
        for value in (pattern, text)
    ]
    assert greedy_tiles(*tokens, min_match) == reference_tiles(pattern, text, min_match)


def test_overlaps_match_all_pairs_tiling(documents, table, as_if_large):
    rng, template = random.Random(1), words(99, 10)
    items = [template + words(n, 6 + 2 * n) for n in range(20)] + [words(50, 8) * 3]
    texts = [
        words(200, 30) + template,
        words(50, 8),
        words(50, 8) + ["and"] + words(50, 8),
    ]
    for index in range(40):
        item, chunk_size = rng.choice(items), rng.randint(3, 9)
        chunks = [
            item[start : start + chunk_size] + words(300 + start, 2)
            for start in range(0, len(item), chunk_size)
        ]
        texts.append(
            words(100 + index, 20)
            + sum(rng.sample(chunks, rng.randint(1, len(chunks))), [])
        )
    tiles = {
        (i, j): reference_tiles(item, text, 4)
        for i, text in enumerate(texts)
        for j, item in enumerate(items)
    }
    expected = [
        (i, j, *t)
        for (i, j), ts in tiles.items()
        if 2 * sum(t[2] for t in ts) >= len(items[j])
        for t in ts
    ]
    overlaps_df = find_benchmark_overlaps(
        documents(map(" ".join, texts)),
        table(ITEMS_SCHEMA, enumerate(map(" ".join, items))),
    )
    assert 15 < len({row[:2] for row in expected}) < 60
    assert_rows(overlaps_df.selectExpr("doc_id", "item_id", "inline(tiles)"), expected)


def test_handles_edge_case_rows_and_benchmark_items(odd, table):
    long_text_suffix = "“" + " — ".join(words(9, 150_000)[-20:]).upper() + "”"
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (5, prose(6, 30)),
        (4, prose(6, 30)),
        (8, prose(6, 20)),
    ]
    benchmark_df = table(
        ITEMS_SCHEMA,
        [*items, (None, prose(8, 30)), (6, long_text_suffix), (7, "again " * 40)],
    )
    matches = {
        prose(6): (2, 4),
        prose(8): (1, None),
        EDGE_CASE_ROWS[10][1]: (1, 6),
        EDGE_CASE_ROWS[11][1]: (1, 7),
    }
    expected = [
        (doc_id, t in matches, *matches.get(t, (0, None)), float(t in matches))
        for doc_id, t, *_ in EDGE_CASE_ROWS
    ]
    assert_rows(flag_contamination(odd, benchmark_df), expected)
    clean_df = drop_contaminated(odd, benchmark_df)
    assert clean_df.dtypes == odd.dtypes
    assert_rows(
        clean_df.select("doc_id"),
        [(doc_id,) for doc_id, contaminated, *_ in expected if not contaminated],
    )


def test_handles_empty_input(documents, table):
    assert flag_contamination(
        documents([]), table(ITEMS_SCHEMA, [(1, prose(1))])
    ).isEmpty()
    assert (
        drop_contaminated(documents([prose(1)]), table(ITEMS_SCHEMA, [])).count() == 1
    )


def test_report_flags_exactly_the_documents_containing_a_benchmark_item(spark, small):
    def read_normalised_texts(table_name):
        rows = read_corpus_table(spark, small, table_name).collect()
        return {row[0]: " ".join(re.findall(r"\w+", row.text.lower())) for row in rows}

    items = read_normalised_texts("benchmark").values()
    expected = [
        (doc_id,)
        for doc_id, text in read_normalised_texts("documents").items()
        if any(item in text for item in items)
    ]
    assert expected
    assert_rows(
        benchmark_contamination(spark, small).filter("contaminated").select("doc_id"),
        expected,
    )
