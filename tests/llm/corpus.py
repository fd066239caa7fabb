"""Synthetic text and edge-case rows for testing the corpus operators."""

import random

from hypothesis import strategies as st

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = "ba ke li mo nu pra sel tin vor dé".split()
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "record",
    "bucket",
    "draw",
    "count",
    "point",
    "kept",
    "score",
    "slab",
    "node",
    "words",
    "ids",
    "a.`b",
]
TEXT_FRAGMENTS = [
    *"aaeZ1 \n\t.,!=$'s<|>éΣİ\u0301\u0338\u00a0\u2003\u3000\x85\x1c漢😀",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=8,
)


def words(seed: int, count: int) -> list[str]:
    """Generate ``count`` random words of one to four syllables."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int, count: int = 120) -> str:
    """Generate a text of ``count`` words, with ten words per sentence and four sentences per line."""
    tokens = words(seed, count)
    sentences = [
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 4]) for start in range(0, len(sentences), 4)
    )


EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", "en", "web"),
    (3, " \t\r\n\x0b\x0c ", None, None),
    (4, "one", "en", None),
    (5, prose(5), None, "web"),
    (6, prose(6), "en", "web"),
    (6, prose(6), "en", "web"),
    (7, prose(6), "en", "web"),
    (None, prose(8), "en", "web"),
    (None, None, None, None),
    (-9, prose(9, 150_000), "en", "web"),
    (10, "again " * 30_000, "en", "web"),
    (11, "x" * 20_000, "en", "web"),
    (
        2**62,
        "ΟΔΟΣ İi\u0307 e\u0301 漢字，😀\u00a0a\u2003 b\x00c\x1c \x85 it's <|endoftext|> I'LL 1²3",
        "el",
        "é",
    ),
]
