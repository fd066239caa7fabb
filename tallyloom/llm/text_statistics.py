"""Document-level text statistics, computed without a shuffle using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_SIZE = 3


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark would otherwise re-evaluate it for each array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count words in repeated n-grams. Sorting makes duplicates adjacent, so even all-duplicate text is O(n log n)."""

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, index - 1)
            next_ngram = F.get(sorted_ngrams, index + 1)
            return (ngram["key"] == prev_ngram["key"]) | (
                ngram["key"] == next_ngram["key"]
            )

        starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        return F.size(
            F.array_distinct(
                F.flatten(
                    F.transform(starts, lambda i: F.sequence(i, i + WINDOW_SIZE - 1))
                )
            )
        )

    def count_repeated_words(keys: Column) -> Column:
        ngrams = F.transform(
            keys, lambda key, start: F.struct(key.alias("key"), start.alias("start"))
        )
        return F.when(_count_duplicates(keys) == 0, 0).otherwise(
            _evaluate_once(F.sort_array(ngrams), count_covered_words)
        )

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_SIZE)
    keys = F.transform(
        starts,
        lambda start: F.xxhash64(
            *[F.get(words, start + i) for i in range(WINDOW_SIZE)]
        ),
    )
    return F.when(F.size(words) <= WINDOW_SIZE, 0).otherwise(
        _evaluate_once(keys, count_repeated_words)
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of counts, all 0 for null or empty text. Words are delimited by ASCII whitespace.

    ``n_words`` and ``word_chars`` count words and their code points; ``n_symbols``, ``n_upper`` and ``n_non_letters``
    count characters within words. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate
    an earlier line. ``n_repeat_words`` counts the words covered by word trigrams that occur more than once.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(
        F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHAR_PATTERN))

    def compute_stats(words: Column, lines: Column) -> Column:
        stats = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_lines": F.size(lines),
            "n_upper": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in stats.items()]
        )

    return _evaluate_once(
        words,
        lambda words: _evaluate_once(lines, lambda lines: compute_stats(words, lines)),
    )
