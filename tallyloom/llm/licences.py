"""Detect licence names and licence texts in documents, tolerating changed copyright holders, years or single words."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.llm.arrays import run_offsets, split_text_batches
from tallyloom.llm.licence_texts import LICENCE_PHRASES, LICENCE_TEMPLATES
from tallyloom.llm.suffix_automaton import SuffixAutomaton
from tallyloom.llm.tables import select_id_and_text
from tallyloom.llm.words import WordHashes, hash_alphanumeric_words

MIN_MATCH, MAX_GAP = 3, 12
FINDINGS_SCHEMA = """doc_id long, n_words long, mentions array<struct<label: string, start: long>>,
    spans array<struct<label: string, start: long, stop: long, covered: long, coverage: double>>"""


class Match(NamedTuple):
    """A run of matching words at offset ``start`` in a document and offset ``origin`` in a template."""

    start: int
    origin: int
    length: int


class Span(NamedTuple):
    """A document's word range from ``start`` to ``stop`` (exclusive) that matches ``covered`` words of a template."""

    label: str
    start: int
    stop: int
    covered: int
    coverage: float


def chain_matches(matches: Sequence[Match]) -> Iterator[tuple[int, int, int]]:
    """Yield the best chain ending at each match, as (start, stop, covered word count).

    A chain advances in both document and template, skips at most ``MAX_GAP`` words of either, and counts overlaps once.
    """
    active_chains: list[tuple[int, int, int, int]] = []
    for start, origin, length in sorted(matches):
        active_chains = [
            chain for chain in active_chains if start - chain[0] <= MAX_GAP
        ]
        best = length, start
        for stop, origin_stop, covered, chain_start in active_chains:
            overlap = max(stop - start, origin_stop - origin, 0)
            if overlap < length and origin - origin_stop <= MAX_GAP:
                best = max(best, (covered + length - overlap, chain_start))
        active_chains.append((start + length, origin + length, *best))
        yield best[1], start + length, best[0]


class LicenceIndex:
    """A single suffix automaton over the words of all phrases and templates."""

    def __init__(
        self, phrases: Sequence[tuple[str, str]], templates: Sequence[tuple[str, str]]
    ):
        self.labels = [label for label, _ in (*phrases, *templates)]
        self.phrase_count = len(phrases)
        words = hash_alphanumeric_words(
            pa.array([text for _, text in (*phrases, *templates)], pa.string())
        )
        self.sizes = np.diff(words.offsets).tolist()
        if 0 in self.sizes:
            raise ValueError("Every phrase and template needs a word.")
        self.shortest = min([MIN_MATCH, *self.sizes[: len(phrases)]])
        self.vocabulary = pa.array(np.unique(words.hashes))
        sequences = [
            part.tolist() for part in np.split(words.hashes, words.offsets[1:-1])
        ]
        self.automaton = SuffixAutomaton(sequences, self.shortest)

    def _known_runs(self, words: WordHashes) -> Iterator[tuple[int, int, int]]:
        """Return (text index, start, stop) for runs of in-vocabulary words. Any other word resets the automaton."""
        in_vocab = pc.is_in(pa.array(words.hashes), self.vocabulary).to_numpy(
            zero_copy_only=False
        )
        run_keys = (
            np.repeat(
                np.arange(1, len(words.offsets), dtype=np.int32), np.diff(words.offsets)
            )
            * in_vocab
        )
        offsets = run_offsets(run_keys)
        valid_runs = np.flatnonzero(
            in_vocab[offsets[:-1]] & (np.diff(offsets) >= self.shortest)
        )
        return zip(
            (run_keys[offsets[valid_runs]] - 1).tolist(),
            offsets[valid_runs].tolist(),
            offsets[valid_runs + 1].tolist(),
        )

    def matches(self, words: WordHashes) -> dict[int, dict[tuple[int, int, int], int]]:
        """Return each entry's longest match lengths per text, keyed by (entry, text offset, entry offset)."""
        matches_by_text = defaultdict(dict)
        automaton = self.automaton
        for text_idx, start, stop in self._known_runs(words):
            statistics = automaton.matching_statistics(
                words.hashes[start:stop].tolist()
            )
            for end, (state, match_length) in enumerate(statistics, start + 1):
                if match_length < self.shortest:
                    continue
                longer_positions = {}
                for suffix in automaton.suffixes(state, self.shortest):
                    length = min(match_length, automaton.length[suffix])
                    positions = automaton.places[suffix]
                    for entry in positions.keys() - longer_positions.keys():
                        for position in positions[entry]:
                            matches_by_text[text_idx][
                                entry,
                                end - length - int(words.offsets[text_idx]),
                                position - length,
                            ] = length
                    longer_positions = positions
        return matches_by_text

    def findings(
        self, matches: dict[tuple[int, int, int], int], min_coverage: float
    ) -> tuple[list, list[Span]]:
        """Return a text's phrase mentions and template spans, resolving overlaps by highest ``covered * coverage``."""
        mentions, by_template = [], defaultdict(list)
        for (entry, start, origin), length in matches.items():
            if entry >= self.phrase_count and length >= MIN_MATCH:
                by_template[entry].append(Match(start, origin, length))
            elif entry < self.phrase_count and length == self.sizes[entry]:
                mentions.append((self.labels[entry], start))
        candidates = [
            Span(self.labels[entry], start, stop, covered, covered / self.sizes[entry])
            for entry, template_matches in by_template.items()
            for start, stop, covered in chain_matches(template_matches)
            if covered / self.sizes[entry] >= min_coverage
        ]
        spans, used_positions = [], set()
        for span in sorted(
            candidates, key=lambda span: (-span.covered * span.coverage, span)
        ):
            if used_positions.isdisjoint(range(span.start, span.stop)):
                used_positions.update(range(span.start, span.stop))
                spans.append(span)
        return sorted(mentions, key=lambda mention: mention[::-1]), sorted(
            spans, key=lambda span: span.start
        )


def scan_licences(
    docs: DataFrame,
    phrases: Sequence[tuple[str, str]] = LICENCE_PHRASES,
    templates: Sequence[tuple[str, str]] = LICENCE_TEMPLATES,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, licence ``mentions``, ``spans``, sorted ``labels`` and ``score`` for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0. Each text is streamed once
    through a suffix automaton of all (label, wording) pairs, so the cost does not grow with their number, and nothing
    is shuffled. ``mentions`` are all occurrences of a complete phrase. ``spans`` are chains of matches of three or more
    words that cover at least ``min_coverage`` of a template; ``score`` is the highest coverage among them, or 0.

    Null and empty texts have no words and no findings. Long texts are scanned in full. Ties between overlapping spans
    are broken alphabetically by label. Ids are passed through, so null ids and duplicate rows are preserved.
    Other columns are ignored, and empty input produces empty output.
    """
    index = LicenceIndex(phrases, templates)
    schema = to_arrow_schema(StructType.fromDDL(FINDINGS_SCHEMA))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = hash_alphanumeric_words(batch["text"])
            findings = [([], [])] * batch.num_rows
            for text_idx, matches in index.matches(words).items():
                findings[text_idx] = index.findings(matches, min_coverage)
            yield pa.record_batch(
                [batch["doc_id"], np.diff(words.offsets), *map(list, zip(*findings))],
                schema=schema,
            )

    labels = F.array_sort(F.array_union("mentions.label", "spans.label"))
    score = F.coalesce(F.array_max("spans.coverage"), F.lit(0.0))
    return (
        select_id_and_text(docs)
        .mapInArrow(scan_batches, FINDINGS_SCHEMA)
        .withColumns({"labels": labels, "score": score})
    )
