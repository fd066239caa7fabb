"""Detect benchmark contamination in documents, including items with reordered or lightly edited sentences."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.llm.arrays import to_binary_array, to_list_array, split_text_batches
from tallyloom.llm.string_tiling import greedy_tiles
from tallyloom.llm.tables import (
    pack_record,
    unpack_record,
    select_id_and_text,
    sanitized_text,
)
from tallyloom.llm.words import hash_unicode_words, window_hashes
from tallyloom.operators.joins import skew_join
from tallyloom.runtime import materialize

# Bloom filter bits per seed, with the filter capped at 32 MB. Hitting the cap only raises the false positive rate.
FILTER_BITS_PER_SEED = 4096
MAX_FILTER_BITS = 1 << 28
# A seed shared by more than this many items is treated as part of a prompt template.
COMMON_SEED_ITEMS = 16
OVERLAPS_SCHEMA = """doc_id long, text_hash long, item_id long, item_words long, covered_words long,
    tiles array<struct<item_start: long, doc_start: long, length: long>>"""


def _extract_item_seeds(
    batches: Iterator[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = hash_unicode_words(batch["text"])
        seeds, _ = window_hashes(words, min_match)
        columns = {
            "pattern": to_binary_array(*words),
            "seeds": to_list_array(seeds.hashes.view(np.int64), seeds.offsets),
        }
        yield pa.record_batch({"item_id": batch["item_id"], **columns})


def _build_seed_filter(items: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter on each seed's low bits. Its size is bounded regardless of benchmark size."""
    seeds = items.select(F.explode("seeds").alias("seed"))
    num_bits = min(
        1 << (max(seeds.count(), 1) * FILTER_BITS_PER_SEED).bit_length(),
        MAX_FILTER_BITS,
    )
    block_idx = F.expr(f"int(shiftright(seed & {num_bits - 1}, 6)) AS cell")
    bit_mask = F.expr("shiftleft(1L, int(seed & 63))")
    blocks = seeds.groupBy(block_idx).agg(F.bit_or(bit_mask).alias("bits")).toArrow()
    bitmap = np.zeros(num_bits // 64, "<i8")
    bitmap[blocks["cell"].to_numpy()] = blocks["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _extract_candidate_excerpts(
    batches: Iterator[pa.RecordBatch], seed_filter: Broadcast, min_match: int
) -> Iterator[pa.RecordBatch]:
    """For each document with a filter hit, yield the matching n-gram hashes, their words and the word positions."""
    bitmap = seed_filter.value
    for batch in split_text_batches(batches):
        words = hash_unicode_words(batch["text"])
        windows, window_starts = window_hashes(words, min_match)
        bit_idx = windows.hashes.view(np.int64) & (len(bitmap) * 8 - 1)
        hits = np.flatnonzero(
            bitmap[bit_idx >> 3] >> (bit_idx & 7).astype(np.uint8) & 1
        )
        positions = np.unique(window_starts[hits, None] + np.arange(min_match))
        hit_offsets = np.searchsorted(hits, windows.offsets)
        offsets = np.searchsorted(positions, words.offsets)
        columns = {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "seeds": to_list_array(windows.hashes[hits].view(np.int64), hit_offsets),
            "words": to_binary_array(words.hashes[positions], offsets),
            "places": to_binary_array(
                positions - np.repeat(words.offsets[:-1], np.diff(offsets)), offsets
            ),
        }
        yield pa.record_batch(columns).filter(np.diff(hit_offsets) > 0)


def _select_probe_seeds(
    items: DataFrame, threshold: float, min_match: int
) -> DataFrame:
    """Select seeds as join keys, with each seed's maximum word coverage and the coverage ``needed`` by its item.

    If an item's common seeds cannot reach the threshold alone, they are excluded and their words are assumed to match.
    This causes no false negatives and avoids a join explosion when documents quote a template shared by many items.
    """
    seeds = items.selectExpr(
        "item", "octet_length(pattern) div 8 AS size", "posexplode(seeds) AS (at, seed)"
    )
    common_flags = seeds.groupBy("seed").agg(
        (F.count_distinct("item") > COMMON_SEED_ITEMS).alias("common")
    )
    flagged_seeds = skew_join(
        seeds, materialize(common_flags.where("common")), ["seed"], "left"
    )
    common_positions = F.collect_list(
        F.when(F.col("common"), F.sequence("at", F.col("at") + min_match - 1))
    )
    seeds_by_item = flagged_seeds.groupBy(
        "item", (F.col("size") * threshold - 1e-9).alias("needed")
    ).agg(
        F.size(F.array_distinct(F.flatten(common_positions))).alias("granted"),
        F.collect_list(F.when(F.col("common").isNull(), F.col("seed"))).alias("rare"),
        F.collect_list("seed").alias("all"),
    )
    probes = seeds_by_item.selectExpr(
        "item",
        "needed - if(granted < needed, granted, 0) AS needed",
        "explode(if(granted < needed, rare, all)) AS seed",
    )
    return materialize(
        probes.groupBy("item", "needed", "seed").agg(
            (F.count("*") * min_match).alias("reach")
        )
    )


def _tile_pairs(
    batches: Iterator[pa.RecordBatch], min_match: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for pattern, words, positions in zip(
            batch["pattern"], batch["words"], batch["places"]
        ):
            pattern, words, positions = (
                np.frombuffer(value.as_py(), "<u8")
                for value in (pattern, words, positions)
            )
            # Insert a zero sentinel, which is never a word hash, wherever the excerpt skips words.
            gaps = np.flatnonzero(np.diff(positions) > 1) + 1
            tiles, positions = greedy_tiles(
                pattern, np.insert(words, gaps, 0), min_match
            ), np.insert(positions, gaps, 0)
            spans = sorted(
                (tile.pattern_start, int(positions[tile.text_start]), tile.length)
                for tile in tiles
            )
            rows.append((len(pattern), sum(tile.length for tile in tiles), spans))
        keys = [batch[name] for name in ("doc_id", "text_hash", "item_id")]
        yield pa.record_batch([*keys, *map(list, zip(*rows))], schema=schema)


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, min_match: int = 4
) -> DataFrame:
    """Return document-item pairs whose ``coverage`` (fraction of item words in ``tiles``) is at least ``threshold``.

    Tiles are the longest non-overlapping common runs of at least ``min_match`` lowercased words, in any order. Seeds
    are n-grams of ``min_match`` words. A single scan reduces each document to the words covered by seeds that may occur
    in the benchmark. A join on seeds finds candidate pairs with enough overlap, and only those go through greedy string
    tiling. Neither table is collected to the driver, and no document text is shuffled.

    Documents are keyed by ``doc_id`` and ``text_hash``, so ids may be null and duplicate rows are reported once.
    Items are deduplicated by text, keeping the minimum id. Texts that are null, empty or shorter than ``min_match``
    words never match; long texts are not truncated. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1 or min_match < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a match needs a word."
        )
    distinct_items = (
        select_id_and_text(benchmark, "item_id")
        .groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
    )
    extract_seeds = partial(_extract_item_seeds, min_match=min_match)
    item_seeds = distinct_items.mapInArrow(
        extract_seeds, "item_id long, pattern binary, seeds array<long>"
    )
    items = materialize(item_seeds.withColumn("item", F.monotonically_increasing_id()))

    seed_filter = docs.sparkSession.sparkContext.broadcast(_build_seed_filter(items))
    extract_excerpts = partial(
        _extract_candidate_excerpts, seed_filter=seed_filter, min_match=min_match
    )
    texts = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    raw_excerpts = texts.mapInArrow(
        extract_excerpts,
        "doc_id long, text_hash long, seeds array<long>, words binary, places binary",
    )
    excerpts = materialize(
        raw_excerpts.withColumn("excerpt", F.monotonically_increasing_id())
    )

    excerpt_seeds = excerpts.select(
        "excerpt", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    seeds_by_pair = skew_join(
        excerpt_seeds, _select_probe_seeds(items, threshold, min_match), ["seed"]
    ).groupBy("excerpt", "item", "needed")
    eligible_pairs = seeds_by_pair.agg(F.sum("reach").alias("reach")).where(
        "reach >= needed"
    )
    candidates = materialize(eligible_pairs.select("excerpt", "item"))
    pairs = skew_join(candidates, items.drop("seeds"), ["item"]).join(
        excerpts.drop("seeds"), "excerpt"
    )
    compute_tiles = partial(
        _tile_pairs,
        min_match=min_match,
        schema=to_arrow_schema(StructType.fromDDL(OVERLAPS_SCHEMA)),
    )
    overlaps = pairs.mapInArrow(compute_tiles, OVERLAPS_SCHEMA).withColumn(
        "coverage", F.col("covered_words") / F.col("item_words")
    )
    return materialize(overlaps.where(F.col("coverage") >= threshold).distinct())


def _with_max_overlap(df: DataFrame, overlaps: DataFrame) -> DataFrame:
    max_overlap = F.min(
        F.struct((-F.col("coverage")).alias("lack"), "item_id", "coverage")
    )
    overlaps_by_doc = overlaps.groupBy(
        F.struct("doc_id", "text_hash").alias("document")
    )
    overlap_stats = materialize(
        overlaps_by_doc.agg(F.count("*").alias("items"), max_overlap.alias("worst"))
    )
    return skew_join(df, overlap_stats, ["document"], "left")


def _document_key() -> Column:
    key_columns = F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(
        sanitized_text()
    ).alias("text_hash")
    return F.struct(*key_columns).alias("document")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, min_match: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and ``n_items`` matched by :func:`find_benchmark_overlaps`.

    ``item_id`` and ``coverage`` describe the highest-coverage item (lowest id on ties), or are null and 0 if unmatched.
    """
    overlaps = find_benchmark_overlaps(docs, benchmark, threshold, min_match)
    return _with_max_overlap(docs.select(_document_key()), overlaps).selectExpr(
        "document.doc_id",
        "items IS NOT NULL AS contaminated",
        "nvl(items, 0) AS n_items",
        "worst.item_id",
        "nvl(worst.coverage, 0D) AS coverage",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, min_match: int = 4
) -> DataFrame:
    """Drop rows matched by :func:`find_benchmark_overlaps`, preserving all input columns regardless of their names."""
    overlaps = find_benchmark_overlaps(docs, benchmark, threshold, min_match)
    annotated_docs = _with_max_overlap(
        docs.select(pack_record(docs), _document_key()), overlaps
    )
    return unpack_record(annotated_docs.where("items IS NULL"), {})
