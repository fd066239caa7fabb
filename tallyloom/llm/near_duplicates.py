"""Cluster near-duplicates by weighted MinHash over TF-IDF shingles, verified by weighted Jaccard similarity."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import alias_columns
from tallyloom.functions.draws import DEFAULT_SEED
from tallyloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    mix_hash64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    split_text_batches,
)
from tallyloom.llm.components import connected_components
from tallyloom.llm.slabs import SLAB_BYTES, KeyIndex, HashBuckets
from tallyloom.llm.tables import (
    pack_record,
    unpack_record,
    select_id_and_text,
    tie_break_key,
    sanitized_text,
)
from tallyloom.llm.weighted_sampling import WeightedMinHashSampler, find_spanning_edges
from tallyloom.llm.words import WordHashes, hash_unicode_words, window_hashes
from tallyloom.operators.joins import SkewedKeys, skew_join
from tallyloom.operators.ranking import top_k_per_group
from tallyloom.runtime import materialize

VECTORS_SCHEMA = (
    "node long, size long, features binary, weights binary, bands array<long>"
)
# Floating-point sums depend on summation order; a similarity exactly at the threshold must still match.
ROUNDING_TOLERANCE = 1e-12
ROW_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and locality-sensitive hashing (LSH) parameters.

    With 25 bands of 5 samples, a pair at the threshold is missed with probability 1 in 20,000. ``slab_bytes`` and
    ``strip_shingles`` bound per-task memory and never change the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_samples: int = 5
    seed: int = DEFAULT_SEED
    slab_bytes: int = SLAB_BYTES
    strip_shingles: int = 100_000


def _deduplicate_texts(rows: pa.RecordBatch) -> pa.RecordBatch:
    order = pc.sort_indices(
        rows, [("fingerprint", "ascending"), ("doc_id", "ascending")]
    )
    fingerprint_ranks = pc.rank(
        rows["fingerprint"].take(order), tiebreaker="dense"
    ).to_numpy()
    return rows.take(order.take(run_offsets(fingerprint_ranks)[:-1]))


def _tokenize_distinct_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate and tokenize each batch before the shuffle, so a heavily duplicated text cannot skew its bucket."""
    for batch in split_text_batches(map(_deduplicate_texts, batches)):
        words = hash_unicode_words(batch["text"])
        yield batch.drop_columns("text").append_column(
            "words", to_binary_array(words.hashes.astype("<u4"), words.offsets)
        )


def _build_postings(
    slab: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a bucket's distinct text ids and its postings (shingle, text index, term frequency), sorted by shingle."""
    data, offsets = flatten_bytes(slab["words"])
    word_counts = np.diff(offsets) // 4
    padded_offsets = lengths_to_offsets(
        np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    )
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = mix_hash64(
        data.view("<u4").astype(np.uint64)
    )
    shingles, _ = window_hashes(WordHashes(padded, padded_offsets), width)
    order = KeyIndex(shingles.hashes).order
    shingle = shingles.hashes[order]
    text_idx = offsets_to_parent_indices(shingles.offsets)[order]
    runs = run_offsets(shingle, text_idx)
    return (
        slab["doc_id"].to_numpy(),
        shingle[runs[:-1]],
        text_idx[runs[:-1]],
        np.diff(runs),
    )


def _document_frequencies(slab: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    _, shingle, _, _ = _build_postings(slab, width)
    runs = run_offsets(shingle)
    return shingle[runs[:-1]], np.diff(runs)


def _relative_idf(
    idf: np.ndarray, text_idx: np.ndarray, term_freq: np.ndarray, body_fraction: float
) -> np.ndarray:
    """Divide each shingle's IDF by the mean IDF of its text's body (the most common ``body_fraction``), capped at 1.

    Each additional near-duplicate lowers the IDF of the body, while edits keep the maximum IDF. Without the cap the
    edits would outweigh the body, and recall would drop as a cluster grows.
    """
    unique_idfs, idf_rank = np.unique(idf, return_inverse=True)
    order = np.argsort(text_idx.astype(np.int64) * len(unique_idfs) + idf_rank)
    sorted_text_idx = text_idx[order]
    counts = term_freq[order]
    lengths = np.bincount(text_idx, term_freq)
    preceding_counts = (
        counts.cumsum() - counts - (lengths.cumsum() - lengths)[sorted_text_idx]
    )
    body_counts = np.clip(
        body_fraction * lengths[sorted_text_idx] - preceding_counts, 0, counts
    )
    body_idf_sum = np.bincount(sorted_text_idx, body_counts * idf[order])[text_idx]
    return np.divide(
        idf * body_fraction * lengths[text_idx],
        body_idf_sum,
        out=np.ones(len(text_idx)),
        where=body_idf_sum > 0,
    ).clip(max=1)


def _build_lsh_vectors(
    slab: pa.Table, totals: np.ndarray, corpus_texts: int, near: SimilaritySettings
) -> pa.Table:
    """Build TF-IDF vectors and LSH band keys for texts that could have a near-duplicate.

    Shingles unique to one text never contribute to an intersection, so they are summed into a single feature without
    changing any similarity. Texts with too much unique weight to reach the threshold are pruned.
    """
    ids, shingle, text_idx, term_freq = _build_postings(slab, near.shingle_words)
    doc_freq = np.repeat(totals[:, 0], np.diff(run_offsets(shingle)))
    idf = 1 + np.log((1 + corpus_texts) / (1 + doc_freq))
    tf_idf = term_freq * _relative_idf(idf, text_idx, term_freq, near.threshold)
    total_weight = np.bincount(text_idx, tf_idf, len(ids))
    unique_weight = np.bincount(text_idx, tf_idf * (doc_freq == 1), len(ids))
    candidates = np.flatnonzero(
        (doc_freq > 1)
        & (
            total_weight - unique_weight
            >= (near.threshold - ROUNDING_TOLERANCE) * total_weight
        )[text_idx]
    )
    candidates = candidates[np.argsort(text_idx[candidates], kind="stable")]

    rows = []
    sampler = (
        WeightedMinHashSampler(near.bands * near.band_samples, near.seed)
        if len(candidates)
        else None
    )
    for start, stop in pairwise(run_offsets(text_idx[candidates])):
        row_idx = text_idx[candidates[start]]
        features = shingle[candidates[start:stop]]
        weights = tf_idf[candidates[start:stop]]
        if unique_weight[row_idx]:
            features = np.append(features, mix_hash64(~ids[[row_idx]].view(np.uint64)))
            weights = np.append(weights, unique_weight[row_idx])
        bands = sampler.band_keys(features, weights, near.bands)
        rows.append(
            (ids[row_idx], len(features), features.tobytes(), weights.tobytes(), bands)
        )
    field_types = {
        "node": pa.int64(),
        "size": pa.int64(),
        "features": pa.binary(),
        "weights": pa.binary(),
    }
    return pa.Table.from_struct_array(
        pa.array(rows, pa.struct(field_types | {"bands": pa.list_(pa.int64())}))
    )


def _verify_block_pairs(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members, edges = batch["members"].flatten(), []
        nodes, labels, sides = (
            members.field(name).to_numpy() for name in ("node", "label", "side")
        )
        (features, offsets), (weights, _) = (
            flatten_bytes(members.field(name)) for name in ("features", "weights")
        )
        for start, stop in pairwise(
            lengths_to_offsets(pc.list_value_length(batch["members"]).to_numpy())
        ):
            byte_range = slice(offsets[start], offsets[stop])
            split = np.count_nonzero(sides[start:stop] == 0)
            vectors = (
                features[byte_range].view("<u8"),
                weights[byte_range].view("<f8"),
                (offsets[start : stop + 1] - byte_range.start) // 8,
            )
            for src, dst in find_spanning_edges(
                *vectors, labels[start:stop], split, threshold - ROUNDING_TOLERANCE
            ):
                edges.append((nodes[start + src], nodes[start + dst]))
        yield pa.RecordBatch.from_struct_array(
            pa.array(edges, pa.struct({"one": pa.int64(), "other": pa.int64()}))
        )


def _find_verified_edges(
    members: DataFrame, vectors: DataFrame, near: SimilaritySettings
) -> DataFrame:
    """Return edges that connect all similar texts in a ``group`` that do not yet share a ``label``.

    Each group is split into blocks (``strip``) of bounded size, and a task compares two blocks at a time. The group's
    largest label gets dedicated blocks, which need not be compared with each other, so a group dominated by one cluster
    takes linear work. Each task emits only a spanning forest of its similar pairs.
    """
    members = materialize(members)
    label_sizes = members.groupBy("group", "label").agg(F.sum("size").alias("size"))
    layouts = label_sizes.groupBy("group").agg(
        F.count("*").alias("labels"),
        F.max(F.struct("size", "label"))["label"].alias("heaviest"),
        F.ceil((F.sum("size") - F.max("size")) / near.strip_shingles).alias("mixed"),
        F.ceil(F.max("size") / near.strip_shingles).alias("pure"),
        (F.sum("size") <= near.strip_shingles).alias("fits"),
    )
    node_hash = "xxhash64(node)"
    block_id = f"CASE WHEN fits THEN 0 WHEN label = heaviest THEN mixed + pmod({node_hash}, pure) ELSE pmod({node_hash}, mixed) END"
    num_pairings = (
        "CASE WHEN fits THEN 1 WHEN label = heaviest THEN mixed ELSE mixed + pure END"
    )
    assignments = (
        skew_join(members, materialize(layouts.filter("labels > 1")), ["group"])
        .selectExpr(
            "*",
            f"{block_id} AS strip",
            f"explode(sequence(0L, {num_pairings} - 1)) AS partner",
        )
        .filter("fits OR labels > 2 OR greatest(strip, partner) >= mixed")
    )
    pair_key = "struct(group, least(strip, partner) AS low, greatest(strip, partner) AS high) AS tile"
    with_vectors = skew_join(
        assignments.selectExpr(
            pair_key, "int(strip > partner) AS side", "node", "label"
        ),
        vectors,
        ["node"],
    )
    member = F.struct("side", "node", "label", "features", "weights")
    block_pairs = (
        with_vectors.repartition("tile")
        .groupBy("tile")
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
    )
    return block_pairs.select("members").mapInArrow(
        partial(_verify_block_pairs, threshold=near.threshold), "one long, other long"
    )


def _build_star_groups(candidates: DataFrame, near: SimilaritySettings) -> DataFrame:
    """Group each LSH bucket's first text with its other texts. Large groups are salted to keep the cost linear."""
    star_edges = materialize(candidates.drop("group").distinct())
    salt_counts = star_edges.groupBy("first").agg(
        F.ceil(2 * F.sum("size") / near.strip_shingles).alias("pieces")
    )
    group_key = "xxhash64(first, pmod(xxhash64(first, node), nvl(pieces, 1))) AS group"
    endpoints = (
        "inline(array(struct(node, size), struct(first AS node, first_size AS size)))"
    )
    with_salt_counts = skew_join(
        star_edges, salt_counts.filter("pieces > 1"), ["first"], "left"
    )
    return (
        with_salt_counts.selectExpr(group_key, endpoints)
        .distinct()
        .withColumn("label", F.col("node"))
    )


def _cluster_similar_texts(vectors: DataFrame, near: SimilaritySettings) -> DataFrame:
    """Compute the connected components of similar texts that share an LSH band.

    The first pass compares each text with the first in its bucket, which resolves pairs and most large clusters. The
    second pass compares the remaining bucket members that are still in different components, so no edge is missed.
    """
    weights = vectors.select("node", "features", "weights")
    buckets = vectors.select("node", "size", F.explode("bands").alias("group"))
    representatives = buckets.groupBy("group").agg(
        F.min("node").alias("first"), F.min_by("size", "node").alias("first_size")
    )
    candidates = materialize(
        skew_join(buckets, representatives.hint("merge"), ["group"]).filter(
            "node != first"
        )
    )

    star_groups = _build_star_groups(candidates, near)
    components = connected_components(_find_verified_edges(star_groups, weights, near))

    labelled = skew_join(candidates, components, ["node"], "left").withColumn(
        "label", F.coalesce("component", "node")
    )
    new_edges = materialize(
        _find_verified_edges(labelled.select(star_groups.columns), weights, near)
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges))
    )


def _assign_class_ids(docs: DataFrame, near: SimilaritySettings) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``class_id`` for each row."""
    texts = select_id_and_text(docs).select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("fingerprint"), "text"
    )
    metadata_cols = {"size": F.octet_length("text"), "text_hash": F.xxhash64("text")}
    rows = materialize(texts.withColumns(metadata_cols).drop("text"))
    by_text = rows.filter("doc_id IS NOT NULL").groupBy("fingerprint")
    distinct = materialize(
        by_text.agg(
            *alias_columns(
                {"node": F.min("doc_id"), "size": F.max("size"), "n": F.count("*")}
            )
        )
    )
    corpus_texts, total_bytes = distinct.agg(F.count("*"), F.sum("size")).first()

    words = texts.filter("doc_id IS NOT NULL").mapInArrow(
        _tokenize_distinct_texts, "doc_id long, fingerprint binary, words binary"
    )
    buckets = HashBuckets(
        words,
        F.col("fingerprint"),
        total_bytes or 0,
        near.slab_bytes,
        distinct_by="fingerprint",
    )
    doc_freqs = buckets.count(partial(_document_frequencies, width=near.shingle_words))
    vectors = buckets.apply(
        partial(_build_lsh_vectors, corpus_texts=corpus_texts, near=near),
        VECTORS_SCHEMA,
        doc_freqs,
    )
    components = _cluster_similar_texts(materialize(vectors), near)

    with_canonical_ids = skew_join(
        rows,
        distinct.filter("n > 1").select("fingerprint", "node"),
        ["fingerprint"],
        "left",
    )
    nodes = materialize(
        with_canonical_ids.selectExpr(
            *ROW_KEY, "nvl2(doc_id, nvl(node, doc_id), NULL) AS node"
        )
    )
    return skew_join(nodes, components, ["node"], "left").selectExpr(
        *ROW_KEY, "nvl(component, node) AS class_id"
    )


def near_duplicate_classes(
    docs: DataFrame, near: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the minimum id in its cluster) and ``kept`` (true for that id).

    A cluster contains texts that are identical or connected by similar pairs. Shingles are lower-case word n-grams,
    weighted by term frequency times the IDF 1 + ln((1 + texts) / (1 + document frequency)), over all distinct texts.
    The IDF is divided by its mean over the most common ``threshold`` fraction of the text, and capped at 1. Boilerplate
    therefore weighs less than a text's own content, and an edit never weighs more, however many copies the text has.
    LSH bands of consistent weighted samples generate candidate pairs; each edge is then verified.

    Null text is treated as empty. A text shorter than a shingle forms one shingle, and one without words is clustered
    only with its exact duplicates. Long texts are not truncated. A text is identified by its minimum id, so texts with
    the same minimum id share a cluster. A row with a null id cannot appear in an edge, so it is kept with no cluster.
    Duplicate rows each get their cluster id, other columns are ignored, and empty input produces empty output.
    """
    return _assign_class_ids(docs, near).selectExpr(
        "doc_id", "class_id", "doc_id <=> class_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, near: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_classes` keeps, preserving all columns regardless of name.

    Rows with the same id and text are deduplicated. Only those rows are ranked, first within their input partition, so
    even heavy duplication cannot overload a task.
    """
    kept_keys = materialize(
        _assign_class_ids(docs, near)
        .filter("doc_id = class_id")
        .groupBy(ROW_KEY)
        .count()
    )
    rows = docs.select(
        pack_record(docs),
        F.col("doc_id").cast("long"),
        F.xxhash64(sanitized_text()).alias("text_hash"),
    )
    filter_by_keys = partial(
        skew_join,
        rows,
        on=ROW_KEY,
        how="left_semi",
        hot=SkewedKeys(rows.select("doc_id")),
    )
    unique_rows = filter_by_keys(kept_keys.filter("count = 1"))
    duplicate_rows = filter_by_keys(
        materialize(kept_keys.filter("count > 1"))
    ).withColumn("tie", tie_break_key(docs))
    deduplicated = top_k_per_group(duplicate_rows, ROW_KEY, ["tie"], 1).select(
        unique_rows.columns
    )
    return unpack_record(unique_rows.union(deduplicated), {}).union(
        docs.filter("doc_id IS NULL")
    )
