"""Queries that run each operator on a data directory's full ``documents`` table and return one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.bpe import BytePairCodec, encode_texts
from tallyloom.llm.byte_network import ByteNetwork
from tallyloom.llm.chunks import read_tokenizer
from tallyloom.llm.cross_entropy import cross_entropy_difference
from tallyloom.llm.decontamination import flag_contamination
from tallyloom.llm.licences import scan_licences
from tallyloom.llm.near_duplicates import near_duplicate_classes
from tallyloom.llm.quality_classifier import fit_quality_model, quality_score
from tallyloom.llm.quality_rules import evaluate_quality
from tallyloom.llm.sharding import write_shards
from tallyloom.llm.tables import read_corpus_table
from tallyloom.llm.token_files import read_token_files, write_token_files
from tallyloom.runtime import new_scratch_path

SHARDS = 24
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    num_shards: int = SHARDS,
) -> DataFrame:
    """Write the documents as shuffled shards with balanced row counts and return each document's shard and slot.

    ``size`` is the text size in bytes plus 8 for the id. Sharding is by row count, so ``grown_shard`` is always null.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return write_shards(
        docs, output or new_scratch_path(spark, "shards"), num_shards
    ).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the outlier filter for its language and source."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences each document mentions (``base_labels``) and those it mentions or quotes (``labels``)."""
    return scan_licences(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, and flag the one to keep in each cluster."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return its token count and hashes of the token ids and decoded text."""
    codec = BytePairCodec(read_tokenizer(WORD_TOKENIZER, tokenizer_dir))
    return encode_texts(
        read_corpus_table(spark, data_dir, "documents"), codec, with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and report which item matched."""
    return flag_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as range-coded token files, read them back and return each document's offset and checksum."""
    path = output or new_scratch_path(spark, "tokens")
    tokenizer = read_tokenizer(BYTE_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), path, tokenizer, EOS_TOKEN_ID
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def is_held_out() -> Column:
    """Return a predicate matching the third of the documents held out for evaluating the quality model."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def fit_corpus_quality_model(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Train the quality model on a data directory's labels, excluding the held-out set."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    score = quality_score(fit_corpus_quality_model(spark, data_dir)).alias("score")
    scored = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cross-entropy under a model of high-quality documents minus that under a corpus model."""
    positive_labels = read_corpus_table(spark, data_dir, "labels").filter("quality = 1")
    return cross_entropy_difference(
        read_corpus_table(spark, data_dir, "documents"), positive_labels
    )
