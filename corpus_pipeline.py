"""Convert raw documents to token IDs: quality rules, quality classifier, deduplication, decontamination, encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing ``documents``, ``labels``
and ``benchmark``. Every stage except the last filters rows and preserves the input columns, regardless of their names.
Empty input produces empty output. See the operator docstrings for how nulls, long texts, ties and duplicates are
handled.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyloom.llm.bpe import BytePairCodec, encode_texts
from tallyloom.llm.chunks import read_tokenizer
from tallyloom.llm.decontamination import drop_contaminated
from tallyloom.llm.near_duplicates import drop_near_duplicates
from tallyloom.llm.quality_classifier import drop_low_quality
from tallyloom.llm.quality_rules import drop_outliers
from tallyloom.llm.queries import WORD_TOKENIZER, fit_corpus_quality_model
from tallyloom.llm.tables import read_corpus_table
from tallyloom.sources.store import open_run_store


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, as well as outliers within each language and source."""
    return drop_outliers(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop low-quality documents. The classifier is trained on the raw corpus, which still has negative examples."""
    return drop_low_quality(docs, fit_corpus_quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per cluster of exact and near duplicates. Rows with a null ID are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Nothing is dropped if the benchmark is empty."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document and return its ``doc_id``, token ``ids`` and ``decoded`` text."""
    return encode_texts(
        docs, BytePairCodec(read_tokenizer(WORD_TOKENIZER)), with_decoded=True
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``. Each stage reads the Parquet output of the previous stage.

    If ``output`` is the directory of an interrupted run, resume after the last completed stage.
    """
    store = open_run_store(spark, sf_dir, output, ["documents", "labels", "benchmark"])
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.read_or_write(name, partial(stage, spark, docs, sf_dir))
    return docs
