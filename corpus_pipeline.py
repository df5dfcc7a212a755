"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory that also holds the
labels and the benchmark. All stages but the last preserve the columns of ``docs``. Null text is treated
as empty; see each operator's docstring for how it handles null ids and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from eventferry.llm import stages
from eventferry.llm.jobs import piece_codec, quality_model
from eventferry.llm.pieces import encode_pieces
from eventferry.scratch import materialize
from eventferry.sources.datasets import read_dataset


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return stages.filter_by_quality_score(
        docs, quality_model(spark, sf_dir), threshold=0.3
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard threshold 0.8 on five-word shingles)."""
    return stages.drop_near_duplicates(docs, width=5, threshold=0.8)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 13-word sequence that appears in an earlier document."""
    return stages.keep_first_passages(docs, width=13)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word sequence with the benchmark in ``sf_dir``."""
    return stages.drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the original text)."""
    return encode_pieces(docs, piece_codec(), verify=True)


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_near_duplicates", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = read_dataset(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
