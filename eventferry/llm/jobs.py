"""Jobs that run each operator on a corpus directory of ``documents``, ``labels``, ``benchmark`` and ``pages`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from eventferry.llm.decontamination import find_contamination
from eventferry.llm.fertility import (
    PieceVocabulary,
    RankVocabulary,
    fit_bands,
    apply_fertility_checks,
    measure_texts,
)
from eventferry.llm.html_text import extract_text
from eventferry.llm.jaccard import similarity_groups
from eventferry.llm.pieces import PieceCodec, encode_pieces, read_vocabulary_file
from eventferry.llm.quality import QualityModel, fit_quality, score_quality
from eventferry.llm.repeats import remove_repeats
from eventferry.llm.toxicity import (
    ToxicityModel,
    fit_toxicity,
    label_sentences,
    score_toxicity,
)
from eventferry.llm.training import Examples, is_held_out, sample_examples
from eventferry.llm.warc import Archive
from eventferry.scratch import materialize, scratch_folder
from eventferry.sources.datasets import read_dataset, read_datasets

PIECE_MODEL = "piece_bpe_32k.model"
RANK_MODEL = "byte_bpe_multi_50k.tiktoken"


def training_examples(spark: SparkSession, data_dir: str, label: str) -> Examples:
    """Return a bounded sample of labelled documents, excluding the holdout set."""
    documents, labels = read_datasets(spark, data_dir, "documents", "labels")
    return sample_examples(documents, labels.filter(~is_held_out()), label)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    return fit_quality(training_examples(spark, data_dir, "quality"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    return fit_toxicity(label_sentences(training_examples(spark, data_dir, "toxic")))


def piece_codec() -> PieceCodec:
    return PieceCodec(read_vocabulary_file(PIECE_MODEL))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those held out from training."""
    scored = score_toxicity(
        read_dataset(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "worst_term"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and flag those held out from training."""
    scored = score_quality(
        read_dataset(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in scratch storage and read back the record metadata."""
    archive = Archive(spark, scratch_folder(spark).path)
    archive.write(read_dataset(spark, data_dir, "pages"))
    return archive.read().select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_text(read_dataset(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode to the original text."""
    encoded = encode_pieces(
        read_dataset(spark, data_dir, "documents"), piece_codec(), verify=True
    )
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a digest of the matched item ids."""
    contamination = find_contamination(
        *read_datasets(spark, data_dir, "documents", "benchmark")
    )
    item_ids_csv = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(item_ids_csv, 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def fertility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts and tokenizer fertility, checked against bands fitted on the whole corpus."""
    vocabularies = [
        PieceVocabulary("pieces", read_vocabulary_file(PIECE_MODEL)),
        RankVocabulary("ranks", read_vocabulary_file(RANK_MODEL)),
    ]
    documents = read_dataset(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    metrics = materialize(measure_texts(documents, vocabularies).drop("text"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    metric_cols = [
        col("fertility")[name].alias(name)
        for vocabulary in vocabularies
        for name in vocabulary.measures
    ]
    out_of_band = array_join("out_of_band", ",").alias("out_of_band")
    checked = apply_fertility_checks(metrics, fit_bands(metrics))
    return checked.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "script",
        out_of_band,
        *metric_cols
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per document how many words are removed as repeats of earlier documents, with a digest of the rest."""
    deduped = remove_repeats(read_dataset(spark, data_dir, "documents"), width=13)
    normalized = regexp_replace(
        coalesce("text", lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*| [\x20\x09-\x0D]+", " "
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized), 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    return similarity_groups(
        read_dataset(spark, data_dir, "documents"), width=3, threshold=0.9
    )
