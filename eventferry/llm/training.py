"""Shared classifier utilities: the 20% holdout split, bounded training samples and the sigmoid function."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from eventferry.llm.tasks import plain_text
from eventferry.scratch import materialize, scratch_scope


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 20% evaluation split. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class Examples:
    """Full texts with binary labels. The sample weights have mean 1 and restore the original class proportions."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, texts: list[str] | pa.Array, labels: list[int] | np.ndarray
    ) -> "Examples":
        return cls(
            pa.array(texts, pa.string()),
            np.asarray(labels, np.int64),
            np.ones(len(labels)),
        )

    def __len__(self) -> int:
        return len(self.labels)


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    *,
    max_per_label: int = 5_000,
    max_bytes: int = 24 << 20,
) -> Examples:
    """Draw a deterministic stratified sample of ``doc_id, text`` rows whose ``label_col`` in ``labels`` is 0 or 1.

    At most ``max_per_label`` ids per label and ``max_bytes`` of text are collected to the driver; texts are
    never truncated. The ids are sampled first and broadcast, so the corpus is scanned once without a shuffle.
    Null ids and labels are ignored, rows are deduplicated, and an id with both labels gets label 1.
    """
    valid_labels_df = labels.filter(
        col("doc_id").isNotNull() & col(label_col).cast("int").isin(0, 1)
    )
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max(col(label_col).cast("int")).alias("label")
    )
    with scratch_scope():
        hashed_df = materialize(doc_labels_df.withColumn("draw", xxhash64("doc_id")))
        label_counts = dict(hashed_df.groupBy("label").count().collect())
        negatives_df, positives_df = (
            hashed_df.filter(col("label") == value).orderBy("draw").limit(max_per_label)
            for value in (0, 1)
        )
        selected_df = docs.select("doc_id", "text").join(
            broadcast(negatives_df.union(positives_df)), "doc_id"
        )
        texts_df = selected_df.groupBy("draw", "label").agg(
            F.min(plain_text()).alias("text")
        )
        sample_df = materialize(
            texts_df.withColumn("size", octet_length("text")).filter(
                col("size") <= max_bytes
            )
        )
        sizes = sample_df.select("draw", "size").toArrow().sort_by("draw")
        n_samples = int(
            np.searchsorted(
                np.cumsum(sizes["size"].to_numpy(), dtype=np.int64), max_bytes, "right"
            )
        )
        if not n_samples:
            return Examples.of([], [])
        rows = (
            sample_df.filter(col("draw") <= sizes["draw"][n_samples - 1].as_py())
            .toArrow()
            .sort_by("draw")
        )
    targets = rows["label"].to_numpy().astype(np.int64)
    weights = (
        np.array([label_counts.get(0, 0), label_counts.get(1, 0)])
        / np.bincount(targets, minlength=2).clip(1)
    )[targets]
    return Examples(rows["text"].combine_chunks(), targets, weights / weights.mean())
