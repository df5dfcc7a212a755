"""Pipeline stages that filter or clean documents with the operators and return exactly the input columns."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when

from eventferry.llm.census import text_key
from eventferry.llm.decontamination import MatchConfig, find_contamination
from eventferry.llm.jaccard import similarity_groups
from eventferry.llm.quality import QualityModel, score_quality
from eventferry.llm.repeats import remove_repeats


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep the rows whose text has a quality score of at least ``threshold``."""
    return _transform_with_aliased_columns(
        docs,
        lambda df: score_quality(df, model, threshold).filter(col("predicted") == 1),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each similarity group, and deduplicate rows with the same id and text.

    Rows with no words or a null id belong to no group and are not dropped as near-duplicates.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        duplicates_df = similarity_groups(df, width, threshold).filter(
            col("doc_id") != col("component_id")
        )
        row_number = F.row_number().over(
            Window.partitionBy("doc_id", text_key()).orderBy("doc_id")
        )
        return (
            df.join(duplicates_df, "doc_id", "left_anti")
            .withColumn("place", row_number)
            .filter(col("place") == 1)
        )

    return _transform_with_aliased_columns(docs, deduplicate)


def keep_first_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """Remove passages that occur in earlier documents, and drop rows that lose all their words.

    If an ``n_chars`` column exists, it is recomputed for rows whose text changed.
    """

    def deduplicate_passages(df: DataFrame) -> DataFrame:
        is_modified = col("n_removed") > 0
        deduplicated_df = remove_repeats(df, width).filter(
            ~is_modified | (col("n_removed") < col("n_words"))
        )
        if "n_chars" not in docs.columns:
            return deduplicated_df
        n_chars_alias = _column_alias(docs.columns.index("n_chars"))
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        return deduplicated_df.withColumn(
            n_chars_alias, when(is_modified, n_chars).otherwise(col(n_chars_alias))
        )

    return _transform_with_aliased_columns(docs, deduplicate_passages)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, match_config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows whose text contains benchmark content."""
    return _transform_with_aliased_columns(
        docs,
        lambda df: find_contamination(df, benchmark, match_config).filter(
            ~col("contaminated")
        ),
    )


def _transform_with_aliased_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` with all columns except ``doc_id`` and ``text`` aliased to avoid clashing with operator output."""
    aliases = [
        name if name in ("doc_id", "text") else _column_alias(index)
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def _column_alias(index: int) -> str:
    return f"column_{index}"
