"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ditchbook.llm import language_id, pii, quality_rules, queries, simhash
from ditchbook.llm.columns import unique_column_name
from ditchbook.sources.scratch import materialize, release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the corpus labels and drop documents that match no language."""
    return language_id.drop_unidentified(docs, language_id.fit_language_model(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return quality_rules.drop_failing(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and update ``n_chars`` where masking changes the text length."""
    original_length_col = unique_column_name(docs, "length")
    masked_df = pii.mask_personal_data(
        docs.withColumn(original_length_col, F.length("text"))
    )
    updated_length = F.when(
        F.length("text") != F.col(original_length_col), F.length("text").cast("long")
    )
    return masked_df.withColumn("n_chars", F.coalesce(updated_length, "n_chars")).drop(
        original_length_col
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning one row per chunk with its token ids."""
    return queries.pack_for_training(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_index:
            release(previous_docs)
    return docs
