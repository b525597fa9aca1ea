"""Build a training mix from raw documents in five stages, each consuming the full output of the previous one.

Every stage accepts any documents DataFrame: empty input gives empty output, texts are processed in full
regardless of length, and extra columns pass through unchanged regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse.llm.common.documents import has_words, read_table
from cardhouse.llm.decontamination import decontaminate
from cardhouse.llm.jaccard_join import drop_near_duplicates
from cardhouse.llm.language_id import keep_languages, train_language_model
from cardhouse.llm.line_dedup import dedup_lines
from cardhouse.llm.mixing import mix_sources
from cardhouse.llm.queries import TRAINING_MIX
from cardhouse.runtime.scratch import IterationCheckpoint


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match no corpus language: the text is null, has no letters or cannot be classified.

    The model is trained on the available `lang` labels. A null label does not cause a document to be dropped.
    """
    return keep_languages(docs, train_language_model(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by at least three documents from all but the last of them, and recompute `n_chars`.

    A document is dropped only if removing lines leaves it with no words. Null texts are kept as empty strings.
    """
    deduped_df = dedup_lines(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("others"))
    )
    filtered_df = deduped_df.where((F.col("n_dropped") == 0) | has_words(F.col("text")))
    result_df = filtered_df.select("others.*", "text").withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return result_df.select(*(f"`{name}`" for name in docs.columns))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles.

    Identical rows are deduplicated. Documents with no words are not clustered and are all kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`. Null texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row each time a document is sampled into the training mix. Documents with no words are excluded.

    The added `epoch` column distinguishes the copies and overwrites any existing column of that name.
    """
    return mix_sources(docs, TRAINING_MIX)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, checkpointing each to Parquet in the session's shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.advance(stage(spark, docs, sf_dir))
    return docs
