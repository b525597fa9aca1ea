"""Report queries that run each corpus operator with production settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse.llm.common.documents import read_table
from cardhouse.llm.decontamination import find_leaks
from cardhouse.llm.exact_dedup import exact_duplicates
from cardhouse.llm.html_extraction import extract_main_text
from cardhouse.llm.jaccard_join import Similarity, near_duplicate_groups
from cardhouse.llm.language_id import identify_languages, train_language_model
from cardhouse.llm.line_dedup import dedup_lines
from cardhouse.llm.mixing import MixConfig, with_copies, word_count
from cardhouse.llm.pii import BASE_KINDS, Tagger, find_personal_data, planted_examples
from cardhouse.llm.substring_dedup import remove_repeats
from cardhouse.llm.toxicity import score_toxicity, train_toxicity_model

TRAINING_MIX = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of boilerplate lines dropped per document and the digest of the remaining text."""
    deduplicated = dedup_lines(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Report each web page's main text and the number of lines shared with neighbouring pages."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_shared"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is in duplicate substrings of 400+ bytes, and the digest of the rest."""
    return remove_repeats(
        read_table(spark, folder, "documents"), min_bytes=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and maximum similarity."""
    docs_with_leaks = find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return docs_with_leaks.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "coalesce(array_max(leaks.similarity), 0) AS similarity",
        "array_join(CAST(leaks.item_id AS array<string>), ',') AS items",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII in each document: counts and a digest of the pattern matches, plus all detected spans."""
    docs = read_table(spark, folder, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    return find_personal_data(docs, Tagger.train(planted_examples(docs))).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), Similarity(width=4, percent=85)
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = train_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, with its source's size and target."""
    mixed = with_copies(
        read_table(spark, folder, "documents"), TRAINING_MIX
    ).withColumn("size", word_count())
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of five folds from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    model = train_toxicity_model(
        docs, read_table(spark, folder, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `of`, equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
