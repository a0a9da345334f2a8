"""Queries that run each operator with its production settings, given a Spark session and a data directory.

The directory contains ``documents.parquet`` (doc_id, text, lang, source) and, where needed, ``benchmark.parquet``
(item_id, text), ``labels.parquet`` (doc_id, quality) and ``conversations.parquet`` (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    format_string,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from claimloom.llm.classifier import train_quality_model, with_quality_scores
from claimloom.llm.collocations import mine_collocations
from claimloom.llm.conversations import repair_conversations, explode_repaired_turns
from claimloom.llm.decontamination import with_contamination
from claimloom.llm.documents import is_held_out, text_or_empty
from claimloom.llm.jaccard import with_jaccard_groups
from claimloom.llm.language import train_language_model, with_languages
from claimloom.llm.lines import remove_similar_lines
from claimloom.llm.outliers import apply_quality_rules, with_text_statistics
from claimloom.llm.packing import pack_documents
from claimloom.llm.repeats import remove_repeats
from claimloom.llm.secrets import BASE_RULES, scan_for_secrets
from claimloom.llm.simhash import with_near_duplicate_groups
from claimloom.llm.spans import total_length
from claimloom.llm.tokens import (
    longest_prefix_within,
    total_tokens,
    with_prefix_counts,
    with_token_counts,
)
from claimloom.sources.scratch import materialize, new_scratch_folder

TOKEN_LIMIT = 2048
MIN_QUALITY_SCORE = 0.7


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")


def _n_bytes() -> Column:
    return octet_length(text_or_empty()).cast("long").alias("n_bytes")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules for its language and source."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "lang", "source", "text")
    scored = apply_quality_rules(materialize(with_text_statistics(docs).drop("text")))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.round("distance", 3).alias("distance"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and hash the ids of the matching items."""
    flagged = with_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return flagged.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the lowest id in its near-duplicate group."""
    groups = with_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, plus the characters and tokens in its longest prefix within ``TOKEN_LIMIT``."""
    prefix_counts = col("prefix_tokens")
    with_counts = with_prefix_counts(_read_texts(spark, data_dir))
    return with_counts.withColumn(
        "fit_chars", longest_prefix_within(prefix_counts, TOKEN_LIMIT)
    ).select(
        "doc_id",
        _n_bytes(),
        total_tokens(prefix_counts).alias("n_tokens"),
        (total_tokens(prefix_counts) > TOKEN_LIMIT).alias("over_limit"),
        col("fit_chars").cast("long"),
        prefix_counts[col("fit_chars")].cast("long").alias("fit_tokens"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 100 or more bytes that duplicate earlier text, and hash the remaining bytes."""
    return remove_repeats(_read_texts(spark, data_dir)).select(
        "doc_id",
        _n_bytes(),
        total_length(col("removed_spans")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base-rule findings.

    If ``ledger_path`` is omitted, a new ledger is created and all documents are scanned.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets,
                lambda secret: concat_ws(
                    ":", secret["kind"], secret["start"], secret["end"]
                ),
            ),
            ",",
        )

    kinds = [rule.kind for rule in BASE_RULES]
    return scan_for_secrets(
        _read_texts(spark, data_dir), ledger_path or new_scratch_folder(spark, "ledger")
    ).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labeled documents that are not held out."""
    docs = _read_texts(spark, data_dir)
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return with_quality_scores(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines, returning each text and its comma-separated removed line numbers."""
    return remove_similar_lines(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        size("removed_lines").cast("long").alias("n_removed"),
        array_join(col("removed_lines").cast("array<string>"), ",").alias(
            "removed_lines"
        ),
        "text",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all documents that are not held out."""
    model = train_language_model(
        read_corpus_table(spark, data_dir).filter(~is_held_out())
    )
    predictions = with_languages(_read_texts(spark, data_dir), model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing plan for training sequences of 512 to 8,192 tokens, with one row per document piece."""
    return pack_documents(
        materialize(with_token_counts(_read_texts(spark, data_dir)).drop("text"))
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all conversation turns after applying the minimum-cost edits that make the roles alternate."""
    return explode_repaired_turns(
        repair_conversations(read_corpus_table(spark, data_dir, "conversations"))
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 4-word shingle count and the lowest id in its connected component at Jaccard >= 0.85."""
    groups = with_jaccard_groups(
        _read_texts(spark, data_dir), shingle_words=4, min_percent=85
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigrams and trigrams per language, ranked by association score."""
    return mine_collocations(read_corpus_table(spark, data_dir))
