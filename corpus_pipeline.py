"""Build a packing plan of training sequences from raw documents.

Each stage takes a Spark session, the previous stage's output and the input data directory. All stages except the last
preserve their input columns. See ``claimloom.llm`` for how nulls, duplicate rows and empty tables are handled.
"""

import argparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from claimloom.llm.decontamination import drop_contaminated
from claimloom.llm.documents import is_held_out
from claimloom.llm.jobs import CORPUS_SETTINGS
from claimloom.llm.language import filter_by_language_score, train_language_model
from claimloom.llm.lines import remove_similar_lines
from claimloom.llm.packing import pack_documents
from claimloom.llm.queries import read_corpus_table
from claimloom.llm.simhash import drop_near_duplicates
from claimloom.llm.tokens import with_token_counts
from claimloom.session import build_session
from claimloom.sources.files import FileSystem
from claimloom.sources.scratch import materialize, new_scratch_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters, have an ambiguous language, or match no language in the corpus."""
    return filter_by_language_score(
        docs, train_language_model(docs.filter(~is_held_out()))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and recompute ``n_chars`` for the modified documents."""
    metadata = struct("*").withField("text", lit("")).alias("row")
    deduplicated = remove_similar_lines(docs.select("doc_id", "text", metadata))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(size("removed_lines") > 0, length("text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return deduplicated.select(row.alias("row")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the words overlap benchmark passages, in the current or original text.

    Removing a line from the middle of a passage can hide the rest from matching, but a model could still learn from it.
    """
    return drop_contaminated(
        docs,
        read_corpus_table(spark, sf_dir, "benchmark"),
        read_corpus_table(spark, sf_dir),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens into training sequences, returning one row per document chunk."""
    return pack_documents(
        materialize(with_token_counts(docs.select("doc_id", "text")).drop("text"))
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("simhash_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on ``documents`` and return the packing plan.

    Each stage writes to ``<output_dir>/<name>``, by default in the shared scratch folder, and the next stage reads from
    there. The plan refers to the texts in the ``decontamination`` output.

    Output is written to a staging directory and renamed on completion. After an interruption, ``resume`` restarts from
    the first stage without output; the input tables must be unchanged. Without ``resume``, existing stage output
    raises ``FileExistsError``.
    """
    fs = FileSystem(spark)
    output_dir = output_dir or new_scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        output_path = f"{output_dir}/{name}"
        if not fs.exists(output_path):
            staging_path = f"{output_dir}/draft-{name}-{uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            fs.rename(staging_path, output_path)
            # Any downstream output from an earlier run is now stale and must not be reused.
            resume = False
        elif not resume:
            raise FileExistsError(f"{output_path} holds the result of an earlier run")
        docs = spark.read.parquet(output_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="the folder that gets one table per stage"
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that an earlier run has finished",
    )
    args = parser.parse_args()
    with build_session(settings=CORPUS_SETTINGS) as spark:
        run(spark, args.data, args.output, args.resume)


if __name__ == "__main__":
    main()
