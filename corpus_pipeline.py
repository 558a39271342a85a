"""Five-stage pipeline from raw documents to packed training data. Each stage's output is written to Parquet.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the last
preserve their input columns, regardless of column names. Every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from seasonloom.cli import configure_job_parser, run_job
from seasonloom.functions.columns import quoted
from seasonloom.llm.decontamination import find_contamination
from seasonloom.llm.jobs import held_out, read_corpus_table
from seasonloom.llm.language import UNDETERMINED, fit_language_model, identify_languages
from seasonloom.llm.line_dedup import dedup_lines
from seasonloom.llm.packing import tokenize_and_split, assign_sequences
from seasonloom.llm.simhash import drop_near_duplicates
from seasonloom.runtime import stage_to_parquet

MIN_LANGUAGE_SCORE = 0.5


def _wrap_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select id, text and a struct of all non-text columns, so operator outputs cannot overwrite input columns."""
    return docs.select(
        "doc_id",
        "text",
        struct(*map(quoted, docs.drop("text").columns)).alias("others"),
    )


def _unwrap_passthrough_columns(
    wrapped_df: DataFrame, original_df: DataFrame
) -> DataFrame:
    return wrapped_df.select("text", "others.*").select(
        *map(quoted, original_df.columns)
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has a top language probability below 0.5.

    The model is fitted on the labels in ``docs``; a null label only excludes the row from training. If there
    are no labels, the result is empty. Duplicate rows are either all kept or all dropped.
    """
    predictions_df = identify_languages(
        _wrap_passthrough_columns(docs), fit_language_model(docs.filter(~held_out()))
    )
    is_known_language = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return _unwrap_passthrough_columns(predictions_df.filter(is_known_language), docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the document with the smallest id; update ``n_chars``.

    No rows are dropped, even duplicates or rows with a null id or no remaining lines. Null text becomes empty.
    """
    return _unwrap_passthrough_columns(
        dedup_lines(_wrap_passthrough_columns(docs)), docs
    ).withColumn("n_chars", length("text").cast("long"))


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of documents linked by a SimHash Hamming distance <= 2.

    Duplicate rows belong to the same cluster. All texts that are null or have no words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any item in the ``benchmark`` table. Null texts are kept."""
    flagged_df = find_contamination(
        _wrap_passthrough_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_passthrough_columns(flagged_df.filter(~col("contaminated")), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a sequence.

    Every row is packed; null text yields only the end token. ``packing.assemble_sequences`` concatenates the chunks.
    """
    chunks_df = tokenize_and_split(docs).withColumn("ids_crc32", crc32("ids"))
    columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
    return assign_sequences(chunks_df).select(*columns)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", keep_one_near_duplicate),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's ``documents``. Their tables go to ``spark.checkpoint.dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = stage_to_parquet(stage_fn(spark, docs, sf_dir), stage_name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser()
    configure_job_parser(parser, run)
    run_job(parser.parse_args())
