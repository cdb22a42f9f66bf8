"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the documents,
labels and benchmark tables. All stages except the last preserve the schema of `docs`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from stopline.llm.decontamination import drop_contaminated
from stopline.llm.near_duplicates import drop_near_duplicates
from stopline.llm.packing import pack_pieces
from stopline.llm.quality_classifier import drop_low_quality
from stopline.llm.queries import (
    QUALITY_THRESHOLD,
    SEQUENCE_TOKENS,
    tokenize_with_checksums,
    read_documents,
    train_quality_model,
    table,
)
from stopline.llm.substring_dedup import deduplicate_substrings
from stopline.session import build_session
from stopline.sources.workspace import scratch_tables, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop low-quality documents.

    Null or blank text is scored by the model's bias alone. If there are no labels, all rows are
    kept.
    """
    model = train_quality_model(docs, table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, model, QUALITY_THRESHOLD)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% shared five-word shingles), keeping the smallest id per group.

    Rows with no words or a null id are always kept. Rows sharing an id are reduced to one.
    """
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages of 20 or more words and recompute n_chars.

    A document is dropped if all its words are removed. Null or blank text is left unchanged.
    """
    return deduplicate_substrings(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or a shorter item in full.

    Rows with no words are kept. If the benchmark is empty, all rows are kept.
    """
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a training sequence.

    Every row is packed; null or blank text yields only the end token.
    """
    return pack_pieces(tokenize_with_checksums(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output as Parquet."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with scratch_tables(spark, "corpus") as write_staging:
        for _, stage in filter_stages:
            docs = write_staging(stage(spark, docs, sf_dir))
        return write_table(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline on a directory of tables and write the packed chunks to a new directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output_path")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_path)


if __name__ == "__main__":
    main()
