"""Named queries that run each corpus operator on a directory of tables, with per-row results."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from stopline.llm.capture_index import index_captures
from stopline.llm.decontamination import find_contamination
from stopline.llm.language_model import score_documents
from stopline.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from stopline.llm.packing import pack_pieces
from stopline.llm.quality_classifier import QualityModel, classify, fit_classifier
from stopline.llm.quality_rules import (
    apply_quality_rules,
    build_quality_rules,
    compute_text_metrics,
)
from stopline.llm.substring_dedup import remove_repeated_substrings
from stopline.llm.texts import WHITESPACE_PATTERN, assign_fold, select_id_and_text
from stopline.llm.tokenizing import tokenize_into_pieces, resolve_tokenizer_path
from stopline.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, filter_urls
from stopline.llm.warc import read_archives, write_archives
from stopline.sources.parquet import read_parquet
from stopline.sources.workspace import new_scratch_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096
QUALITY_THRESHOLD = 0.3
# The fold (one of five) held out from each model's training data.
QUALITY_TEST_FOLD, LANGUAGE_TEST_FOLD = 0, 1
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]
# The pages come from a single crawl and have no timestamp of their own.
CRAWL_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, repartitioning single-file input that might otherwise run as one task."""
    docs = table(spark, data_dir, "documents")
    return docs.repartition("doc_id") if len(docs.inputFiles()) == 1 else docs


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize `docs` into pieces and add a CRC-32 checksum of each piece's token ids."""
    path = resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_pieces(docs, path, END_ID, SEQUENCE_TOKENS, by_word=True)
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a classifier on `labels.quality`, excluding the held-out fold."""
    train_labels = labels.filter(assign_fold(col("doc_id")) != QUALITY_TEST_FOLD)
    return fit_classifier(docs, train_labels.select("doc_id", "quality"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    pieces = tokenize_with_checksums(read_documents(spark, data_dir))
    return pack_pieces(pieces.drop("token_ids"), SEQUENCE_TOKENS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% similarity of three-word shingles."""
    config = SimilarityConfig(shingle_words=3, min_percent=85)
    return find_near_duplicate_groups(read_documents(spark, data_dir), config)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, and the matching rule."""
    return filter_urls(
        table(spark, data_dir, "pages"), spark.createDataFrame(URL_RULES, RULE_SCHEMA)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return the capture index."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), archive_dir, lit(CRAWL_TIME))
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return index_captures(read_archives(spark, archive_dir)).select(
        *record_cols, "url_key", "position"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words of each document match benchmark passages, and a digest of the items."""
    overlap_df = find_contamination(
        read_documents(spark, data_dir), table(spark, data_dir, "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a language model trained on the corpus."""
    held_out = assign_fold(col("doc_id")) == LANGUAGE_TEST_FOLD
    return score_documents(read_documents(spark, data_dir), held_out)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the labels and return each document's probability of high quality."""
    docs = select_id_and_text(read_documents(spark, data_dir))
    model = train_quality_model(docs, table(spark, data_dir, "labels"))
    held_out = (
        assign_fold(col("doc_id")).eqNullSafe(QUALITY_TEST_FOLD).alias("held_out")
    )
    return classify(docs, model, QUALITY_THRESHOLD).select(
        "doc_id", held_out, "score", "predicted"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, whether it fails a base rule, and whether it is kept."""
    base_metrics = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = apply_quality_rules(
        select_id_and_text(read_documents(spark, data_dir)), report=base_metrics
    )
    rules = build_quality_rules(
        compute_text_metrics(col("text")) | {name: col(name) for name in base_metrics}
    )
    base_failed = (rules["too_short"] | rules["repetitive"]).alias("base_failed")
    return evaluated_df.select("doc_id", *base_metrics, base_failed, "kept")


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words removed per document by substring deduplication, and a digest of the rest."""
    deduped_df = remove_repeated_substrings(
        select_id_and_text(table(spark, data_dir, "documents"))
    )
    text = coalesce("document.text", lit(""))
    # Normalize whitespace. Single spaces are skipped because they need no replacement.
    normalized_text = trim(
        regexp_replace(text, rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduped_df.select("document.doc_id", "n_words", "n_removed", digest)


QUERIES = (
    url_verdicts,
    archived_pages,
    rule_verdicts,
    quality_scores,
    language_scores,
    near_duplicates,
    repeat_removal,
    benchmark_overlap,
    packed_pieces,
)
