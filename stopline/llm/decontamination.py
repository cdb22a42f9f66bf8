"""Detect benchmark passages in training documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of word shingles. Any text span that contains enough of
them must contain one of the window's few rarest shingles, called its prefix. Only the prefix
shingles are joined with the corpus, where they are rare by construction. Candidates then pass a
length filter (the window fits in the document) and a positional filter (it aligns with the joined
shingle) before all their shingles are compared.

Documents are never shuffled. A size-capped Bloom filter discards nearly all their shingles in the
task that reads them; a larger benchmark only lets more shingles through to the join.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stopline.llm.arrays import sizes_to_offsets, expand_list_indices, to_list_array
from stopline.llm.texts import select_id_and_text
from stopline.llm.words import ALPHANUMERIC_TABLE, Words, hash_spans, slice_text_batches
from stopline.operators.hints import with_join_hint
from stopline.sources.workspace import scratch_tables, write_table

# Bloom filter size in bits per shingle, capped at 2^28 bits (32 MB) in total.
FILTER_BITS_PER_SHINGLE = 1024
MAX_FILTER_BITS = 1 << 28

PROBED_SCHEMA = (
    "doc_id long, text_hash long, n_words long,"
    " probes array<struct<shingle long, place long, context_start long, context array<long>>>"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching a document span to a window of a benchmark item.

    The span must be as long as the window and contain at least `min_percent` of its shingles. Each
    shingle may be shifted from its expected position by at most the number of shingles allowed to
    be missing. A `min_percent` of 100 requires an identical word sequence.
    """

    window_words: int = 10
    shingle_words: int = 3
    min_percent: int = 100

    def __post_init__(self):
        if (
            not 1 <= self.shingle_words <= self.window_words
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "a shingle must fit into a window, and min_percent be from 1 to 100"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Report the benchmark overlap of each row in `docs`.

    Returns doc_id, text_hash, n_words, n_hit, spans (of matched words), item_ids and contaminated.

    `benchmark` has item_id and text columns. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. An item shorter than a window forms a single window. Text that
    is null or has no words, on either side, matches nothing. Each row is evaluated on its own
    text, regardless of its id. Duplicate items count once. An item with a null id still matches
    words but is omitted from item_ids.
    """
    docs = select_id_and_text(docs, xxhash64("text").alias("text_hash"))
    with scratch_tables(docs.sparkSession, "contamination") as stage:
        item_windows = stage(_build_benchmark_windows(benchmark, config))
        windows = item_windows.drop("item_id").dropDuplicates(["window"])
        widths = windows.select(least("size", lit(config.shingle_words))).distinct()
        widths = [width for (width,) in widths.collect()] or [config.shingle_words]
        prefixes = stage(
            _select_window_prefixes(windows, docs, widths, config.min_percent)
        )
        doc_probes = _extract_probes(
            docs, _broadcast_bloom_filter(prefixes), widths, config
        )
        doc_probes = stage(doc_probes.withColumn("row", monotonically_increasing_id()))
        occurrences = stage(_find_occurrences(doc_probes, prefixes))
        matched_items = (
            occurrences.join(
                with_join_hint(item_windows.select("window", "item_id")), "window"
            )
            .groupBy("row")
            .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        )
        report = doc_probes.join(
            _merge_hit_spans(occurrences).join(matched_items, "row"), "row", "left"
        ).select(
            "doc_id",
            "text_hash",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("spans", array()).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
            col("n_hit").isNotNull().alias("contaminated"),
        )
        return write_table(report)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows whose text matches any window of `benchmark`."""
    contaminated = find_contamination(docs, benchmark, config).filter("contaminated")
    contaminated = with_join_hint(contaminated.select("doc_id", "text_hash")).alias(
        "found"
    )
    same_id = col("docs.doc_id").eqNullSafe(col("found.doc_id"))
    same_text = xxhash64("docs.text") == col("found.text_hash")
    return docs.alias("docs").join(contaminated, same_id & same_text, "left_anti")


def _build_benchmark_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return one row per item window, with its hash, word count and ordered shingles."""

    def build_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = Words(batch["text"], ALPHANUMERIC_TABLE)
            sizes = np.minimum(words.counts, config.window_words)
            item_indices, positions = expand_list_indices(
                np.where(sizes > 0, words.counts - sizes + 1, 0)
            )
            starts = words.bounds[item_indices] + positions
            sizes = sizes[item_indices]
            widths = np.minimum(sizes, config.shingle_words)
            window_indices, offsets = expand_list_indices(sizes - widths + 1)
            shingles = hash_spans(
                words.hashes, starts[window_indices] + offsets, widths[window_indices]
            )
            yield pa.record_batch(
                {
                    "window": hash_spans(words.hashes, starts, sizes).view(np.int64),
                    "size": sizes.astype(np.int32),
                    "shingles": to_list_array(
                        shingles.view(np.int64), sizes_to_offsets(sizes - widths + 1)
                    ),
                    "item_id": batch["item_id"].take(item_indices),
                }
            )

    items = benchmark.select("item_id", col("text").cast("string"))
    schema = StructType.fromDDL("window long, size int, shingles array<long>")
    return items.mapInArrow(build_windows, schema.add(items.schema["item_id"]))


def _select_window_prefixes(
    windows: DataFrame, docs: DataFrame, widths: list[int], min_percent: int
) -> DataFrame:
    """Select each window's slack + 1 rarest shingles, where slack is how many a match may miss."""
    num_shingles = size("shingles")
    slack = (
        (num_shingles - ceil(num_shingles * min_percent / 100))
        .cast("int")
        .alias("slack")
    )
    window_shingles = windows.select(
        "*", slack, posexplode("shingles").alias("offset", "shingle")
    )
    frequencies = _count_shingle_frequencies(
        docs, _broadcast_bloom_filter(window_shingles), widths
    )
    frequency_rank = row_number().over(
        Window.partitionBy("window").orderBy("frequency", "offset")
    )
    ranked = window_shingles.join(frequencies, "shingle", "left").withColumn(
        "rarity", frequency_rank
    )
    return ranked.filter(col("rarity") <= col("slack") + 1).drop("frequency", "rarity")


def _count_shingle_frequencies(
    docs: DataFrame, bloom_filter: Broadcast, widths: list[int]
) -> DataFrame:
    """Count the corpus-wide occurrences of each shingle that passes the Bloom filter."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = Words(batch["text"], ALPHANUMERIC_TABLE)
            for width in widths:
                _, _, shingles = _hash_shingles(words, width)
                value_counts = np.unique(
                    shingles[_might_contain(bloom_filter.value, shingles)],
                    return_counts=True,
                )
                yield pa.record_batch(list(value_counts), ["shingle", "frequency"])

    partial_counts = docs.select("text").mapInArrow(
        count_shingles, "shingle long, frequency long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _extract_probes(
    docs: DataFrame, bloom_filter: Broadcast, widths: list[int], config: OverlapConfig
) -> DataFrame:
    """Extract each row's shingles that pass the Bloom filter, along with their context.

    The context of a shingle is every shingle close enough to fall in the same window.
    """

    def build_probes(words: Words, width: int) -> tuple[np.ndarray, pa.Array]:
        doc_indices, positions, shingles = _hash_shingles(words, width)
        hits = np.flatnonzero(_might_contain(bloom_filter.value, shingles))
        doc_indices = doc_indices[hits]
        positions = positions[hits]
        radius = config.window_words - width if width == config.shingle_words else 0
        num_before = np.minimum(positions, radius)
        sizes = (
            num_before
            + 1
            + np.minimum(words.counts[doc_indices] - width - positions, radius)
        )
        probe_indices, offsets = expand_list_indices(sizes)
        contexts = to_list_array(
            shingles[(hits - num_before)[probe_indices] + offsets],
            sizes_to_offsets(sizes),
        )
        fields = [shingles[hits], positions, positions - num_before, contexts]
        names = ["shingle", "place", "context_start", "context"]
        return doc_indices, pa.StructArray.from_arrays(fields, names)

    def add_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = Words(batch["text"], ALPHANUMERIC_TABLE)
            doc_indices, probes = zip(*(build_probes(words, width) for width in widths))
            doc_indices = np.concatenate(doc_indices)
            probes = pa.concat_arrays(probes).take(np.argsort(doc_indices))
            probes = to_list_array(
                probes, sizes_to_offsets(np.bincount(doc_indices, minlength=len(batch)))
            )
            with_word_counts = batch.drop_columns("text").append_column(
                "n_words", pa.array(words.counts)
            )
            yield with_word_counts.append_column("probes", probes)

    return docs.mapInArrow(add_probes, PROBED_SCHEMA)


def _find_occurrences(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return (row, window, start, end) for every occurrence of a benchmark window."""
    probes = doc_probes.select("row", "n_words", inline("probes"))
    start = col("start")
    slack = col("slack")
    num_shingles = size("shingles")
    aligned_start = col("place") - col("offset")
    candidates = (
        probes.join(with_join_hint(prefixes), "shingle")
        .filter(col("size") <= col("n_words"))
        .withColumn(
            "start", explode(sequence(aligned_start - slack, aligned_start + slack))
        )
        .filter(start.between(0, col("n_words") - col("size")))
        .filter((col("place") - start).between(0, num_shingles - 1))
    )
    span_shingles = F.slice(
        "context", (start - col("context_start") + 1).cast("int"), num_shingles
    )
    missing_shingles = F.filter(
        "shingles",
        lambda shingle, i: ~array_contains(
            F.slice(
                span_shingles, i - least(i, slack) + 1, least(i, slack) + 1 + slack
            ),
            shingle,
        ),
    )
    return candidates.filter(size(missing_shingles) <= slack).select(
        "row", "window", "start", (start + col("size")).alias("end")
    )


def _merge_hit_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent occurrences into spans and count their words."""
    window_spec = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = when(
        prev_max_end.isNull() | (col("start") > prev_max_end), col("start")
    )
    spans = (
        occurrences.withColumn("opening", new_span_start)
        .withColumn("start", F.max("opening").over(window_spec))
        .groupBy("row", "start")
        .agg((F.max("end") - col("start")).alias("length"))
    )
    return spans.groupBy("row").agg(
        F.sum("length").alias("n_hit"),
        sort_array(collect_list(struct("start", "length"))).alias("spans"),
    )


def _hash_shingles(
    words: Words, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    doc_indices, positions = words.windows(width)
    hashes = hash_spans(words.hashes, words.bounds[doc_indices] + positions, width)
    return doc_indices, positions, hashes.view(np.int64)


def _broadcast_bloom_filter(df: DataFrame) -> Broadcast:
    """Build and broadcast a single-hash Bloom filter indexed by the low bits of `shingle`."""
    num_bits = min(MAX_FILTER_BITS, FILTER_BITS_PER_SHINGLE << df.count().bit_length())
    mask_index = shiftright(col("shingle").bitwiseAND(num_bits - 1), 6)
    masks = (
        df.groupBy(mask_index)
        .agg(expr("bit_or(shiftleft(1L, int(shingle & 63)))"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[masks[0].to_numpy()] = masks[1].to_numpy()
    return df.sparkSession.sparkContext.broadcast(bitset)


def _might_contain(bitset: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    return (bitset[(shingles >> 6) & (len(bitset) - 1)] >> (shingles & 63) & 1).astype(
        bool
    )
