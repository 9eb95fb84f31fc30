"""Detect benchmark contamination in a corpus using a set similarity join with prefix filtering.

Each window of a benchmark item is represented as a set of word shingles with their offsets. A document span's
containment is the fraction of those shingles it has at the same offsets. A span that matches ``needed`` of n shingles
must match one of any n - needed + 1, so only that many of the rarest (the prefix) are joined with the documents.

Words are sequences of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Neither table has a
size limit: they go through a regular join, and only a bounded-size Bloom filter is broadcast.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.arrays import to_list_array, records
from eventlens.llm.bloom import build_membership_test
from eventlens.llm.documents import document_key
from eventlens.llm.tasks import make_text_udf
from eventlens.llm.words import Words
from eventlens.operators.combine import join_skewed_lookup, salted_join
from eventlens.scratch import materialize_summary

_SCAN_SCHEMA = "n_words long, probes array<struct<shingle: long, position: long, lead: long, excerpt: binary>>"


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria: a span must contain at least a ``containment`` fraction of a window's shingles.

    A window is ``window`` consecutive words of a benchmark item. The whole item is one window if it is shorter than
    that or ``window`` is None. A containment of 1 requires an exact word match.
    """

    window: int | None = 10
    shingle: int = 5
    containment: float = 1.0

    def __post_init__(self):
        if (
            self.shingle < 1
            or (self.window is not None and self.window < 1)
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "window and shingle must be positive, and containment above 0 and at most 1"
            )


def detect_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Match documents against a benchmark with ``item_id, text`` columns.

    Returns ``doc_id, n_words, spans, n_hit, item_ids`` for every row. ``spans`` holds the zero-based start word and
    length of each match, ``n_hit`` counts the words covered by any match, and ``item_ids`` lists the matched items.
    Null and empty texts have no words, in either table. Duplicate rows each get the same result, and duplicate items
    count once. An item with a null id still produces matches but is omitted from ``item_ids``.
    """
    scanned_df, windows_df, matches_df = _search(docs_df, benchmark_df, config)
    items_df = windows_df.select("passage", "item_id").distinct()
    hits_by_doc = salted_join(
        materialize_summary(matches_df), items_df, ["passage"], salt="doc"
    ).groupBy("doc")
    hits_by_doc = hits_by_doc.agg(
        F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"),
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
    )
    spans = F.coalesce("spans", F.array())
    hit_positions = F.flatten(
        F.transform(
            spans, lambda span: F.sequence(span.start, span.start + span.length - 1)
        )
    )
    return join_skewed_lookup(
        scanned_df.select("doc", "n_words"), hits_by_doc, ["doc"], "left"
    ).select(
        "doc.doc_id",
        "n_words",
        spans.alias("spans"),
        F.size(F.array_distinct(hit_positions)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents that match any benchmark window and return the remaining rows unchanged."""
    _, _, matches_df = _search(docs_df, benchmark_df, config)
    contaminated_df = materialize_summary(matches_df.select("doc").distinct())
    return docs_df.join(
        contaminated_df, document_key(docs_df) == contaminated_df["doc"], "left_anti"
    )


def _search(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document word counts, the benchmark windows and the matches (``doc, passage, start, length``)."""
    windows_df = materialize_summary(_build_benchmark_windows(benchmark_df, config))
    max_context = F.max(F.col("length") - F.col("width"))
    context_by_width = dict(windows_df.groupBy("width").agg(max_context).collect())
    prefixes_df = materialize_summary(
        _select_prefix_shingles(
            windows_df, docs_df, list(context_by_width), config.containment
        )
    )
    scan = _scan_for_prefixes(prefixes_df, context_by_width)
    scanned_df = materialize_summary(
        docs_df.select(document_key(docs_df), scan.alias("scan")).select(
            "doc", "scan.*"
        )
    )

    start = F.col("position") - F.col("offset")
    long_enough = F.col("n_words") >= F.col("length")
    in_bounds = (F.col("offset") <= F.col("lead")) & (
        start + F.col("length") <= F.col("n_words")
    )
    candidates_df = salted_join(
        scanned_df.select("doc", "n_words", F.inline("probes")),
        prefixes_df,
        ["shingle"],
        salt="doc",
    )
    verified_df = candidates_df.filter(
        F.when(long_enough & in_bounds, _count_shared_shingles() >= F.col("needed"))
    )
    return (
        scanned_df,
        windows_df,
        verified_df.select("doc", "passage", start.alias("start"), "length"),
    )


def _build_benchmark_windows(
    benchmark_df: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return ``item_id, passage, length, width, shingles`` for each window, with ``width`` words per shingle."""

    def tokenize(texts: list[bytes]) -> pa.Array:
        words = Words(texts)
        widths = np.minimum(words.counts, config.shingle)
        hashes = np.zeros(len(words.hashes), np.uint64)
        for width in np.unique(widths[widths > 0]):
            starts, shingles = words.shingles(width)
            matches_width = widths[words.owners[starts]] == width
            hashes[starts[matches_width]] = shingles[matches_width]
        tokens = pa.array(words.data.split(), pa.binary())
        return records(
            words=to_list_array(words.counts, tokens),
            hashes=to_list_array(words.counts, hashes.view(np.int64)),
        )

    item = make_text_udf(tokenize, "words array<binary>, hashes array<long>")("text")
    items_df = benchmark_df.select(
        "item_id",
        item.words.cast("array<string>").alias("words"),
        item.hashes.alias("hashes"),
    )
    length = F.least(F.size("words"), F.lit(config.window))
    width = F.least(length, F.lit(config.shingle))

    def build_window(start: Column) -> Column:
        return F.struct(
            F.array_join(F.slice("words", start, length), " ").alias("passage"),
            length.alias("length"),
            width.alias("width"),
            F.slice("hashes", start, length - width + 1).alias("shingles"),
        )

    starts = F.when(length > 0, F.sequence(F.lit(1), F.size("words") - length + 1))
    return items_df.select("item_id", F.inline(F.transform(starts, build_window)))


def _select_prefix_shingles(
    windows_df: DataFrame, docs_df: DataFrame, widths: list[int], containment: float
) -> DataFrame:
    """Select each distinct window's join keys: its least frequent shingles across the corpus and benchmark."""
    num_shingles = F.size("shingles")
    min_overlap = F.greatest(F.ceil(num_shingles * containment - 1e-9), F.lit(1))
    distinct_windows_df = windows_df.drop("item_id").distinct()
    shingles_df = distinct_windows_df.select(
        "passage",
        "length",
        "width",
        min_overlap.alias("needed"),
        (num_shingles - min_overlap + 1).alias("prefix"),
        F.posexplode("shingles").alias("offset", "shingle"),
    )
    benchmark_shingles_df = windows_df.select(F.explode("shingles").alias("shingle"))
    probe_filter = build_membership_test(benchmark_shingles_df)

    def find_candidates(texts: list[bytes]) -> pa.Array:
        words = Words(texts)
        starts, hashes, _ = _filter_shingles(words, widths, probe_filter)
        return to_list_array(
            np.bincount(words.owners[starts], minlength=len(texts)), hashes
        )

    corpus_shingles_df = docs_df.select(
        F.explode_outer(make_text_udf(find_candidates, "array<long>")("text")).alias(
            "shingle"
        )
    )
    counts_df = (
        corpus_shingles_df.unionByName(benchmark_shingles_df).groupBy("shingle").count()
    )
    rank_window = Window.partitionBy("passage").orderBy("count", "shingle", "offset")
    ranked_df = join_skewed_lookup(shingles_df, counts_df, ["shingle"]).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return ranked_df.filter(F.col("rank") <= F.col("prefix")).drop(
        "count", "rank", "prefix"
    )


def _scan_for_prefixes(
    prefixes_df: DataFrame, context_by_width: dict[int, int]
) -> Column:
    """Return each text's word count and its candidate prefix shingles, each with a surrounding excerpt.

    ``context_by_width`` maps a shingle width to the number of context words to include on each side.
    """
    probe_filter = build_membership_test(prefixes_df.select("shingle"))
    context_sizes = np.array(
        [
            context_by_width.get(width, 0)
            for width in range(max(context_by_width, default=0) + 1)
        ]
    )

    def scan(texts: list[bytes]) -> pa.Array:
        words = Words(texts)
        starts, hashes, widths = _filter_shingles(
            words, list(context_by_width), probe_filter
        )
        doc_indices = words.owners[starts]
        positions = starts - words.offsets[doc_indices]
        left_context = np.minimum(positions, context_sizes[widths])
        last_indices = (
            np.minimum(
                starts + widths + context_sizes[widths], words.offsets[doc_indices + 1]
            )
            - 1
        )
        excerpts = [
            words.data[start:end]
            for start, end in zip(
                words.starts[starts - left_context], words.ends[last_indices]
            )
        ]
        probes = records(
            shingle=hashes,
            position=positions,
            lead=left_context,
            excerpt=pa.array(excerpts, pa.binary()),
        )
        return records(
            n_words=words.counts,
            probes=to_list_array(
                np.bincount(doc_indices, minlength=len(texts)), probes
            ),
        )

    return make_text_udf(scan, _SCAN_SCHEMA)("text")


def _filter_shingles(words: Words, widths: list[int], probe_filter) -> np.ndarray:
    """Return the start word indices, hashes and widths of the shingles that pass the Bloom filter, in word order."""
    candidates = [np.empty((3, 0), np.int64)]
    for width in widths:
        starts, hashes = words.shingles(width)
        hits = probe_filter(hashes)
        candidates.append(
            np.stack(
                [starts[hits], hashes[hits].view(np.int64), np.full(len(hits), width)]
            )
        )
    merged = np.concatenate(candidates, axis=1)
    return np.ascontiguousarray(merged[:, np.argsort(merged[0], kind="stable")])


def _count_shared_shingles() -> Column:
    """Count the window's shingles that a candidate matches at the same offsets, comparing words rather than hashes."""
    excerpt_words = F.split(F.col("excerpt").cast("string"), " +")
    span = F.slice(
        excerpt_words,
        (F.col("lead") - F.col("offset") + 1).cast("int"),
        F.col("length"),
    )
    word_matches = F.zip_with(
        span,
        F.split("passage", " "),
        lambda actual, expected: actual.eqNullSafe(expected),
    )

    def accumulate(acc: Column, is_match: Column) -> Column:
        run_length = F.when(is_match, acc.run + 1).otherwise(0)
        return F.struct(
            run_length.alias("run"),
            (acc.shared + (run_length >= F.col("width")).cast("int")).alias("shared"),
        )

    return F.aggregate(
        word_matches,
        F.struct(F.lit(0).alias("run"), F.lit(0).alias("shared")),
        accumulate,
    ).shared
