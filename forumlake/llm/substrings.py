"""Exact substring deduplication using suffix automata built over reference shards.

A *window* is a sequence of ``min_words`` consecutive words. Matching every document against every
shard would take quadratic time, so each window is routed to the only shard in which it can match:

1. A window's *anchor* is the minimum hash of its word n-grams, so equal windows have equal anchors.
   The first document containing an anchor is its *owner*. A window whose anchor occurs only once
   is unique and needs no further work.
2. The owners' passages around repeated anchors form the reference set. It is partitioned into shards
   of bounded size. Building each shard's suffix automaton also finds the duplicates within an owner.
3. All other passages are streamed through their owner's automaton. Where the matching statistics
   reach ``min_words``, the maximal span is removed.
4. Windows that share an anchor with the owner but do not match it may still duplicate each other.
   A second pass uses the whole window as the anchor, which resolves all remaining windows.

Hashes are used only for routing; removal is decided by comparing the actual words. A passage found in
a third of the corpus is stored in the reference set once, and its copies are matched across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.measures import row_count
from forumlake.llm.arrays import RaggedArray, concat_ranges, run_offsets, to_numpy
from forumlake.llm.inputs import deduplicate_by_id
from forumlake.llm.suffix_automaton import SuffixAutomaton
from forumlake.llm.words import Words
from forumlake.llm.workers import (
    ColumnArrays,
    map_cogroups,
    map_groups,
    map_partitions,
    map_slices,
)
from forumlake.operators.joins import skew_safe_join, union_all
from forumlake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
    short_lived_shuffles,
)

_MAX_BROADCAST_SHARDS = 256
_PASSAGE_SCHEMA = "doc_id long, start int, owner long, words int, text binary"
# A row with null text is a span to remove; any other row is a passage that is still unresolved.
_MATCH_RESULT_SCHEMA = "doc_id long, start int, end int, text binary"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_duplicate_substrings(
    documents: DataFrame,
    min_words: int = 20,
    anchor_words: int = 8,
    shard_words: int = 50_000,
    broadcast_bytes: int = 16 << 20,
) -> DataFrame:
    """Remove every window that also occurs in a document with a smaller ``doc_id`` or earlier in the same text.

    Returns each ``doc_id`` with its remaining ``text``, the original ``n_words``, ``n_removed``, and the
    maximal removed ``spans`` as word positions; ``rest`` is a struct of the input row without the text.
    Words are compared exactly and whitespace is ignored. A text without duplicates is returned unchanged,
    even if it is null, empty or very long. IDs are deduplicated with ``deduplicate_by_id``.

    The last three parameters affect only performance. A shard holds about ``shard_words`` words, or one
    long document. The most heavily used automata are broadcast, up to ``broadcast_bytes`` in total, and
    the others are replicated through a shuffle to the tasks that need them.
    """
    passthrough = F.struct(
        *[documents[f"`{name}`"] for name in documents.drop("text").columns]
    )
    documents = deduplicate_by_id(
        documents.select("doc_id", "text", passthrough.alias("rest")), "doc_id"
    )
    unresolved = documents.select("doc_id", F.lit(0).alias("start"), "text")
    span_dfs = []
    with short_lived_shuffles(documents.sparkSession):
        for anchor_size in sorted({min(anchor_words, min_words), min_words}):
            passages, reference_words = _route_passages(
                unresolved, min_words, anchor_size
            )
            num_shards = reference_words // shard_words + 1
            sharded = passages.withColumn(
                "shard", F.pmod(F.xxhash64("owner"), F.lit(num_shards))
            )
            is_reference = F.col("owner") == F.col("doc_id")
            automata = materialize(
                _build_automata(sharded.filter(is_reference), min_words)
            )
            matches = _match_passages(
                sharded.filter(~is_reference),
                automata,
                min_words,
                4 * shard_words,
                broadcast_bytes,
            )
            results = materialize(
                union_all([matches, automata.select(F.inline("repeats"))])
            )
            release_materialized(passages, automata)
            span_dfs.append(results.filter(F.col("text").isNull()))
            unresolved = results.filter(F.col("text").isNotNull()).drop("end")
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    with_spans = documents.join(
        union_all(span_dfs).groupBy("doc_id").agg(sorted_spans.alias("spans")),
        "doc_id",
        "left",
    )
    count_cols = [
        F.lit(None).cast("long").alias(name) for name in ("n_words", "n_removed")
    ]
    template_df = documents.select(
        "doc_id",
        "text",
        *count_cols,
        F.lit(None).cast(_SPANS_TYPE).alias("spans"),
        "rest",
    )
    return map_slices(with_spans, _remove_spans, template_df.schema.toNullable())


def _route_passages(
    texts: DataFrame, min_words: int, anchor_words: int
) -> tuple[DataFrame, int]:
    """Return the passages around repeated anchors with their owners, and the word count of the reference set."""
    extract_anchors = partial(
        _extract_anchors, min_words=min_words, anchor_words=anchor_words
    )
    anchors = materialize(
        map_slices(
            texts,
            extract_anchors,
            "anchor long, doc_id long, start int, first int, windows int",
        )
    )
    anchor_stats = anchors.groupBy("anchor").agg(
        F.min("doc_id").alias("owner"), row_count().alias("uses")
    )
    repeated_anchors = skew_safe_join(
        anchors, anchor_stats.filter(F.col("uses") > 1), "anchor", "inner"
    )
    sorted_runs = F.sort_array(F.collect_list(F.struct("first", "windows", "owner")))
    routes = materialize(
        repeated_anchors.groupBy("doc_id", "start").agg(sorted_runs.alias("runs"))
    )
    release_materialized(anchors)
    extract_passages = partial(_extract_passages, min_words=min_words)
    passages, metrics = materialize_with_metrics(
        map_slices(
            texts.join(routes, ["doc_id", "start"]), extract_passages, _PASSAGE_SCHEMA
        ),
        reference_words=F.sum(
            F.when(F.col("owner") == F.col("doc_id"), F.col("words"))
        ),
    )
    release_materialized(routes)
    return passages, metrics["reference_words"] or 0


def _extract_anchors(
    batch: pa.RecordBatch, min_words: int, anchor_words: int
) -> ColumnArrays:
    """Return one row per run of consecutive windows that share the same anchor occurrence."""
    ngrams = Words(batch["text"]).gram_hashes(anchor_words)
    min_hashes = ngrams.values.copy()
    for shift in range(1, min_words - anchor_words + 1):
        np.minimum(min_hashes[:-shift], ngrams.values[shift:], out=min_hashes[:-shift])
    window_counts = (ngrams.sizes - (min_words - anchor_words)).clip(min=0)
    window_starts = concat_ranges(ngrams.offsets[:-1], window_counts)
    windows = RaggedArray.of_sizes(min_hashes[window_starts], window_counts)
    is_last_use = windows.values == ngrams.values[window_starts]
    window_rows = windows.owners
    run_bounds = run_offsets(
        windows.values, window_rows, np.cumsum(is_last_use) - is_last_use
    )
    run_starts = run_bounds[:-1]
    row_idx = window_rows[run_bounds[:-1]]
    anchors = windows.values[run_starts].view(np.int64)
    positions = run_starts - windows.offsets[row_idx]
    return (
        anchors,
        batch["doc_id"].take(row_idx),
        batch["start"].take(row_idx),
        positions,
        np.diff(run_bounds),
    )


def _extract_passages(batch: pa.RecordBatch, min_words: int) -> ColumnArrays:
    """Merge adjacent runs of windows with the same owner and extract their text."""
    words = Words(batch["text"])
    start, window_counts, owner = map(to_numpy, batch["runs"].flatten().flatten())
    row_idx = np.repeat(np.arange(len(batch)), to_numpy(batch["runs"].value_lengths()))
    # Gaps and islands: the end minus the cumulative window count is constant across adjacent runs.
    end = start + window_counts
    bounds = run_offsets(row_idx, owner, end - np.cumsum(window_counts))
    row_idx = row_idx[bounds[:-1]]
    owner = owner[bounds[:-1]]
    start = start[bounds[:-1]]
    end = end[bounds[1:] - 1]
    end = end + min_words - 1
    text = words.passages(words.offsets[row_idx] + start, words.offsets[row_idx] + end)
    return (
        batch["doc_id"].take(row_idx),
        to_numpy(batch["start"])[row_idx] + start,
        owner,
        end - start,
        text,
    )


def _build_automata(reference: DataFrame, min_words: int) -> DataFrame:
    def build_automaton(shard: pa.Table) -> ColumnArrays:
        automaton, duplicate_spans = SuffixAutomaton(), []
        for passage in shard.sort_by(
            [("doc_id", "ascending"), ("start", "ascending")]
        ).to_pylist():
            results = _iter_match_spans(passage, automaton.add, min_words)
            duplicate_spans += [
                (doc_id, start, end)
                for doc_id, start, end, text in results
                if text is None
            ]
        serialized = automaton.to_bytes()
        return (
            [shard["shard"][0].as_py()],
            [serialized],
            [len(serialized)],
            [duplicate_spans],
        )

    schema = "shard long, automaton binary, size long, repeats array<struct<doc_id: long, start: int, end: int>>"
    return map_groups(
        reference.select("shard", "doc_id", "start", "text"),
        ["shard"],
        build_automaton,
        schema,
    )


def _match_passages(
    passages: DataFrame,
    automata: DataFrame,
    min_words: int,
    words_per_task: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Match each passage against its shard's automaton."""
    shard_load = passages.groupBy("shard").agg(F.sum("words").alias("demand"))
    shard_load = materialize(shard_load.join(automata.select("shard", "size"), "shard"))
    hot_shards = shard_load.orderBy(F.desc("demand"), "shard").take(
        _MAX_BROADCAST_SHARDS
    )
    cumulative_sizes = accumulate(row.size for row in hot_shards)
    is_broadcast = F.col("shard").isin(
        [
            row.shard
            for row, total in zip(hot_shards, cumulative_sizes)
            if total <= broadcast_bytes
        ]
    )
    broadcast_rows = (
        automata.filter(is_broadcast).select("shard", "automaton").collect()
    )
    broadcast = passages.sparkSession.sparkContext.broadcast(dict(broadcast_rows))

    def match_batch(
        batch: pa.RecordBatch | pa.Table,
        get_automaton: Callable[[int], SuffixAutomaton],
    ) -> ColumnArrays:
        results = [
            result
            for passage in batch.to_pylist()
            for result in _iter_match_spans(
                passage, get_automaton(passage["shard"]).matching_statistics, min_words
            )
        ]
        return list(zip(*results))

    def match_broadcast(batches: Iterator[pa.RecordBatch]) -> Iterable[ColumnArrays]:
        get_automaton = lru_cache(1)(
            lambda shard: SuffixAutomaton.from_bytes(broadcast.value[shard])
        )
        return (match_batch(batch, get_automaton) for batch in batches)

    def match_replicated(group: pa.Table, replica: pa.Table) -> ColumnArrays:
        automaton = SuffixAutomaton.from_bytes(replica["automaton"][0].as_py())
        return match_batch(group, lambda _: automaton)

    passages = passages.select("shard", "doc_id", "start", "text")
    replica_counts = shard_load.filter(~is_broadcast).select(
        "shard", F.ceil(F.col("demand") / words_per_task).alias("copies")
    )
    salted = skew_safe_join(
        passages.filter(~is_broadcast), replica_counts, "shard", "inner"
    )
    salted = salted.withColumn(
        "copy", F.pmod(F.xxhash64("doc_id", "start"), F.col("copies"))
    )
    replica_id = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
    replicas = automata.join(replica_counts, "shard").select(
        "shard", "automaton", replica_id
    )
    broadcast_matches = map_partitions(
        passages.filter(is_broadcast).sortWithinPartitions("shard"),
        match_broadcast,
        _MATCH_RESULT_SCHEMA,
    )
    return broadcast_matches.union(
        map_cogroups(
            salted, replicas, ["shard", "copy"], match_replicated, _MATCH_RESULT_SCHEMA
        )
    )


def _iter_match_spans(
    passage: dict, get_match_lengths: Callable[[list[bytes]], list[int]], min_words: int
) -> Iterator[tuple[int, int, int, bytes | None]]:
    """Yield a passage's maximal spans of matched windows (null text) and unmatched windows (with their text)."""
    words = passage["text"].split()
    offset = passage["start"]
    is_matched = np.array(get_match_lengths(words)[min_words - 1 :]) >= min_words
    run_bounds = run_offsets(is_matched).tolist()
    for start, end in zip(
        run_bounds, [bound + min_words - 1 for bound in run_bounds[1:]]
    ):
        yield passage["doc_id"], offset + start, offset + end, (
            None if is_matched[start] else b" ".join(words[start:end])
        )


def _remove_spans(batch: pa.RecordBatch) -> ColumnArrays:
    """Remove each span from its text, along with the trailing whitespace."""
    words = Words(batch["text"])
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    merged_spans = [_merge_spans(spans or []) for spans in batch["spans"].to_pylist()]
    for row_idx, spans in enumerate(merged_spans):
        if spans:
            word_starts = (
                words.starts[words.offsets[row_idx] : words.offsets[row_idx + 1]]
                - words.bounds[row_idx]
            )
            bounds = [
                0,
                *np.append(word_starts, len(texts[row_idx]))[np.ravel(spans)],
                len(texts[row_idx]),
            ]
            texts[row_idx] = b"".join(
                texts[row_idx][start:end]
                for start, end in zip(bounds[::2], bounds[1::2])
            )
    removed_counts = [
        sum(end - start for start, end in spans) for spans in merged_spans
    ]
    deduplicated_texts = pa.array(texts, pa.binary()).view(pa.string())
    return (
        batch["doc_id"],
        deduplicated_texts,
        words.counts,
        removed_counts,
        merged_spans,
        batch["rest"],
    )


def _merge_spans(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], span["end"])
        else:
            merged.append((span["start"], span["end"]))
    return merged
