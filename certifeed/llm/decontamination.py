"""Detect documents that contain items from an evaluation benchmark.

Benchmark items are stored in a BM25 index of word bigrams. Each passage of each document is used as
a query, and every retrieved item is then verified against the full document. The corpus is scanned
but never shuffled. A benchmark too large for one broadcast is indexed in shards, with one scan per
shard. Collection statistics always cover all items, so sharding does not affect scores.

Benchmarks repeat instructions and templates across items. This boilerplate is not evidence of
contamination, so it is excluded from both retrieval and copied-word counts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    nullif,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)

from certifeed.llm import bm25
from certifeed.llm.batches import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    sorted_distinct,
    split_by_weight,
    slice_text_batches,
)
from certifeed.llm.corpus import (
    map_texts,
    deduplicate_by_id,
    materialize_join_side,
    select_texts,
    exclude_doc_ids,
)
from certifeed.llm.words import (
    HashedTokens,
    tokenize_alphanumeric,
    chained,
    mix64,
    hash_ngrams,
)
from certifeed.operators.columns import union_all
from certifeed.workspace import materialize, materialize_with_metrics

# Approximate bytes of benchmark items per broadcast index.
INDEX_BYTES = 4 << 20
PASSAGE_WORDS, PASSAGE_OVERLAP = 128, 32
_COMPARISON_BATCH_WORDS = 1 << 18
# Reserved keys, stored alongside term and n-gram hashes, for the items' total passage and term counts.
_UNITS_KEY, _TERMS_KEY = 0, 1

_LEAK_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "bm25": pa.float64(),
        "copied_words": pa.int64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)
_LEAK_SCHEMA = ", ".join(
    f"{field.name} {'long' if field.type == pa.int64() else 'double'}"
    for field in _LEAK_ARROW_SCHEMA
)


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for deciding whether a document contains a benchmark item.

    An n-gram of `run_words` words is a template if it occurs in at least `template_items` distinct item
    texts. Only words outside templates are counted. A passage retrieves an item if it shares `min_terms`
    bigrams with those words. A word is copied if it belongs to an n-gram that also occurs in the document.
    An item has leaked if at least `min_copied` of its non-template words are copied, or if the copied
    fraction reaches `min_overlap` in both its question and its answer.

    An item that is shorter than one n-gram, or entirely template, has leaked only if all its words are
    copied. A single-word item only matches a document consisting of that word.
    """

    min_terms: int = 6
    run_words: int = 5
    min_copied: int = 13
    min_overlap: float = 0.8
    template_items: int = 3


def split_question_answer(benchmark: DataFrame) -> DataFrame:
    """Split each item's `text` into an `answer` (the last sentence) and a `question` (everything before it).

    A single-sentence item gets an empty answer.
    """
    question = regexp_extract("text", r"(?s)\A(.*[.?!:\n])\s++\S", 1)
    with_question = benchmark.select(
        "item_id", "text", coalesce(nullif(question, lit("")), "text").alias("question")
    )
    return with_question.selectExpr(
        "item_id", "question", "substring(text, length(question) + 1) AS answer"
    )


def _split_passages(words: HashedTokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into overlapping passages. Return their concatenated terms, lengths and source text indices."""
    stride = PASSAGE_WORDS - PASSAGE_OVERLAP
    counts = words.counts
    passage_counts = np.maximum(-((PASSAGE_OVERLAP - counts) // stride), counts > 0)
    text_idx = counts_to_segment_ids(passage_counts)
    starts = stride * concat_ranges(np.zeros_like(passage_counts), passage_counts)
    lengths = np.clip(counts[text_idx] - starts, 2, PASSAGE_WORDS) - 1
    terms = np.append(hash_ngrams(words.hashes, 2), np.uint64(0))
    single_word_offsets = words.offsets[:-1][counts == 1]
    terms[single_word_offsets] = words.hashes[single_word_offsets]
    return (
        terms[concat_ranges(words.offsets[text_idx] + starts, lengths)],
        lengths,
        text_idx,
    )


def _hash_ngrams(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Hash each n-gram of `size` words in the given spans. Return the hashes, start positions and span indices."""
    counts = np.maximum(lengths - size + 1, 0)
    positions = concat_ranges(starts, counts)
    return (
        mix64(reduce(chained, (hashes[positions + shift] for shift in range(size)))),
        positions,
        counts_to_segment_ids(counts),
    )


def _build_coverage_mask(length: int, starts: np.ndarray, size: int) -> np.ndarray:
    mask = np.zeros(length, bool)
    mask[starts[:, None] + np.arange(size)] = True
    return mask


def _hash_with_segment_id(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    return chained(hashes, mix64(owner.astype(np.uint64)))


def _extract_item_keys(items: DataFrame, ngram_size: int) -> DataFrame:
    """Emit (`part`, `key`, `amount`) rows for terms (once per passage), n-grams (once per item) and both totals."""

    def extract_keys(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = tokenize_alphanumeric(batch["text"])
        shard_ids = batch["part"]
        terms, lengths, passage_to_item = _split_passages(words)
        ngrams, _, ngram_to_item = _hash_ngrams(
            words.hashes, words.offsets[:-1], words.counts, ngram_size
        )
        passage_idx = counts_to_segment_ids(lengths)
        for keys, segment_ids, item_idx in (
            (terms, passage_idx, passage_to_item[passage_idx]),
            (ngrams, ngram_to_item, ngram_to_item),
        ):
            _, unique_idx = np.unique(
                _hash_with_segment_id(keys, segment_ids), return_index=True
            )
            yield pa.record_batch(
                [
                    shard_ids.take(item_idx[unique_idx]),
                    keys[unique_idx].view(np.int64),
                    np.ones_like(unique_idx),
                ],
                column_names,
            )
        for key, amounts in (
            (_UNITS_KEY, np.ones_like(lengths)),
            (_TERMS_KEY, lengths),
        ):
            yield pa.record_batch(
                [shard_ids.take(passage_to_item), np.full_like(lengths, key), amounts],
                column_names,
            )

    column_names = ["part", "key", "amount"]
    return items.select("part", "text").mapInArrow(
        lambda batches: chain.from_iterable(
            map(extract_keys, slice_text_batches(batches))
        ),
        "part long, key long, amount long",
    )


def _compute_collection_stats(items: DataFrame, ngram_size: int) -> DataFrame:
    """For each `key` in each `part`, compute its `total` over all distinct texts. Totals of 1 are omitted."""
    distinct_text_keys = _extract_item_keys(
        items.selectExpr("0L AS part", "text").distinct(), ngram_size
    )
    totals = materialize_join_side(
        distinct_text_keys.groupBy("key")
        .agg(F.sum("amount").alias("total"))
        .where("total > 1")
    )
    return materialize(
        _extract_item_keys(items, ngram_size)
        .drop("amount")
        .join(totals, "key")
        .distinct(),
        split_by="part",
    )


def _build_item_index(
    items: pa.Table, statistics: pa.Table, criteria: ContaminationCriteria
) -> dict | None:
    """Build an item index from plain values that can be broadcast. Return None if the items contain no words."""

    def lookup_totals(keys: np.ndarray) -> np.ndarray:
        return (
            statistics["total"]
            .take(pc.index_in(keys.view(np.int64), statistics["key"]))
            .fill_null(1)
            .to_numpy()
        )

    words = tokenize_alphanumeric(items["text"].combine_chunks())
    terms, lengths, passage_to_item = _split_passages(words)
    if not len(lengths):
        return None
    n_passages, n_terms = lookup_totals(np.array([_UNITS_KEY, _TERMS_KEY]))
    collection_stats = bm25.CollectionStats(
        n_passages, n_terms / n_passages, lookup_totals(terms)
    )

    ngrams, starts, _ = _hash_ngrams(
        words.hashes, words.offsets[:-1], words.counts, criteria.run_words
    )
    template_starts = starts[lookup_totals(ngrams) >= criteria.template_items]
    word_to_item = counts_to_segment_ids(words.counts)
    in_ngram, in_template = (
        _build_coverage_mask(len(words.hashes), positions, criteria.run_words)
        for positions in (starts, template_starts)
    )
    non_template = in_ngram & ~in_template
    requires_full_match = np.bincount(word_to_item, non_template, len(items)) == 0
    # A bigram is searchable if it has a non-template word. If an item must match in full, its rarest bigram suffices.
    searchable = (
        _split_passages(HashedTokens(non_template.astype(np.uint64), words.offsets))[0]
        != 0
    )
    rarest_idx = np.lexsort((collection_stats.holders, counts_to_segment_ids(lengths)))[
        counts_to_offsets(lengths)[:-1]
    ]
    searchable[rarest_idx[requires_full_match[passage_to_item]]] = True
    return {
        "index": tuple(
            bm25.build_index(
                terms, lengths, collection_stats, criteria.min_terms, searchable
            )
        ),
        "item_of_unit": passage_to_item,
        "item_ids": items["item_id"].combine_chunks(),
        "words": tuple(words),
        "counted": non_template | requires_full_match[word_to_item],
        "needed_whole": requires_full_match,
        "question_words": tokenize_alphanumeric(
            items["question"].combine_chunks()
        ).counts,
    }


def _retrieve_candidates(
    words: HashedTokens, index: dict
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query the index with every passage. Return each candidate (text, item) pair with its highest score."""
    terms, lengths, passage_to_row = _split_passages(words)
    empty_hits = bm25.Hits(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    query_idx, unit_idx, scores = map(
        np.concatenate,
        zip(
            empty_hits,
            *bm25.search(bm25.InvertedIndex(*index["index"]), terms, lengths),
        ),
    )
    row_idx = passage_to_row[query_idx]
    item_idx = index["item_of_unit"][unit_idx]
    score_order = np.argsort(-scores)
    best_idx = score_order[
        np.unique(
            (row_idx * len(index["item_ids"]) + item_idx)[score_order],
            return_index=True,
        )[1]
    ]
    return row_idx[best_idx], item_idx[best_idx], scores[best_idx]


def _measure_ngram_overlap(
    words: HashedTokens,
    rows: np.ndarray,
    index: dict,
    starts: np.ndarray,
    ends: np.ndarray,
    ngram_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each span of item words with its paired text. A span shorter than `ngram_size` is one n-gram.

    Return the copied and total word counts per span, including only words in the index's `counted` mask.
    """
    lengths = ends - starts
    offsets = counts_to_offsets(lengths)
    sizes = np.minimum(lengths, ngram_size)
    is_copied = np.zeros(offsets[-1], bool)
    for size in np.unique(sizes[sizes > 0]).tolist():
        span_idx = np.flatnonzero(sizes == size)
        text_idx = sorted_distinct(rows[span_idx])
        text_ngrams, _, ngram_to_text = _hash_ngrams(
            words.hashes, words.offsets[text_idx], words.counts[text_idx], size
        )
        item_ngrams, positions, ngram_to_span = _hash_ngrams(
            HashedTokens(*index["words"]).hashes,
            starts[span_idx],
            lengths[span_idx],
            size,
        )
        is_match = np.isin(
            _hash_with_segment_id(item_ngrams, rows[span_idx][ngram_to_span]),
            _hash_with_segment_id(text_ngrams, text_idx[ngram_to_text]),
        )
        is_copied |= _build_coverage_mask(
            len(is_copied),
            (positions + (offsets[:-1] - starts)[span_idx][ngram_to_span])[is_match],
            size,
        )
    is_counted = index["counted"][concat_ranges(starts, lengths)]
    return np.diff(counts_to_offsets(is_copied & is_counted)[offsets]), np.diff(
        counts_to_offsets(is_counted)[offsets]
    )


def _find_batch_leaks(
    batch: pa.RecordBatch, index: dict, criteria: ContaminationCriteria
) -> Iterator[pa.RecordBatch]:
    """Retrieve candidate items for every passage in a batch, then verify them in chunks against the full texts."""
    words = tokenize_alphanumeric(batch["text"])
    item_words = HashedTokens(*index["words"])
    candidates = _retrieve_candidates(words, index)
    for bounds in split_by_weight(
        item_words.counts[candidates[1]], _COMPARISON_BATCH_WORDS
    ):
        row_idx, item_idx, scores = (column[slice(*bounds)] for column in candidates)
        starts, ends = item_words.offsets[item_idx], item_words.offsets[item_idx + 1]
        answer_starts = starts + index["question_words"][item_idx]
        (n_copied, n_counted), *qa_counts = (
            _measure_ngram_overlap(words, row_idx, index, *span, criteria.run_words)
            for span in ((starts, ends), (starts, answer_starts), (answer_starts, ends))
        )
        overlaps = [
            np.ma.masked_where(total == 0, matched / np.maximum(total, 1))
            for matched, total in qa_counts
        ]
        meets_min_overlap = np.all(
            [overlap.filled(1) >= criteria.min_overlap for overlap in overlaps], axis=0
        )
        is_partial_match = (n_copied >= criteria.min_copied) | (
            meets_min_overlap & (n_copied > 0)
        )
        columns = [
            batch["doc_id"].take(row_idx),
            index["item_ids"].take(item_idx),
            scores.round(9),
            n_copied,
            *overlaps,
        ]
        scored_pairs = pa.record_batch(
            list(map(pa.array, columns)), schema=_LEAK_ARROW_SCHEMA
        )
        yield scored_pairs.filter(
            np.where(
                index["needed_whole"][item_idx], n_copied == n_counted, is_partial_match
            )
        )


def _scan_for_leaks(
    texts: DataFrame, index: dict, criteria: ContaminationCriteria
) -> DataFrame:
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)

    def scan_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.concat_batches(
            [
                pa.RecordBatch.from_pylist([], _LEAK_ARROW_SCHEMA),
                *_find_batch_leaks(batch, broadcast_index.value, criteria),
            ]
        )

    try:
        return materialize(map_texts(texts, scan_batch, _LEAK_SCHEMA))
    finally:
        broadcast_index.destroy()


def _iter_item_indexes(
    items: DataFrame, criteria: ContaminationCriteria
) -> Iterator[dict]:
    """Split the items into shards of bounded size and yield an index for each."""
    items, metrics = materialize_with_metrics(
        items.selectExpr(
            "bigint(item_id)",
            "string(question)",
            "concat_ws(' ', question, answer) AS text",
        ).distinct(),
        size=expr("coalesce(sum(octet_length(text) + 8), 0)"),
    )
    n_shards = math.ceil(metrics["size"] / INDEX_BYTES)
    sharded_items = items.withColumn(
        "part", pmod(xxhash64(*items.columns), lit(max(n_shards, 1)))
    )
    statistics = _compute_collection_stats(sharded_items, criteria.run_words)
    for shard_id in range(n_shards):
        shard_items, shard_stats = (
            df.where(col("part") == shard_id).toArrow()
            for df in (sharded_items, statistics)
        )
        if index := _build_item_index(
            shard_items.sort_by([(name, "ascending") for name in items.columns]),
            shard_stats,
            criteria,
        ):
            yield index


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Return verified (`doc_id`, `item_id`) leaks, evaluating each row of `docs` independently.

    `items` must have `item_id`, `question` and `answer`. Each pair includes the highest passage `bm25` score,
    `copied_words`, `question_overlap` and `answer_overlap`. An overlap is null if that field has no counted
    words. Matching ignores case, punctuation and spacing. Null questions and answers are treated as empty,
    and duplicate items count once. Distinct items that share an `item_id` are evaluated separately.
    """
    shard_leaks = [
        _scan_for_leaks(select_texts(docs), index, criteria)
        for index in _iter_item_indexes(items, criteria)
    ]
    return union_all(
        shard_leaks or [docs.sparkSession.createDataFrame([], _LEAK_SCHEMA)]
    )


def build_contamination_report(
    docs: DataFrame,
    items: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Return a `contaminated` flag, the leaked item count (`n_items`) and the worst leak for each `doc_id`.

    The worst leak has the most copied words, with ties broken by smallest `item_id`. Its columns match
    `find_leaks` and are null for clean documents. Null and empty texts are clean, as are all documents if
    `items` is empty. Texts are never truncated. Rows with a null `doc_id` are dropped, and duplicate ids
    keep the greatest text. Other columns are ignored, and empty input returns an empty result.
    """
    texts = deduplicate_by_id(select_texts(docs))
    leaks = find_leaks(texts, items, criteria)
    worst_leak = min_by(
        struct(*leaks.columns[1:]), struct(-col("copied_words"), "item_id")
    )
    leak_summary = leaks.groupBy("doc_id").agg(
        count("*").alias("n_items"), worst_leak.alias("worst")
    )
    return texts.join(leak_summary, "doc_id", "left").selectExpr(
        "doc_id",
        "worst IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "worst.*",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Return the documents that `build_contamination_report` considers clean, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_doc_ids(docs, find_leaks(docs, items, criteria))
