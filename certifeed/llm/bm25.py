"""A BM25 inverted index with batched query evaluation using block-max WAND (Ding and Suel, 2011).

Each indexed document (`unit`) has its own score threshold for retrieval (`floors`). Posting weights are
normalized by their document's threshold, so that all searches share a threshold of 1.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from certifeed.llm.batches import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    sorted_distinct,
    split_by_weight,
)

K1, B = 1.2, 0.75
# All posting lists share the same block boundaries, at document ids that are multiples of this.
DOCS_PER_BLOCK = 16
_FILTER_BITS = 23
_MAX_CURSORS = 1 << 20
_THRESHOLD = 1 - 1e-9


class Hits(NamedTuple):
    query: np.ndarray
    unit: np.ndarray
    score: np.ndarray


class InvertedIndex(NamedTuple):
    """Postings sorted by the key `term * len(floors) + doc`. A run is one term's postings within one block."""

    vocabulary: np.ndarray
    may_be_known: np.ndarray
    floors: np.ndarray
    posting_keys: np.ndarray
    posting_weights: np.ndarray
    runs_of_term: np.ndarray
    run_offsets: np.ndarray
    run_blocks: np.ndarray
    run_maxima: np.ndarray


class CollectionStats(NamedTuple):
    """Collection-wide statistics for indexing one shard. `holders` is the document frequency of each input term."""

    n_units: int
    mean_length: float
    holders: np.ndarray


def build_index(
    terms: np.ndarray,
    lengths: np.ndarray,
    stats: CollectionStats,
    min_terms: int,
    searchable: np.ndarray,
) -> InvertedIndex:
    """Index the `searchable` terms of documents given as concatenated term hashes and positive `lengths`.

    A document's threshold is the score of its `min_terms` lowest-weighted searchable terms, or of the lower half
    if that is fewer. A query that shares that many distinct searchable terms with it is guaranteed to retrieve it.
    """
    n_docs = len(lengths)
    vocabulary, term_ids = np.unique(terms, return_inverse=True)
    occurrences = term_ids * n_docs + counts_to_segment_ids(lengths)
    keys, first_indices, term_freq = np.unique(
        occurrences, return_index=True, return_counts=True
    )
    is_indexed = np.isin(keys, occurrences[searchable])
    keys = keys[is_indexed]
    doc_freq = stats.holders[first_indices[is_indexed]]
    term_freq = term_freq[is_indexed]
    term, doc = np.divmod(keys, n_docs)
    idf = np.log1p((stats.n_units - doc_freq + 0.5) / (doc_freq + 0.5))
    weights = (
        idf
        * term_freq
        * (K1 + 1)
        / (term_freq + K1 * (1 - B + B * lengths[doc] / stats.mean_length))
    )

    n_distinct = np.bincount(doc)
    n_required = np.minimum((n_distinct + 1) // 2, min_terms)
    lowest_weighted = np.lexsort((weights, doc))[
        concat_ranges(counts_to_offsets(n_distinct)[:-1], n_required)
    ]
    thresholds = np.bincount(doc[lowest_weighted], weights[lowest_weighted], n_docs)
    weights /= thresholds[doc]

    block = doc // DOCS_PER_BLOCK
    run_starts = np.flatnonzero(np.diff(term * n_docs + block, prepend=-1))
    term_filter = np.zeros(1 << _FILTER_BITS, bool)
    term_filter[vocabulary[term] >> (64 - _FILTER_BITS)] = True
    return InvertedIndex(
        vocabulary=vocabulary,
        may_be_known=term_filter,
        floors=thresholds,
        posting_keys=keys,
        posting_weights=weights,
        runs_of_term=counts_to_offsets(
            np.bincount(term[run_starts], minlength=len(vocabulary))
        ),
        run_offsets=np.append(run_starts, len(keys)),
        run_blocks=block[run_starts],
        run_maxima=np.maximum.reduceat(weights, run_starts),
    )


def _match_query_terms(
    index: InvertedIndex, terms: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (query, term id) pairs for query terms found in the index."""
    positions = np.flatnonzero(
        index.may_be_known[(terms >> (64 - _FILTER_BITS)).view(np.int64)]
    )
    term_ids = np.searchsorted(index.vocabulary, terms[positions])
    in_vocab = index.vocabulary.take(term_ids, mode="clip") == terms[positions]
    query = np.searchsorted(np.cumsum(lengths), positions[in_vocab], side="right")
    return np.divmod(
        sorted_distinct(query * len(index.vocabulary) + term_ids[in_vocab]),
        len(index.vocabulary),
    )


def _run_wand(
    index: InvertedIndex, query: np.ndarray, run: np.ndarray
) -> Iterator[Hits]:
    """Run WAND with one cursor per given run. Each (query, block) pair is one scan; all scans advance in lockstep."""
    n_docs = len(index.floors)
    scan_keys, scan = np.unique(
        query * n_docs + index.run_blocks[run], return_inverse=True
    )
    # Most blocks are pruned entirely because their score upper bound is below the threshold.
    is_candidate = np.bincount(scan, index.run_maxima[run]) >= _THRESHOLD
    run = run[is_candidate[scan]]
    scan = (np.cumsum(is_candidate) - 1)[scan[is_candidate[scan]]]
    query, block = np.divmod(scan_keys[is_candidate], n_docs)
    cursor = index.run_offsets[run]

    while len(cursor):
        term, doc = np.divmod(index.posting_keys[cursor], n_docs)
        upper_bounds = np.bincount(
            scan * DOCS_PER_BLOCK + doc % DOCS_PER_BLOCK,
            index.run_maxima[run],
            len(query) * DOCS_PER_BLOCK,
        )
        reaches_threshold = (
            upper_bounds.reshape(-1, DOCS_PER_BLOCK).cumsum(axis=1) >= _THRESHOLD
        )
        pivot = block * DOCS_PER_BLOCK + reaches_threshold.argmax(axis=1)

        pivot_keys = term * n_docs + pivot[scan]
        cursor = np.maximum(cursor, np.searchsorted(index.posting_keys, pivot_keys))
        on_pivot = index.posting_keys.take(cursor, mode="clip") == pivot_keys
        scores = np.bincount(
            scan[on_pivot], index.posting_weights[cursor[on_pivot]], len(query)
        )
        is_hit = scores >= _THRESHOLD
        yield Hits(
            query[is_hit], pivot[is_hit], scores[is_hit] * index.floors[pivot[is_hit]]
        )

        cursor += on_pivot
        is_active = reaches_threshold[scan, -1] & (cursor < index.run_offsets[run + 1])
        cursor = cursor[is_active]
        run = run[is_active]
        scan = scan[is_active]


def search(
    index: InvertedIndex, terms: np.ndarray, lengths: np.ndarray
) -> Iterator[Hits]:
    """Retrieve every document whose BM25 score reaches its threshold. Queries use the same format as documents."""
    query, term = _match_query_terms(index, terms, lengths)
    first_run = index.runs_of_term[term]
    n_runs = index.runs_of_term[term + 1] - first_run
    for query_range in split_by_weight(
        np.bincount(query, n_runs).astype(np.int64), _MAX_CURSORS
    ):
        chunk = slice(*np.searchsorted(query, query_range))
        yield from _run_wand(
            index,
            np.repeat(query[chunk], n_runs[chunk]),
            concat_ranges(first_run[chunk], n_runs[chunk]),
        )
