"""Derive word-level labels from document-level labels.

A *marker* is a word whose surface form or stem is far more frequent in toxic documents than
expected by chance. Its occurrences in toxic documents are tagged as training data for a tagger.
"""

import numpy as np

from tallycast.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    parent_indices,
    run_starts_and_sizes,
)
from tallycast.llm.shingles import Shingling
from tallycast.llm.texts import Texts

# Thresholds for tagging a word or stem based on document labels alone.
MIN_ODDS_RATIO = 12.0
MIN_EVIDENCE_LOG_ODDS = 4.0
MIN_SUPPORT = 3
MAX_TERM_COUNT = 3
MAX_SEARCHES = 8


def derive_tags(
    text_batches: list[Texts],
    is_toxic: np.ndarray,
    n_words: np.ndarray,
    term_ids: np.ndarray,
    hashes: np.ndarray,
) -> np.ndarray:
    """Return a mask of the words to tag. The features of word ``i`` are ``hashes[term_ids[i]]``.

    Common insults account for most toxic texts, which makes rare ones hard to detect. The search is
    therefore repeated, excluding texts that already contain a marker. The few remaining texts may
    also share a language or topic, so later iterations accept only the top-scoring terms.
    """
    source_ids = np.repeat(2 * _near_duplicate_groups(text_batches) + is_toxic, n_words)
    in_toxic_text = np.repeat(is_toxic, n_words)
    offsets = sizes_to_offsets(n_words)
    tags = np.zeros(len(term_ids), bool)
    is_untagged = np.ones(len(n_words), bool)
    for iteration in range(MAX_SEARCHES):
        if not n_words[is_untagged & is_toxic].any():
            break
        search_mask = np.repeat(is_untagged, n_words)
        log_odds = _best_feature_log_odds(
            term_ids[search_mask], source_ids[search_mask], hashes
        )
        if log_odds.max() < MIN_EVIDENCE_LOG_ODDS:
            break
        is_marker = log_odds >= (log_odds.max() if iteration else MIN_EVIDENCE_LOG_ODDS)
        tags |= is_marker[term_ids] & in_toxic_text
        is_untagged[
            np.searchsorted(offsets, np.flatnonzero(tags), side="right") - 1
        ] = False
    return tags


def _near_duplicate_groups(text_batches: list[Texts]) -> np.ndarray:
    """Assign group ids by minimum shingle hash, which near-duplicate texts usually share."""
    minhashes = []
    for shingles, counts in map(Shingling().hashes, text_batches):
        minhashes.append(np.full(len(counts), np.iinfo(np.uint64).max))
        np.minimum.at(minhashes[-1], parent_indices(counts), shingles)
    return np.unique(np.concatenate(minhashes), return_inverse=True)[1].astype(np.int32)


def _best_feature_log_odds(
    term_ids: np.ndarray, source_ids: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return the log-odds against chance of each term's strongest toxicity feature.

    Each word's source id encodes its near-duplicate group and is odd if its text is toxic.
    Duplicates count as one source; otherwise all their rare words would appear toxic.
    """
    term_keys, term_counts = _capped_value_counts(
        term_ids.astype(np.int64) << 32 | source_ids
    )
    terms = (term_keys >> 32).astype(np.int32)
    sources = term_keys.astype(np.int32)
    base_rate = np.clip(
        term_counts[sources % 2 == 1].sum() / max(term_counts.sum(), 1), 1e-6, 1 - 1e-6
    )

    best_log_odds = np.zeros(len(hashes))
    for column in hashes.T:
        feature_ids = np.unique(column, return_inverse=True)[1]
        keys, key_counts = _capped_value_counts(
            np.repeat(feature_ids[terms] << 32 | sources, term_counts)
        )
        starts = run_starts_and_sizes(run_start_mask(keys >> 32))[0]
        n_total, n_toxic, support = (
            np.add.reduceat(counts, starts, dtype=np.int64)
            for counts in (key_counts, key_counts * (keys & 1), keys & 1)
        )
        n_clean = n_total - n_toxic
        log_likelihood_ratio = n_toxic * np.log(
            np.maximum(n_toxic, 1) / (n_total * base_rate)
        )
        log_likelihood_ratio += n_clean * np.log(
            np.maximum(n_clean, 1) / (n_total * (1 - base_rate))
        )
        # Correct for multiple comparisons across the features that are at least as frequent.
        n_comparisons = len(n_total) - np.searchsorted(np.sort(n_total), n_total)
        meets_odds_ratio = (
            n_toxic * (1 - base_rate) >= MIN_ODDS_RATIO * n_clean * base_rate
        )
        log_odds = np.zeros(len(hashes))
        is_eligible = meets_odds_ratio & (support >= MIN_SUPPORT)
        log_odds[keys[starts] >> 32] = is_eligible * (
            log_likelihood_ratio - np.log(n_comparisons)
        )
        best_log_odds = np.maximum(best_log_odds, log_odds[feature_ids])
    return best_log_odds


def _capped_value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and their counts, capped since further repeats add no evidence."""
    values.sort()
    counts = np.ones(len(values), np.uint8)
    for shift in range(1, MAX_TERM_COUNT):
        counts[:-shift] += values[:-shift] == values[shift:]
    is_run_start = run_start_mask(values)
    return values[is_run_start], counts[is_run_start]
