"""Weak-supervision voters (labeling functions) for toxicity, and the classifier features derived from them."""

import string
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillsight.llm.kernels.arrays import TokenizedTexts, iter_chunks, split_words

CLEAN, ABSTAIN, TOXIC = 0, 1, 2

# A term is either a whole word or a prefix of one of these lengths followed by "*".
PREFIX_LENGTHS = (3, 4, 5, 6, 7)

# Cap on a word's count per text during term mining, so that one repetitive text cannot make it a term.
MAX_REPEATS = 2

# Sliding window size and minimum hits per window. Scoring the worst window keeps long texts from diluting a burst.
PASSAGE_WORDS, OUTBURST_HITS = 256, 4

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_TYPOGRAPHIC_PUNCTUATION = "¡¿«»‹›‘’‚“”„–—…·•\xa0"


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words with punctuation removed."""
    filled = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = pa.concat_arrays([filled]).buffers()
    cleaned_data = pa.py_buffer(data.to_pybytes().translate(_PUNCTUATION_TO_SPACE))
    words = split_words(
        pa.Array.from_buffers(
            pa.large_string(), len(filled), [None, offsets, cleaned_data]
        )
    )
    vocab = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary), _TYPOGRAPHIC_PUNCTUATION
    ).dictionary_encode()
    return TokenizedTexts(
        vocab.dictionary.cast(pa.string()),
        vocab.indices.to_numpy()[words.codes],
        words.bounds,
    )


def _iter_term_forms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the whole words, then their prefixes of each length (null where the word is too short)."""
    yield vocabulary
    lengths = pc.utf8_length(vocabulary)
    for length in PREFIX_LENGTHS:
        prefixes = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater_equal(lengths, length), prefixes, None)


def _count_occurrences(
    words: TokenizedTexts, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word code, text index and count of each distinct (word, text) pair at the given positions."""
    n_texts = len(words.bounds) - 1
    text_ids = np.searchsorted(words.bounds, positions, "right") - 1
    pair_keys, counts = np.unique(
        words.codes[positions].astype(np.int64) * n_texts + text_ids, return_counts=True
    )
    return pair_keys // n_texts, pair_keys % n_texts, counts


def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate ``text`` into partial counts ``term, uses, all_uses, documents``.

    ``uses`` caps each word at :data:`MAX_REPEATS` per text, while ``all_uses`` is uncapped. Rows with an empty term
    hold the total word and document counts.
    """
    for chunk in iter_chunks(batches, "text"):
        words = split_normalized_words(chunk["text"])
        n_words = len(words.codes)
        yield pa.record_batch(
            {
                "term": [""],
                "uses": [n_words],
                "all_uses": [n_words],
                "documents": [len(chunk)],
            }
        )
        word_codes, text_ids, counts = _count_occurrences(words, np.arange(n_words))
        capped_counts = np.minimum(counts, MAX_REPEATS)
        for forms in _iter_term_forms(words.vocabulary):
            terms = pc.if_else(pc.equal(forms, ""), None, forms).dictionary_encode()
            term_codes = terms.indices.fill_null(-1).to_numpy()[word_codes]
            n_terms = len(terms.dictionary)
            is_valid = term_codes >= 0
            pairs = np.sort(
                term_codes[is_valid].astype(np.int64) * len(chunk) + text_ids[is_valid]
            )
            yield pa.record_batch(
                {
                    "term": terms.dictionary,
                    "uses": np.bincount(
                        term_codes[is_valid], capped_counts[is_valid], n_terms
                    ).astype(np.int64),
                    "all_uses": np.bincount(
                        term_codes[is_valid], counts[is_valid], n_terms
                    ).astype(np.int64),
                    "documents": np.bincount(
                        pairs[np.diff(pairs, prepend=-1) > 0] // len(chunk),
                        minlength=n_terms,
                    ),
                }
            )


@dataclass(frozen=True)
class Lexicon:
    """Terms that indicate toxicity, with their baseline hit rate per word of clean text.

    Votes toxic when a text has at least ``min_hits`` hits and significantly exceeds the baseline. A ``complete``
    lexicon is intended to cover all toxic texts, so it also votes clean when the hits are consistent with the
    baseline. In all other cases the lexicon abstains.
    """

    name: str
    terms: tuple[str, ...]
    clean_rate: float = 1e-4
    min_hits: int = 2
    complete: bool = False

    def __post_init__(self) -> None:
        if any(
            term.endswith("*") and len(term) - 1 not in PREFIX_LENGTHS
            for term in self.terms
        ):
            raise ValueError(f"a stem has one of the lengths {PREFIX_LENGTHS}")


class VotesAndFeatures(NamedTuple):
    """The ``votes`` of all voters and the classifier ``features``, with one row per text."""

    votes: np.ndarray
    features: np.ndarray


# Log-likelihood ratio thresholds in nats: the minimum for a toxic vote and the maximum for a clean vote.
SURPRISING, UNSURPRISING = 4.5, 2.0


@dataclass(frozen=True)
class VoterEnsemble:
    """An ensemble of lexicon voters and pattern voters. A pattern voter votes toxic when its RE2 regex matches."""

    lexicons: tuple[Lexicon, ...]
    patterns: Mapping[str, str] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [*(lexicon.name for lexicon in self.lexicons), *self.patterns]

    @property
    def n_features(self) -> int:
        return 2 * len(self.lexicons) + len(self.patterns)

    def examine(self, texts: pa.Array) -> VotesAndFeatures:
        words = split_normalized_words(texts)
        in_lexicon = self._fits(words.vocabulary)
        hits = _count_hits(words, in_lexicon)
        n_words = np.maximum(np.diff(words.bounds), 1)[:, None]
        log_ratio = np.maximum(
            self._surprise(hits, n_words), self._worst_passage(words, in_lexicon)
        )
        has_min_hits = hits >= np.array([lexicon.min_hits for lexicon in self.lexicons])
        is_clean = np.array([lexicon.complete for lexicon in self.lexicons], bool) & (
            log_ratio <= UNSURPRISING
        )
        votes = np.where(
            has_min_hits & (log_ratio >= SURPRISING),
            TOXIC,
            np.where(is_clean, CLEAN, ABSTAIN),
        )

        pattern_matches = np.zeros((len(texts), len(self.patterns)), bool)
        for column, pattern in enumerate(self.patterns.values()):
            pattern_matches[:, column] = np.asarray(
                pc.match_substring_regex(texts, pattern).fill_null(False)
            )
        # Zero out features below min_hits. Clean training texts have no mined words, so one hit would be overweighted.
        strength = np.log1p(log_ratio)
        density = np.log1p(100 * hits / n_words)
        return VotesAndFeatures(
            np.hstack([votes, np.where(pattern_matches, TOXIC, ABSTAIN)]).astype(
                np.int8
            ),
            np.hstack(
                [strength * has_min_hits, density * has_min_hits, pattern_matches]
            ).astype(np.float32),
        )

    def _surprise(self, hits: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return the one-sided Poisson log-likelihood ratio of the observed hit rate against the clean rate."""
        expected = n_words * np.array([lexicon.clean_rate for lexicon in self.lexicons])
        clipped_hits = np.maximum(hits, expected)
        return clipped_hits * np.log(clipped_hits / expected) - (
            clipped_hits - expected
        )

    def _worst_passage(
        self, words: TokenizedTexts, in_lexicon: np.ndarray
    ) -> np.ndarray:
        """Return the worst passage's log-likelihood ratio per text and lexicon, corrected for the passage count."""
        n_passages = np.maximum(-(-np.diff(words.bounds) // PASSAGE_WORDS), 1)
        hits = _max_passage_hits(words, in_lexicon)
        return (
            self._surprise(hits, PASSAGE_WORDS) * (hits >= OUTBURST_HITS)
            - np.log(n_passages)[:, None]
        )

    def _fits(self, vocabulary: pa.Array) -> np.ndarray:
        """Return a word-by-lexicon mask of the words that match a lexicon term exactly or by prefix."""
        terms = pa.array(
            sorted(
                set(chain.from_iterable(lexicon.terms for lexicon in self.lexicons))
            ),
            pa.string(),
        )
        term_mask = np.zeros((len(terms) + 1, len(self.lexicons)), bool)
        for column, lexicon in enumerate(self.lexicons):
            term_mask[
                pc.index_in(pa.array(lexicon.terms, pa.string()), terms).to_numpy(),
                column,
            ] = True
        in_lexicon = np.zeros((len(vocabulary), len(self.lexicons)), bool)
        for forms in _iter_term_forms(vocabulary):
            in_lexicon |= term_mask[
                pc.index_in(forms, terms).fill_null(len(terms)).to_numpy()
            ]
        return in_lexicon


def _count_hits(words: TokenizedTexts, in_lexicon: np.ndarray) -> np.ndarray:
    """Count the matching words per text and lexicon, including repeats."""
    word_codes, text_ids, counts = _count_occurrences(
        words, np.flatnonzero(in_lexicon.any(axis=1)[words.codes])
    )
    hits = np.zeros((len(words.bounds) - 1, in_lexicon.shape[1]), np.int64)
    np.add.at(hits, text_ids, in_lexicon[word_codes] * counts[:, None])
    return hits


def _max_passage_hits(words: TokenizedTexts, in_lexicon: np.ndarray) -> np.ndarray:
    """Return the maximum hit count in any window of :data:`PASSAGE_WORDS` words, per text and lexicon.

    Sliding a window forward to its first hit never loses a hit, so only windows that start at a hit are checked.
    """
    max_hits = np.zeros((len(words.bounds) - 1, in_lexicon.shape[1]), np.int64)
    starts = np.flatnonzero(in_lexicon.any(axis=1)[words.codes])
    codes = words.codes[starts]
    text_ids = np.searchsorted(words.bounds, starts, "right") - 1
    ends = np.minimum(starts + PASSAGE_WORDS, words.bounds[text_ids + 1])
    for column in range(in_lexicon.shape[1]):
        idx = np.flatnonzero(in_lexicon[codes, column])
        np.maximum.at(
            max_hits[:, column],
            text_ids[idx],
            np.searchsorted(starts[idx], ends[idx]) - np.arange(len(idx)),
        )
    return max_hits
