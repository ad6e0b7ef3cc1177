"""Brute-force reference implementations of the corpus operators, plus a synthetic text generator."""

import hashlib
import math
import random
import re
import string
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate random pseudo-words. Each seed produces a different sequence."""
    rng = random.Random(seed)
    letters = ["bdgklmnprstv", "aeio", "bdgklmnprstv", "aeiou", "bdgklm"]
    return ["".join(map(rng.choice, letters)) for _ in range(n_words)]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))


def shingles(text: str | None, length: int = 5) -> set[tuple[str, ...]]:
    words = split_on_whitespace(text)
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, 1))
    } - {()}


def near_duplicates(texts: dict[int, str | None], threshold_pct: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlap_counts = Counter()
    for group, n_shingles in Counter(map(tuple, inverted_index.values())).items():
        overlap_counts.update(dict.fromkeys(combinations(group, 2), n_shingles))
    components = {doc_id: {doc_id} for doc_id in texts}
    for (a, b), overlap in overlap_counts.items():
        if (
            100 * overlap
            >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and b not in components[a]
        ):
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in components.items()
    ]


def top_inner_products(
    vectors: dict[int, list | None], query_ids: list[int], k: int
) -> list[tuple]:
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in vectors.items()
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    results = []
    for query_id in set(query_ids) & set(quantized):
        scores = [
            (-sum(map(int.__mul__, quantized[query_id], quantized[other_id])), other_id)
            for other_id in quantized
            if other_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def split_alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def benchmark_overlap(
    docs: list[tuple], items: list[tuple], length: int = 10
) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_alphanumeric_words(text)
        for start in range(max(len(words) - length + 1, 1) if words else 0):
            ngram_index[tuple(words[start : start + length])] |= (
                {str(item_id)} if item_id is not None else set()
            )
    results = []
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in docs:
        words = split_alphanumeric_words(text)
        matched_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in ngram_index:
                    matched_positions.update(range(start, start + size))
                    item_ids |= ngram_index[ngram]
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(item_ids),
                sha256(",".join(sorted(item_ids))),
                bool(matched_positions),
            )
        )
    return results


def token_ids(
    texts: list[str | None], tokenizer_path: str, eos_id: int
) -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]


def token_checksums(docs: list[tuple], tokenizer_path: str, eos_id: int) -> list[tuple]:
    doc_ids, texts = zip(*sorted(docs, key=lambda doc: doc[0]), strict=True)
    results, offset = [], 0
    for doc_id, ids in zip(
        doc_ids, token_ids(texts, tokenizer_path, eos_id), strict=True
    ):
        results.append((doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        offset += len(ids)
    return results
