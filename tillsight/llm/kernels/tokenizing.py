"""Encode texts to token ids, without truncation, using a Hugging Face ``tokenizers`` definition."""

import json
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillsight.llm.kernels.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    iter_chunks,
    release_memory,
    spans,
    split_words,
    to_blobs,
)

# Number of chunks whose distinct words are encoded together, and number of words per tokenizer call.
CHUNKS_PER_ROUND = 10
WORDS_PER_CALL = 64
# Never occurs within a word, so it can be added as a special token that delimits each word's ids.
WORD_SEPARATOR = "\n"
# Trailing punctuation that is encoded separately from the preceding word.
PUNCTUATION_MARKS = ".,;:!?)*#$%&"

# Context-independent normalizers, and pre-tokenizers that drop whitespace and split off punctuation.
# All of them leave runs of the letters a-z unchanged.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WHITESPACE_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "BertPreTokenizer"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def supports_per_word_encoding(tokenizer_json: str) -> bool:
    """Return whether encoding word by word is guaranteed to produce the same ids as encoding the whole text."""
    config = json.loads(tokenizer_json)

    def get_steps(section: str, sequence_key: str) -> list[dict]:
        return (
            config[section].get(sequence_key, [config[section]])
            if config.get(section)
            else []
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and any(step in _WHITESPACE_PRE_TOKENIZERS for step in pre_tokenizers[:1])
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in pre_tokenizers[1:]
        )
        and all(
            re.fullmatch(r"<[\w|/]+>|\[\w+\]", token["content"])
            for token in config.get("added_tokens", [])
        )
        and not config["model"].get("dropout")
    )


class Encoded(NamedTuple):
    """The concatenated token ids of several texts, with the token count of each text."""

    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, sequences: Iterable[list[int]]) -> "Encoded":
        ids, lengths = array("I"), array("q")
        for sequence in sequences:
            ids.fromlist(sequence)
            lengths.append(len(sequence))
        return cls(np.asarray(ids), np.asarray(lengths))

    def take(self, indices: np.ndarray) -> "Encoded":
        lengths = self.lengths[indices]
        return Encoded(
            self.ids[spans(lengths_to_offsets(self.lengths)[indices], lengths)], lengths
        )

    def spell(self, words: TokenizedTexts) -> "Encoded":
        """Encode the texts in ``words`` by lookup. ``self`` must be the encoding of their vocabulary."""
        ids, lengths = self.take(words.codes)
        return Encoded(ids, np.diff(lengths_to_offsets(lengths)[words.bounds]))


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> Encoded:
    """Encode one text per call so that the tokenizer stays on the task's own core."""
    batches = (
        tokenizer.encode_batch_fast([text.as_py() or ""], add_special_tokens=False)
        for text in texts
    )
    return Encoded.of(encoding.ids for (encoding,) in batches)


def _encode_pieces(tokenizer: Tokenizer, pieces: pa.Array) -> Encoded:
    """Encode plain lowercase words directly with the model, and batch the rest through the full pipeline."""
    is_plain = np.asarray(pc.match_substring_regex(pieces, "^[a-z]+$"))
    model = tokenizer.model
    plain = Encoded.of(
        [token.id for token in model.tokenize(word)]
        for word in np.asarray(pieces.filter(is_plain))
    )

    delimited = pc.binary_join_element_wise(
        pieces.filter(~is_plain).cast(pa.string()), WORD_SEPARATOR, ""
    )
    word_batches = pa.ListArray.from_arrays(
        [*range(0, len(delimited), WORDS_PER_CALL), len(delimited)], delimited
    )
    ids = _encode_texts(tokenizer, pc.binary_join(word_batches, "")).ids
    is_separator = ids == tokenizer.token_to_id(WORD_SEPARATOR)
    non_plain = Encoded(
        ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
    )
    combined = Encoded(*map(np.concatenate, zip(plain, non_plain, strict=True)))
    return combined.take(
        np.where(is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain))
        - 1
    )


def _encode_vocabulary(tokenizer: Tokenizer, vocabulary: pa.Array) -> Encoded:
    """Encode each vocabulary word, releasing large temporaries between steps to limit the worker's peak memory."""
    release_memory()
    pieces = split_words(
        pc.replace_substring_regex(
            vocabulary, f"([a-z])([{PUNCTUATION_MARKS}]+)$", r"\1 \2"
        )
    )
    release_memory()
    encoded = _encode_pieces(tokenizer, pieces.vocabulary)
    release_memory()
    return encoded.spell(pieces)


def _encode_by_word(
    tokenizer: Tokenizer, chunks: Sequence[TokenizedTexts]
) -> Iterator[Encoded]:
    """Yield the encoded texts of each chunk. Most words repeat, so deduplicating them first saves most of the work."""
    release_memory()
    distinct_words = pa.concat_arrays(
        [words.vocabulary for words in chunks]
    ).dictionary_encode()
    encoded_vocabulary = _encode_vocabulary(tokenizer, distinct_words.dictionary)
    release_memory()
    offsets = lengths_to_offsets([len(words.vocabulary) for words in chunks])
    for words, indices in zip(
        chunks, np.split(distinct_words.indices.to_numpy(), offsets[1:-1]), strict=True
    ):
        yield encoded_vocabulary.take(indices).spell(words)


@dataclass(frozen=True)
class TextEncoder:
    """Map ``id, text`` to ``id, ids``, where ``ids`` is the token ids plus ``end_id``, serialized as ``dtype``."""

    definition: str
    end_id: int
    dtype: str

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, (ids, lengths) in self._encode_chunks(
            iter_chunks(batches, "text")
        ):
            ids_with_eos = np.insert(
                ids.astype(self.dtype), np.cumsum(lengths), self.end_id
            )
            yield pa.record_batch(
                {
                    "id": doc_ids,
                    "ids": to_blobs(ids_with_eos, lengths_to_offsets(lengths + 1)),
                }
            )
        # The tokenizer and the last round's words outlive the input iterator, so their memory can only be freed here.
        release_memory()

    def _encode_chunks(
        self, chunks: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, Encoded]]:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if not supports_per_word_encoding(self.definition):
            yield from (
                (chunk["id"], _encode_texts(tokenizer, chunk["text"]))
                for chunk in chunks
            )
            return
        tokenizer.add_special_tokens([WORD_SEPARATOR])
        # Copy the document ids, because a slice would keep the whole batch of texts in memory.
        split_chunks = (
            (pa.concat_arrays([chunk["id"]]), split_words(chunk["text"]))
            for chunk in chunks
        )
        while chunk_group := list(islice(split_chunks, CHUNKS_PER_ROUND)):
            doc_ids, words = zip(*chunk_group, strict=True)
            yield from zip(doc_ids, _encode_by_word(tokenizer, words), strict=True)
