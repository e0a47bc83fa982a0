"""Count and encode tokens exactly as the `tokenizers` library does, with a fast path for whole tokens.

On the driver, each vocabulary string is encoded on its own, and those that produce a single token go into
a lookup table. On the executors, a pre-token found in that table maps directly to its token id.
BPE merges run only on the remaining pre-tokens, once per distinct pre-token in a batch.
"""

import json
import os
import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ratewright.llm.columns import text_or_empty
from ratewright.llm.words import (
    Words,
    lengths_to_offsets,
    to_list_array,
    split_on_whitespace,
    slice_text_batches,
)

# Byte-level BPE maps these bytes to themselves, and all others to code points starting at 256.
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_TO_CHAR = {byte: byte for byte in VISIBLE_BYTES} | {
    byte: char
    for char, byte in enumerate(sorted(set(range(256)) - set(VISIBLE_BYTES)), 256)
}
CHAR_TO_BYTE = {char: byte for byte, char in BYTE_TO_CHAR.items()}
# This byte never occurs in valid UTF-8, so it distinguishes added tokens from ordinary pre-tokens.
ADDED_TOKEN_MARKER = b"\xff"

# Normalizer and pre-tokenizer config of word-level tokenizers. No pre-token spans whitespace under this config,
# so text can be split on whitespace first, and letters followed by punctuation form two pre-tokens.
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin, Greek and Cyrillic letters that are unchanged by NFC and lowercase to a single letter.
PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-Ωά-ώЀ-џ"
PLAIN_PUNCTUATION = string.punctuation.replace("'", "")

NO_MERGE = np.iinfo(np.int32).max
# The vectorised merge takes quadratic time, so longer pre-tokens fall back to the library's heap-based merge.
MAX_COLUMNS = 64
# Larger slices reduce how often the same pre-token is merged.
ENCODING_SLICE_BYTES = 4 * 2**20


class TokenEncoder:
    """Byte-level BPE encoder for Arrow batches. The tokenizer file is read only on the driver."""

    def __init__(self, file_name: str, folder: str | None = None):
        tokenizer = Tokenizer.from_file(
            os.path.join(folder or os.environ.get("TOKENIZER_DIR", ""), file_name)
        )
        self._definition = tokenizer.to_str()
        self._library_model = None
        config = json.loads(self._definition)
        _check_supported(config)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._word_level = (config["normalizer"] or {}).get(
            "normalizers"
        ) == WORD_NORMALIZERS and (
            config["pre_tokenizer"].get("pretokenizers") == WORD_PRE_TOKENIZERS
        )

        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._added_pattern = (
            "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            or r"[^\s\S]"
        )
        self.whole_tokens = find_single_token_strings(tokenizer)
        token_lookup = self.whole_tokens | {
            ADDED_TOKEN_MARKER + content.encode(): token_id
            for content, token_id in added_tokens.items()
        }
        self._whole_strings = pa.array(token_lookup.keys(), pa.binary())
        self._whole_ids = np.array(list(token_lookup.values()), np.uint32)

        vocabulary = config["model"]["vocab"]
        merges = config["model"]["merges"]
        suffix = config["model"]["end_of_word_suffix"] or ""
        self._inner_ids = np.array(
            [vocabulary[chr(BYTE_TO_CHAR[byte])] for byte in range(256)]
        )
        self._final_ids = np.array(
            [vocabulary[chr(BYTE_TO_CHAR[byte]) + suffix] for byte in range(256)]
        )
        self._id_limit = max(vocabulary.values()) + 1
        self._pairs = pd.Index(
            [
                vocabulary[left] * self._id_limit + vocabulary[right]
                for left, right in merges
            ]
        )
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges]
        )

    def __getstate__(self) -> dict:
        """Exclude `whole_tokens` from pickling. Tasks use the equivalent arrays, which deserialise much faster."""
        return {
            name: value for name, value in vars(self).items() if name != "whole_tokens"
        }

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        chunks, ids = self._encode_chunks(texts)
        return np.diff(
            lengths_to_offsets(ids.value_lengths().to_numpy()[chunks.index])[
                chunks.offsets
            ]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without BOS or EOS tokens."""
        chunks, ids = self._encode_chunks(texts)
        return chunks.expand(ids)

    def _encode_chunks(self, texts: pa.Array) -> tuple[Words, pa.ListArray]:
        """Split texts into independently encodable chunks and return them with each distinct chunk's token ids."""
        unsplit_texts = to_list_array(np.arange(len(texts) + 1), texts)
        chunks = (
            split_on_whitespace(texts)
            if self._word_level
            else Words.of_lists(unsplit_texts)
        )
        pre_tokens = Words.of_lists(self._pre_tokenize(chunks.distinct))
        return chunks, pre_tokens.expand(self._encode_pre_tokens(pre_tokens.distinct))

    def _pre_tokenize(self, chunks: pa.Array) -> pa.ListArray:
        plain_pattern = f"^[{PLAIN_LETTERS}]*[{re.escape(PLAIN_PUNCTUATION)}]*$"
        is_plain = pc.and_not(
            pc.and_(pc.match_substring_regex(chunks, plain_pattern), self._word_level),
            pc.match_substring_regex(chunks, self._added_pattern),
        ).to_numpy(zero_copy_only=False)

        plain = pc.utf8_lower(chunks.filter(is_plain)).cast(pa.string())
        letter_bytes = pc.binary_length(
            pc.ascii_rtrim(plain, PLAIN_PUNCTUATION)
        ).to_numpy()
        offsets = lengths_to_offsets(
            np.column_stack(
                [letter_bytes, pc.binary_length(plain).to_numpy() - letter_bytes]
            ).ravel()
        )
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), plain.buffers()[2]]
        plain_splits = to_list_array(
            np.arange(0, len(offsets), 2),
            pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers),
        )

        fallback_splits = pa.array(
            map(self._pre_tokenize_one, chunks.filter(~is_plain).to_pylist()),
            plain_splits.type,
        )
        return _restore_row_order(
            [
                (np.flatnonzero(is_plain), plain_splits),
                (np.flatnonzero(~is_plain), fallback_splits),
            ]
        )

    def _pre_tokenize_one(self, chunk: str) -> list[bytes]:
        pre_tokens = []
        for index, part in enumerate(re.split(f"({self._added_pattern})", chunk)):
            if index % 2:
                pre_tokens.append(ADDED_TOKEN_MARKER + part.encode())
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                pre_tokens += [
                    _to_bytes(piece)
                    for piece, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return pre_tokens

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.ListArray:
        matches = pc.index_in(pre_tokens, self._whole_strings).fill_null(-1).to_numpy()
        is_long = pc.binary_length(pre_tokens).to_numpy() > MAX_COLUMNS
        whole, short, long = map(
            np.flatnonzero,
            (matches >= 0, (matches < 0) & ~is_long, (matches < 0) & is_long),
        )
        whole_ids = to_list_array(
            np.arange(len(whole) + 1), self._whole_ids[matches[whole]]
        )
        long_ids = pa.array(
            map(self._merge_one, pre_tokens.take(long).to_pylist()), whole_ids.type
        )
        return _restore_row_order(
            [
                (whole, whole_ids),
                (short, self._merge(pre_tokens.take(short))),
                (long, long_ids),
            ]
        )

    def _merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Apply vectorised BPE merges to a batch of pre-tokens.

        Pre-tokens of equal width form a matrix of symbols. Each row merges its lowest-rank pair and moves to the
        next narrower matrix, or is finished if it has no mergeable pair.
        """
        lengths = pc.binary_length(pre_tokens).to_numpy()
        starts = lengths_to_offsets(lengths)
        data = np.frombuffer(pre_tokens.buffers()[2] or b"", np.uint8)
        max_width = lengths.max(initial=0)
        rows = np.empty(0, np.int64)
        symbols = np.empty((0, max_width), np.int64)
        finished = []
        for width in range(max_width, -1, -1):
            new_rows = np.flatnonzero(lengths == width)
            raw = data[starts[new_rows, None] + np.arange(width)]
            rows = np.concatenate([rows, new_rows])
            symbols = np.vstack(
                [
                    symbols,
                    np.hstack(
                        [self._inner_ids[raw[:, :-1]], self._final_ids[raw[:, -1:]]]
                    ),
                ]
            )

            position, rank = self._best_pairs(symbols)
            done = rank == NO_MERGE
            ids = symbols[done].ravel().astype(np.uint32)
            finished.append(
                (rows[done], to_list_array(np.arange(done.sum() + 1) * width, ids))
            )

            rows = rows[~done]
            symbols = symbols[~done]
            position = position[~done]
            symbols = np.where(
                np.arange(width - 1) < position[:, None],
                symbols[:, :-1],
                symbols[:, 1:],
            )
            symbols[np.arange(len(rows)), position] = self._merged_ids[rank[~done]]
        return _restore_row_order(finished)

    def _best_pairs(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and merge rank of each row's leftmost lowest-rank pair."""
        if symbols.shape[1] < 2:
            return np.zeros(len(symbols), np.int64), np.full(len(symbols), NO_MERGE)
        pairs = symbols[:, :-1] * self._id_limit + symbols[:, 1:]
        ranks = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
        ranks = np.where(ranks < 0, NO_MERGE, ranks)
        position = ranks.argmin(axis=1)
        return position, ranks[np.arange(len(ranks)), position]

    def _merge_one(self, pre_token: bytes) -> list[int]:
        self._library_model = (
            self._library_model or Tokenizer.from_str(self._definition).model
        )
        return [
            token.id
            for token in self._library_model.tokenize(
                pre_token.decode("latin-1").translate(BYTE_TO_CHAR)
            )
        ]


def find_single_token_strings(tokenizer: Tokenizer) -> dict[bytes, int]:
    """Return the vocabulary strings that encode to exactly their own token, mapped to their ids.

    Being in the vocabulary is not enough: the merge order may produce a different split.
    """
    suffix = tokenizer.model.end_of_word_suffix or ""
    single_tokens = {}
    for entry, token_id in tokenizer.get_vocab(with_added_tokens=False).items():
        surface_form = entry.removesuffix(suffix)
        if [token.id for token in tokenizer.model.tokenize(surface_form)] == [token_id]:
            single_tokens[_to_bytes(surface_form)] = token_id
    return single_tokens


def count_tokens(docs: DataFrame, encoder: TokenEncoder) -> DataFrame:
    """Return doc_id, n_bytes (UTF-8) and n_tokens for the full text of each row in `docs`, without a shuffle.

    Null text is treated as empty and has no tokens. Null ids and duplicate rows pass through, other columns
    are ignored, and empty input returns no rows. The literal string of an added token counts as that token.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, ENCODING_SLICE_BYTES):
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": n_bytes,
                    "n_tokens": encoder.count(batch["text"]),
                }
            )

    texts = docs.select(docs["doc_id"].cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        count_batches, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
        raise ValueError("only byte-level BPE tokenizers are supported")
    if model["dropout"] or model["continuing_subword_prefix"] or model["ignore_merges"]:
        raise ValueError(
            "dropout, subword prefixes and ignore_merges are not supported"
        )
    for token in config["added_tokens"]:
        has_unsupported_flag = any(
            token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        if has_unsupported_flag or re.search(r"\s", token["content"]):
            raise ValueError(
                f"added token {token['content']!r} must match literally and hold no white space"
            )


def _to_bytes(piece: str) -> bytes:
    return piece.translate(CHAR_TO_BYTE).encode("latin-1")


def _restore_row_order(parts: list[tuple[np.ndarray, pa.ListArray]]) -> pa.ListArray:
    """Concatenate (row indices, lists) parts into one list array in the original row order."""
    rows = np.concatenate([indices for indices, _ in parts])
    inverse_permutation = np.empty(len(rows), np.int64)
    inverse_permutation[rows] = np.arange(len(rows))
    return pa.concat_arrays([lists for _, lists in parts]).take(inverse_permutation)
