import os
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from ratewright.llm.queries import token_counts
from ratewright.llm.tokens import (
    PLAIN_LETTERS,
    TokenEncoder,
    count_tokens,
    find_single_token_strings,
)
from tests.llm.support import make_docs_df
from tests.support import to_multiset

EDGE_CASE_TEXTS = [
    "",
    " \t\r\n",
    "Hello, World! It's 2024; we'll see?'ll",
    "İstanbul ΟΔΟΣ é ́ ǅ ß ẞ",
    "a b\x1cc\x85d e\x00f",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>",
    "日本語のテキスト 😀😀 </w> the</w>",
    "x" * 5000 + " " + "ab" * 32 + " " + "!" * 65,
]
FRAGMENTS = st.sampled_from(
    ["the", "The", " ", "\n", "'s", "'", ".", "é", "Σ", "7", "<|endoftext|>"]
) | st.text(max_size=4)


@pytest.mark.parametrize("file_name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(file_name, sample_texts):
    texts = EDGE_CASE_TEXTS + list(sample_texts.values())[:50]
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    )
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert TokenEncoder(file_name).encode(pa.array(texts)).to_pylist() == expected


@settings(deadline=None, max_examples=150, derandomize=True)
@given(
    texts=st.lists(
        st.lists(FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=4
    )
)
def test_token_counts_match_reference_tokenizer_on_arbitrary_text(
    encoder, library_ids, texts
):
    assert encoder.count(pa.array(texts)).tolist() == [
        len(library_ids(text)) for text in texts
    ]


def test_plain_letter_case_folding_matches_reference_tokenizer(encoder, library_ids):
    letters = re.findall(f"[{PLAIN_LETTERS}]", "".join(map(chr, range(0x500))))
    texts = [f"{letter} a{letter} {letter}{letter}a." for letter in letters]
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        library_ids(text) for text in texts
    ]


def test_single_token_strings_exclude_entries_unreachable_by_bpe_merges():
    vocabulary = {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4, "abc": 5}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    assert set(find_single_token_strings(tokenizer)) == {b"a", b"b", b"c", b"bc", b"ab"}


def test_single_token_strings_skip_bpe_merging(encoder, monkeypatch):
    original_merge = TokenEncoder._merge
    merge_inputs = []
    monkeypatch.setattr(
        TokenEncoder,
        "_merge",
        lambda self, unmatched: merge_inputs.extend(unmatched.to_pylist())
        or original_merge(self, unmatched),
    )
    encoder.count(pa.array(["The house, the zzyzxq house."]))
    assert b"".join(merge_inputs) == b"zzyzxq"


def test_count_tokens_handles_edge_case_rows(spark, encoder, library_ids):
    rows = [
        (1, None),
        (None, "no id"),
        (2, "twice"),
        (2, "twice"),
        (3, "long text " * 300_000),
        *enumerate(EDGE_CASE_TEXTS, 4),
    ]
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in rows
    ]
    assert sorted(
        to_multiset(
            count_tokens(make_docs_df(spark, rows, "n_tokens"), encoder)
        ).elements(),
        key=str,
    ) == sorted(expected, key=str)
    assert count_tokens(make_docs_df(spark, []), encoder).isEmpty()


def test_token_counts_query_on_sample(spark, sample_dir, sample_texts, library_ids):
    counts = {doc_id: len(library_ids(text)) for doc_id, text in sample_texts.items()}
    expected = {
        (doc_id, len(sample_texts[doc_id].encode()), n_tokens, n_tokens > 2048): 1
        for doc_id, n_tokens in counts.items()
    }
    assert to_multiset(token_counts(spark, sample_dir)) == expected
