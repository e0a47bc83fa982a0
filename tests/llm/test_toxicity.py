import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
import zstandard

from ratewright.llm.compression import CodedTexts
from ratewright.llm.queries import toxicity_scores, read_training_labels
from ratewright.llm.toxicity import fit_toxicity
from ratewright.llm.words import splitmix64_mix
from ratewright.sizing import create_local_df
from tests.llm.support import make_docs_df, random_words
from tests.support import to_multiset

# Synthetic insults and background vocabulary for generating test documents.
INSULTS = ["grobnik", "zlatch", "vurmish"]
VOCABULARY = random_words(random.Random(0), 2000)


def make_synthetic_text(rng, length, n_insults=0):
    words = rng.choices(
        VOCABULARY, [1 / rank for rank in range(1, 2001)], k=length
    ) + rng.choices(INSULTS, k=n_insults)
    return " ".join(rng.sample(words, len(words)))


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    docs = [
        (doc_id, make_synthetic_text(rng, 150, 4 * (doc_id % 5 == 0)))
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    # Near-duplicates of one toxic text must not make its benign words look toxic.
    docs += [(1000 + i, f"{docs[0][1]} marigold {i}") for i in range(100)] + [
        (2000, None),
        (None, "no id"),
        docs[1],
    ]
    labels += [(1000 + i, 1) for i in range(100)] + [
        (2000, 0),
        (None, 1),
        (1, None),
        (2, 0),
        (3, 7),
        (9999, 1),
    ]
    return make_docs_df(spark, docs, "toxic", "size"), make_labels_df(spark, labels)


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def reference_score(model, text):
    def encode_word(word):
        stem_hash, word_hash = (
            np.array([xxhash.xxh3_64_intdigest(part)], np.uint64)
            for part in (word[:5], word)
        )
        return splitmix64_mix(stem_hash).tobytes() + word_hash.tobytes()

    def get_compressed_size(window, dictionary_bytes):
        dictionary = zstandard.ZstdCompressionDict(
            dictionary_bytes, zstandard.DICT_TYPE_RAWCONTENT
        )
        return len(
            zstandard.ZstdCompressor(5, dictionary).compress(
                b"".join([bytes(32), *window, bytes(32)])
            )
        )

    codes, (toxic_dict, non_toxic_dict) = [
        encode_word(word) for word in re.findall("[a-z0-9]+", text.lower())
    ], model.dictionaries
    windows = [codes[start : start + 48] for start in range(0, len(codes), 48)]
    gains = [
        get_compressed_size(window, non_toxic_dict)
        - get_compressed_size(window, toxic_dict)
        - model.threshold * len(window)
        for window in windows
    ]
    max_span_gain = max(
        sum(gains[start:stop])
        for stop in range(len(gains) + 1)
        for start in range(stop + 1)
    )
    return 1 / (
        1 + math.exp(-model.intercept - model.slope * math.log1p(max_span_gain))
    )


def test_scores_match_brute_force_over_all_window_spans(model):
    rng = random.Random(5)
    texts = [
        make_synthetic_text(rng, length, n_insults).title()
        for length in (0, 1, 47, 48, 700)
        for n_insults in (0, 1, 6)
    ]
    assert model.probabilities(pa.array(texts)) == pytest.approx(
        [reference_score(model, text) for text in texts]
    )


def test_classifies_unseen_texts(model):
    rng = random.Random(2)
    scores = model.probabilities(
        pa.array(
            [make_synthetic_text(rng, 200, n_insults) for n_insults in [0, 5] * 100]
        )
    )
    assert scores[::2].max() < 0.5 <= scores[1::2].min()


def test_only_toxic_windows_have_positive_compression_gain(model):
    clean_text = make_synthetic_text(random.Random(3), 96)
    gains = model.dictionaries.compare(
        CodedTexts.of(pa.array([f"{clean_text} GROBNIK!", f"{clean_text} marigold"]))
    ).gains
    assert (gains > 0).tolist() == [False, False, True, False, False, False]


def test_keeps_edge_case_rows_and_drops_long_text_with_toxic_suffix(spark, model):
    rng = random.Random(4)
    long_text = make_synthetic_text(rng, 200_000)
    non_toxic_rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, long_text),
    ]
    docs = make_docs_df(
        spark,
        [*non_toxic_rows, (5, f"{long_text} {make_synthetic_text(rng, 100, 6)}")],
        "score",
    )
    assert to_multiset(model.drop_toxic(docs)) == to_multiset(
        make_docs_df(spark, non_toxic_rows, "score")
    )
    assert all(0 < row.score < 1 for row in model.score(docs).select("score").collect())
    assert model.score(make_docs_df(spark, [])).isEmpty()


def test_model_is_independent_of_partitioning(training, model):
    assert fit_toxicity(*[df.repartition(5) for df in training]) == model


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_score_is_zero_when_training_data_is_missing_a_class(spark, labels):
    docs = make_docs_df(spark, [(1, "some text")])
    assert (
        fit_toxicity(docs, make_labels_df(spark, labels)).score(docs).first().score == 0
    )


def test_held_out_f1_score_on_sample(spark, sample_dir, sample_texts):
    rows = toxicity_scores(spark, sample_dir).collect()
    held_out_ids = {
        doc_id for doc_id in sample_texts if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert (
        len(rows) == len(sample_texts)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    assert held_out_ids.isdisjoint(
        row.doc_id for row in read_training_labels(spark, sample_dir).collect()
    )
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    label_prediction_pairs = [
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert (
        2 * label_prediction_pairs.count((1, 1)) / sum(map(sum, label_prediction_pairs))
        >= 0.85
    )
