import random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

import corpus_pipeline
from ratewright.llm.queries import toxicity_scores
from ratewright.llm.tables import SCHEMAS, read_corpus_table
from ratewright.sizing import create_local_df
from ratewright.storage.scratch import materialize
from tests.llm.support import replace_random_words, random_words
from tests.llm.test_decontamination import brute_force_leaks as plain_leaks
from tests.llm.test_near_duplicates import brute_force_clusters as plain_groups


def test_each_stage_processes_previous_stage_output(spark, sample_dir, library_ids):
    rng = random.Random(1)
    benchmark_text = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"][0].as_py()
    duplicate_words, contaminated_words, pii_words, long_doc_words = (
        random_words(rng, length) for length in (300, 300, 300, 60_000)
    )
    # The insults and the email address are synthetic test data.
    injected_texts = {
        -6: " ".join(duplicate_words)
        + " you stupid worthless idiot, you pathetic clown",
        -5: " ".join(duplicate_words),
        -4: " ".join(replace_random_words(rng, duplicate_words, 2)),
        -3: f"{' '.join(contaminated_words)} {benchmark_text}",
        -2: f"{' '.join(pii_words)} someone@example.org",
        -1: " ".join(long_doc_words),
    }
    rows = [
        (doc_id, text, "en", None, len(text)) for doc_id, text in injected_texts.items()
    ] + [(-7, None, None, None, None)] * 2
    docs = read_corpus_table(spark, sample_dir, "documents").unionByName(
        create_local_df(spark, rows, SCHEMAS["documents"])
    )
    colliding_columns = (
        "score",
        "kept",
        "row",
        "spans",
        "length",
        "meta.url",
        "_ticket",
        "_salt",
    )
    docs = docs.withColumns({name: lit("extra") for name in colliding_columns})

    retained_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(stage(spark, docs, sample_dir))
        assert docs.dtypes == input_df.dtypes and docs.count() > 0.8 * input_df.count()
        retained_by_stage.append(
            {row.doc_id: row for row in docs.filter("doc_id < 0").collect()}
        )
    assert list(map(sorted, retained_by_stage)) == [
        [-7, -5, -4, -3, -2, -1],
        [-7, -5, -3, -2, -1],
        [-7, -5, -2, -1],
        [-7, -5, -2, -1],
    ]
    masked = retained_by_stage[-1][-2]
    assert masked.text == f"{' '.join(pii_words)} [EMAIL]" and masked.n_chars == len(
        masked.text
    )

    pieces = corpus_pipeline.pack_sequences(spark, docs, sample_dir).collect()
    assert {piece.doc_id for piece in pieces} == {
        row.doc_id for row in docs.select("doc_id").collect()
    }
    token_id_bytes = b"".join(
        piece.ids for piece in sorted(pieces) if piece.doc_id == -2
    )
    assert np.frombuffer(token_id_bytes, "<u4").tolist() == [
        *library_ids(masked.text),
        0,
    ]


def test_pipeline_packs_exactly_the_clean_documents_into_full_sequences(
    spark, sample_dir, sample_texts
):
    pieces = corpus_pipeline.run(spark, sample_dir)
    sequence_lengths = [
        row[1] for row in pieces.groupBy("sequence_id").sum("length").collect()
    ]
    assert max(sequence_lengths) == 2048 and sum(sequence_lengths) > 0.99 * 2048 * len(
        sequence_lengths
    )

    toxic_ids = {
        row.doc_id
        for row in toxicity_scores(spark, sample_dir).collect()
        if row.predicted
    }
    labels, benchmark_items = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in ("labels", "benchmark")
    )
    # The sample has only about 40 toxic training examples, so allow a few false positives.
    assert (
        np.mean(
            [label["doc_id"] in toxic_ids for label in labels if label["toxic"] == 0]
        )
        < 0.02
    )
    non_toxic = {
        doc_id: text for doc_id, text in sample_texts.items() if doc_id not in toxic_ids
    }
    deduplicated = {
        doc_id: non_toxic[doc_id]
        for doc_id, *_, is_kept in plain_groups(non_toxic, 5)
        if is_kept
    }
    contaminated_ids = {
        doc_id
        for doc_id, *_ in plain_leaks(
            deduplicated.items(), [tuple(item.values()) for item in benchmark_items]
        )
    }
    assert toxic_ids and contaminated_ids and len(deduplicated) < len(non_toxic)
    packed_ids = [
        row.doc_id for row in pieces.filter("piece = 0").select("doc_id").collect()
    ]
    assert sorted(packed_ids) == sorted(deduplicated.keys() - contaminated_ids)


def test_empty_input_returns_no_rows(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        create_local_df(spark, [], SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
