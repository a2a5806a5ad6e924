"""Tests for the corpus queries and pipeline on the sample tables."""

import re
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

import corpus_pipeline
from skyledger.llm import queries, sql
from skyledger.llm.chat import format_reply_trees
from skyledger.llm.reply_trees import turns_to_messages
from skyledger.llm.settings import held_out, read_table, tokenizer_path
from skyledger.llm.simhash import compute_fingerprint
from skyledger.sources.scratch import materialize
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    """Return a data directory containing the edge-case rows with new sequential IDs."""
    data_dir = tmp_path_factory.mktemp("odd")
    rows = [(doc_id, *row[1:]) for doc_id, row in enumerate(EDGE_CASE_ROWS)]
    pq.write_table(
        make_documents_df(spark, rows).toArrow(), data_dir / "documents.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "name", ["document_quality", "url_verdicts", "nearest_embeddings"]
)
def test_query_matches_reference_sql(spark, samples, name):
    data_dir = str(samples / "sf0.01")
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir), getattr(sql, name.upper()), data_dir
    )


def test_quality_matches_reference_sql_on_edge_case_rows(spark, odd_dir):
    assert_matches_sql(
        queries.document_quality(spark, odd_dir), sql.DOCUMENT_QUALITY, odd_dir
    )


def test_token_digests_match_reference_tokenizer(spark, odd_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path().removeprefix("file:"))
    expected = []
    for doc_id, (_, text, *_) in enumerate(EDGE_CASE_ROWS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert collect_sorted_rows(queries.token_round_trip(spark, odd_dir)) == expected


def test_formats_fingerprints_as_16_hex_digits(spark, odd_dir):
    fingerprints = [
        f"{compute_fingerprint((text or '').encode()) % 2**64:016x}"
        for _, text, *_ in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, fingerprint, fingerprints.index(fingerprint))
        for doc_id, fingerprint in enumerate(fingerprints)
    ]
    assert (
        collect_sorted_rows(queries.near_duplicate_documents(spark, odd_dir))
        == expected
    )


def test_training_mix_matches_domain_weights(spark, samples):
    tokens_by_domain = dict(
        collect_sorted_rows(
            queries.training_mix(spark, str(samples / "sf0.1"))
            .groupBy("domain")
            .sum("n_tokens")
        )
    )
    shares = {
        domain: count / sum(tokens_by_domain.values())
        for domain, count in tokens_by_domain.items()
    }
    assert shares == pytest.approx(
        {"web": 0.55, "news": 0.25, "reference": 0.2}, abs=0.01
    )


def test_language_accuracy_on_held_out_set(spark, samples):
    data_dir = str(samples / "sf0.01")
    held_out_df = queries.document_languages(spark, data_dir).where("held_out")
    predictions = collect_sorted_rows(
        held_out_df.join(read_table(spark, data_dir, "documents"), "doc_id"),
        "lang",
        "lang_pred",
    )
    assert (
        sum(label == predicted for label, predicted in predictions)
        > 0.98 * len(predictions)
        > 200
    )


def test_toxicity_precision_and_recall_on_held_out_set(spark, samples):
    data_dir = str(samples / "sf0.1")
    held_out_df = queries.document_toxicity(spark, data_dir).where("held_out")
    predictions = collect_sorted_rows(
        held_out_df.join(read_table(spark, data_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    true_positives, false_negatives, false_positives = (
        predictions.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1))
    )
    assert true_positives > 9 * false_negatives and true_positives > 9 * false_positives


def test_held_out_labels_do_not_leak_into_scores(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.001")
    pq.write_table(
        pq.read_table(f"{data_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    labels_df = read_table(spark, data_dir, "labels")
    flipped_df = labels_df.withColumn(
        "toxic", (labels_df.toxic + held_out().cast("int")) % 2
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    before, after = (
        collect_sorted_rows(queries.document_toxicity(spark, input_dir))
        for input_dir in (data_dir, str(tmp_path))
    )
    assert before == after


def test_quality_mixing_and_formatting_use_no_python_udfs_or_cross_joins(
    spark, samples, monkeypatch, capsys
):
    data_dir = str(samples / "sf0.001")
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (writer._df.explain(), write_parquet(writer, path)),
    )
    materialize(queries.document_quality(spark, data_dir))
    materialize(queries.training_mix(spark, data_dir))
    materialize(
        format_reply_trees(
            turns_to_messages(read_table(spark, data_dir, "conversations"))
        )
    )
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 10 and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plans
    )


def test_each_stage_applies_its_transformation(spark):
    shared_passage = generate_text("quote", 70)
    long_text = generate_text("long", 3000)
    rows = [
        (doc_id, generate_text(doc_id, 90), "aa", "web") for doc_id in range(10, 40)
    ]
    rows += [
        (1, "12345", "aa", "web"),
        (2, long_text, None, "web"),
        (3, long_text.upper(), "aa", "web"),
    ]
    rows += [
        (4, f"{generate_text(4, 90)} {shared_passage}", "aa", "web"),
        (5, f"{shared_passage} {generate_text(5, 90)}", "aa", "web"),
    ]
    results = [make_documents_df(spark, rows)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "")))
    _, identified_df, deduplicated_df, cleaned_df, mixed_df, encoded_df = results
    assert collect_sorted_rows(identified_df.where("doc_id < 4"), "doc_id", "lang") == [
        (2, "aa"),
        (3, "aa"),
    ]
    assert collect_sorted_rows(identified_df.exceptAll(deduplicated_df), "doc_id") == [
        (3,)
    ]
    assert collect_sorted_rows(
        cleaned_df.exceptAll(deduplicated_df), "doc_id", "text", "n_chars"
    ) == [(5, generate_text(5, 90), len(generate_text(5, 90)))]
    assert (
        0 < mixed_df.count() < cleaned_df.count() == 33
        and mixed_df.exceptAll(cleaned_df).isEmpty()
    )
    assert collect_sorted_rows(
        encoded_df.where("round_trip AND n_tokens > 0"), "doc_id"
    ) == collect_sorted_rows(mixed_df, "doc_id")


def test_pipeline_removes_short_duplicate_lines_and_documents(spark):
    texts = ["one two\nthree", "four\none two", "one two\nthree"]
    cleaned_df = corpus_pipeline.remove_repeats(
        spark, make_documents_df(spark, enumerate(texts)), ""
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "n_chars") == [
        (0, texts[0], None),
        (1, "four", 4),
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    result_df = stage(
        spark, with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS)), ""
    )
    empty_df = stage(spark, make_documents_df(spark, []), "")
    assert (
        result_df.toArrow().num_rows > 0
        and empty_df.toArrow().num_rows == 0
        and result_df.dtypes == empty_df.dtypes
    )
    assert (
        result_df.columns == DOCUMENT_SCHEMA.names
        or name == corpus_pipeline.STAGES[-1][0]
    )


def test_pipeline_runs_end_to_end(spark, samples):
    result_df = corpus_pipeline.run(spark, str(samples / "sf0.001"))
    assert result_df.count() > 100 and result_df.where("NOT round_trip").isEmpty()
