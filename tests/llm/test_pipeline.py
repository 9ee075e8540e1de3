"""Tests for each corpus pipeline stage. The low-quality texts and the credential are synthetic."""

import re
from collections import Counter

import pytest
import sentencepiece

import corpus_pipeline
from tests.llm.corpus import plan_of, generate_words, with_conflicting_columns
from tests.support import parallel_map, rows
from vulnscope.llm.chat import compute_chat_digests, format_chats
from vulnscope.llm.queries import TOKENIZER, read_table, substring_dedup
from vulnscope.llm.token_counts import resolve_tokenizer_path
from vulnscope.sources.store import StoreError

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
STAGES = dict(corpus_pipeline.STAGES)


def write_corpus(spark, data_dir, texts, labels):
    sources = ["forums", "blogs", "blogs", "blogs"]
    records = [(n, text, "en", sources[n % 4], len(text)) for n, text in texts.items()]
    spark.createDataFrame(records, SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels_df = spark.createDataFrame(labels, "doc_id bigint, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def count_packed_texts(batches):
    """Count occurrences of each (doc_id, decoded sequence text) pair in the batches."""
    decode = sentencepiece.SentencePieceProcessor(
        resolve_tokenizer_path(TOKENIZER)
    ).decode
    batch_rows = rows(batches, "batch_id", "doc_ids", "input_ids", "lengths")
    slots = (slot for _, *batch in batch_rows for slot in zip(*batch))
    return Counter((doc_id, decode(ids[:length])) for doc_id, ids, length in slots)


def test_each_stage_produces_expected_output(spark, tmp_path):
    texts = {n: " ".join(generate_words(n, 200)) for n in range(60)}
    texts[5] += " password=correct-horse"
    low_quality = {
        n: "!! ".join(generate_words(n, 200)).upper() for n in range(100, 130)
    }
    duplicates = {200: texts[1], 201: f"{texts[2]} more"}
    labels = [(n, int(n < 100)) for n in [*texts, *low_quality]]
    data_dir = write_corpus(spark, tmp_path, texts | low_quality | duplicates, labels)

    docs = read_table(spark, data_dir, "documents")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, data_dir).checkpoint()
        assert result.dtypes == docs.dtypes
        docs, stage_outputs[name] = result, rows(result, "doc_id", "text")
    assert dict(stage_outputs["quality"]) == texts | duplicates
    assert dict(stage_outputs["near_duplicates"]) == texts
    assert dict(stage_outputs["secrets"]) == texts | {
        5: texts[5].replace("correct-horse", "[SECRET]")
    }
    assert docs.where("n_chars != length(text)").isEmpty()
    source_counts = dict(rows(docs.groupBy("source").count()))
    assert source_counts == pytest.approx({"blogs": 30, "forums": 30}, abs=1)
    assert count_packed_texts(corpus_pipeline.run(spark, data_dir)) == Counter(
        stage_outputs["mixing"]
    )


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, {}, [])
    records = [
        (1, None, None, None, None),
        (2, "", None, None, 0),
        (None, "no id", None, None, 5),
    ]
    records += [(3, "twice", None, None, 5)] * 2 + [
        (4, "long " * 100_000, None, None, None)
    ]
    docs = with_conflicting_columns(spark.createDataFrame(records, SCHEMA))
    results = parallel_map(
        spark, lambda stage: stage(spark, docs, data_dir).toArrow(), STAGES.values()
    )
    stage_outputs = {name: rows(result) for name, result in zip(STAGES, results)}
    input_rows = rows(docs, *corpus_pipeline.DOCUMENT_COLUMNS)
    assert (
        stage_outputs["quality"]
        == stage_outputs["secrets"]
        == stage_outputs["mixing"]
        == input_rows
    )
    assert stage_outputs["near_duplicates"] == [
        row for row in dict.fromkeys(input_rows) if row[0] != 2
    ]
    packed_counts = count_packed_texts(results[-1])
    assert (
        sum(n * text.count("long") for (_, text), n in packed_counts.items()) == 100_000
    )
    short_doc_counts = {row: n for row, n in packed_counts.items() if row[0] != 4}
    assert short_doc_counts == {
        (1, ""): 1,
        (2, ""): 1,
        (3, "twice"): 2,
        (None, "no id"): 1,
    }

    labelled_dir = write_corpus(
        spark, tmp_path / "labelled", {}, [(1, 0), (2, 0), (3, 1), (4, 0)]
    )
    retained_counts = Counter(
        rows(STAGES["quality"](spark, docs, labelled_dir), "doc_id")
    )
    assert (
        retained_counts[3,] in (0, 2)
        and retained_counts[1,] == retained_counts[2,] == 0
    )


def test_publish_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    data_dir = write_corpus(spark, tmp_path, {1: "a", 2: "b"}, [])
    output_dir = f"{tmp_path}/out"
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    stage_calls = []
    spark.conf.unset(conf_key)

    def make_filter_stage(condition):
        return lambda spark, docs, data_dir: stage_calls.append(
            condition
        ) or docs.where(condition)

    first_stage = ("first", make_filter_stage("doc_id = 2"))
    failing_stage = make_filter_stage("raise_error('stopped') IS NULL")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, ("packing", failing_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.publish(spark, data_dir, output_dir)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, ("packing", STAGES["packing"])]
    )
    output_paths = corpus_pipeline.publish(spark, data_dir, output_dir)
    assert rows(spark.read.parquet(output_paths["first"]), "doc_id") == [(2,)]
    assert count_packed_texts(spark.read.parquet(output_paths["packing"])) == {
        (2, "b"): 1
    }
    assert corpus_pipeline.publish(spark, data_dir, output_dir) == output_paths
    assert (
        stage_calls.count("doc_id = 2") == 1 and spark.conf.get(conf_key, None) is None
    )
    with pytest.raises(StoreError):
        corpus_pipeline.publish(spark, f"{tmp_path}/other", output_dir)


def test_empty_corpus_produces_no_batches(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {}, [])).isEmpty()


def test_chat_secrets_and_mixing_plans_have_no_python_udfs(
    spark, sample_dir, monkeypatch
):
    docs = read_table(spark, sample_dir, "documents")
    plans = []
    for action in "checkpoint", "collect":

        def record_plan(df, original_action=getattr(type(docs), action)):
            plans.append(plan_of(df))
            return original_action(df)

        monkeypatch.setattr(type(docs), action, record_plan)
    results = [STAGES[name](spark, docs, sample_dir) for name in ("secrets", "mixing")]
    results.append(
        compute_chat_digests(
            format_chats(read_table(spark, sample_dir, "conversations"))
        )
    )
    assert "Exchange" not in plan_of(results[0])
    for plan in [*plans, *map(plan_of, results)]:
        assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_substring_dedup_shuffles_texts_once(spark, sample_dir):
    result = substring_dedup(spark, sample_dir)
    result.collect()
    final_plan, _ = plan_of(result).split("== Initial Plan ==")
    assert final_plan.count("FileScan") == 1
