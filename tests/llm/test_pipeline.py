"""The pipeline on planted cases. The insults and the address are made up for the tests."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from erario.llm.staging import materialize
from tests.llm.corpus import make_documents_df, random_words, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_input_tables(spark, data_dir, documents, labels, benchmark_items):
    make_documents_df(spark, documents, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the input DataFrame followed by the output of each pipeline stage."""
    rng = random.Random(0)
    texts = {
        i: " ".join(random_words(rng, 80) + ["grawlix snorkle"] * (i < 60))
        for i in range(300)
    }
    benchmark_text = " ".join(random_words(rng, 20))
    texts |= {
        300: texts[100],
        301: f"{texts[101]} more",
        302: f"as asked, {benchmark_text.upper()}",
        303: "write to someone@example.org today",
        304: None,
        305: "",
        306: "word " * 200_000,
        None: "a text without an id",
    }
    documents = [
        (doc_id, text, None, rng.choice(["a", "b", None]), text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(10, 290)]
    data_dir = tmp_path_factory.mktemp("pipeline")
    write_input_tables(
        spark, data_dir, [*documents, documents[200]], labels, [(1, benchmark_text)]
    )

    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(data_dir))))
    return stage_dfs


def test_each_filter_drops_only_expected_documents(outputs):
    id_counts = [Counter(row.doc_id for row in df.collect()) for df in outputs[:-1]]
    dropped_ids = [
        sorted((before - after).elements())
        for before, after in zip(id_counts, id_counts[1:])
    ]
    assert dropped_ids == [list(range(60)), [200, 300, 301], [302], []]
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[:-1])


def test_redaction_modifies_only_rows_with_pii(outputs):
    changed_rows = outputs[4].exceptAll(outputs[3]).filter("n_chars > 0").collect()
    assert [(row.text, row.n_chars) for row in changed_rows] == [
        ("write to [EMAIL] today", 22)
    ]


def test_source_mix_samples_from_filtered_documents(outputs):
    filtered_rows = {row[:5] for row in outputs[4].collect()}
    sampled_rows = outputs[5].collect()
    sample_counts = Counter(row[:5] for row in sampled_rows)
    assert set(sample_counts) <= filtered_rows and max(sample_counts.values()) == 2
    assert sorted(row.step for row in sampled_rows) == list(
        range(1, len(sampled_rows) + 1)
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_input_tables(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )
