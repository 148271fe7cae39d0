"""Test the pipeline on a synthetic corpus with injected duplicates, a repeated passage and edge-case rows."""

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_folder

PASSAGE = generate_text(0, 60)
CLEAN_TEXTS = {doc_id: generate_text(doc_id, 120) for doc_id in range(1, 31)} | {
    31: generate_text(31, 50_000)
}
DIRTY_TEXTS = {
    40: CLEAN_TEXTS[1],
    41: f"{CLEAN_TEXTS[2]} and more",
    42: f"{generate_text(42, 90)}.{PASSAGE}",
    43: f"{PASSAGE}!{generate_text(43, 90)}",
    44: PASSAGE,
    45: None,
    46: "",
    47: "12345 !!!",
}
ROWS = [
    (
        doc_id,
        text,
        "xx" if doc_id % 5 else None,
        ("a", "b", None)[doc_id % 3],
        len(text) if text else None,
    )
    for doc_id, text in [
        *CLEAN_TEXTS.items(),
        *DIRTY_TEXTS.items(),
        (3, CLEAN_TEXTS[3]),
    ]
] + [(None, generate_text(99, 120))]


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory):
    """Run the pipeline once and return each stage's output rows, keyed by stage name."""
    folder = tmp_path_factory.mktemp("corpus")
    stage_inputs = []
    docs = with_conflicting_columns(
        documents(spark, ROWS),
        "removed",
        "kept_bytes",
        "size",
        "copies",
        "content-type",
    )
    docs.withColumn("score", docs["size"]).write.parquet(f"{folder}/documents.parquet")

    def spy_on(stage):
        def record_and_run(session, df, sf_dir):
            assert df.dtypes == [*docs.dtypes, ("score", "string")]
            stage_inputs.append(df.collect())
            return stage(session, df, sf_dir)

        return record_and_run

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
        )
        result = corpus_pipeline.run(spark, str(folder)).collect()
    return dict(zip(dict(corpus_pipeline.STAGES), [*stage_inputs[1:], result]))


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_language_filter_drops_texts_with_undetermined_language(after):
    assert ids(after["language_id"]) == Counter(
        [*CLEAN_TEXTS, 3, 40, 41, 42, 43, 44, None]
    )


def test_language_filter_keeps_high_quality_documents_of_any_length(spark):
    folder = get_data_folder("sf0.1")
    docs = corpus_pipeline.read_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    retained_ids = ids(
        corpus_pipeline.filter_languages(spark, docs, folder).select("doc_id").collect()
    )
    for max_chars in (50, 10**9):
        clean_rows = (
            docs.filter(f"n_chars <= {max_chars}")
            .join(labels.filter("quality = 1"), "doc_id")
            .select("doc_id")
            .collect()
        )
        assert (
            sum(row.doc_id in retained_ids for row in clean_rows)
            >= 0.98 * len(clean_rows)
            > 0
        )


def test_near_dedup_keeps_one_document_per_cluster(after):
    assert ids(after["minhash_near_dedup"]) == Counter([*CLEAN_TEXTS, 42, 43, 44, None])


def test_substring_dedup_removes_repeated_passage_and_preserves_clean_documents(after):
    rows = after["suffix_array_dedup"]
    deduped_texts = {
        42: f"{generate_text(42, 90)}.",
        43: f"!{generate_text(43, 90)}",
        None: generate_text(99, 120),
    }
    assert {row.doc_id: row.text for row in rows} == CLEAN_TEXTS | deduped_texts
    assert all(
        row.n_chars == (row.doc_id and len(row.text)) and row.removed == "mine"
        for row in rows
    )


def test_encodes_every_mixed_row_including_duplicates(after):
    mixed = after["mix_to_weights"]
    encoded = after["byte_bpe"]
    assert max(ids(mixed).values()) == 2
    assert_conflicting_columns_preserved(mixed)
    expected = Counter(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    )
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == expected


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_accepts_unlabelled_null_and_empty_texts(spark, name):
    docs = documents(spark, [(1, None), (2, ""), (3, CLEAN_TEXTS[3])])
    id_counts = ids(dict(corpus_pipeline.STAGES)[name](spark, docs, "").collect())
    assert (
        3 in id_counts and max(id_counts.values()) <= 2
        if name == "mix_to_weights"
        else id_counts == Counter([1, 2, 3])
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.count()) == (
        ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"],
        0,
    )
