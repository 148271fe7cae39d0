"""Test the jobs on the sample tables using reference SQL, brute-force results or held-out accuracy."""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pytest
import tiktoken

from tests.support import assert_same_rows, get_data_folder, run_sql
from wakeline.llm import jobs, jobs_sql
from wakeline.llm.vectors import Cosine, exhaustive_search, recall

FOLDER = get_data_folder("sf0.01")


@pytest.fixture(scope="module")
def beside_documents(spark):
    """Return a function that runs a job and joins its output to the source documents on ``doc_id``."""

    def run_and_join(job):
        docs = pd.read_parquet(
            f"{FOLDER}/documents.parquet", columns=["doc_id", "text", "lang"]
        )
        result = job(spark, FOLDER).toArrow().to_pandas()
        assert sorted(result["doc_id"]) == sorted(docs["doc_id"])
        return result.merge(docs, on="doc_id")

    return run_and_join


def compute_hash_buckets(df, num_buckets):
    return df["doc_id"].map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_buckets
    )


@pytest.mark.parametrize(
    ("job", "statement", "scale"),
    [
        (jobs.suffix_array_dedup, jobs_sql.REPEATED_BYTES, "sf0.001"),
        (jobs.minhash_near_dedup, jobs_sql.NEAR_DUPLICATE_GROUPS, "sf0.01"),
        (jobs.voronoi_top_k, jobs_sql.TOP_INNER_PRODUCTS, "sf0.1"),
    ],
    ids=["repeats", "near_duplicates", "top_k"],
)
def test_exact_jobs_match_reference_sql(spark, job, statement, scale):
    assert_same_rows(
        job(spark, get_data_folder(scale)), run_sql(get_data_folder(scale), statement)
    )


def test_each_source_meets_target_within_half_a_document(beside_documents):
    result = beside_documents(jobs.mix_to_weights)
    source_stats = result.groupby("source").agg(
        {"size": "max", "taken": "sum", "target": "first"}
    )
    assert source_stats["target"].sum() == pytest.approx(
        1.5 * result["text"].str.split().str.len().sum()
    )
    assert (
        (source_stats["taken"] - source_stats["target"]).abs()
        <= source_stats["size"] / 2
    ).all()
    assert (result["taken"] <= 2 * result["size"]).all()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_learned_partition_search_reaches_90_percent_recall(spark, scale):
    embeddings = spark.read.parquet(f"{get_data_folder(scale)}/embeddings.parquet")
    exact_neighbours = exhaustive_search(
        embeddings.where("vec_id % 50 = 0"), embeddings, Cosine(), jobs.NEIGHBOUR_COUNT
    )
    assert (
        recall(
            jobs.learned_partition_search(spark, get_data_folder(scale)),
            exact_neighbours,
        )
        >= 0.9
    )


def test_rendered_pages_include_heading_and_exclude_scripts(spark):
    pages = jobs.render_pages(spark, FOLDER).collect()
    assert len(pages) == len(pd.read_parquet(f"{FOLDER}/pages.parquet"))
    assert all(
        f"\n\n{page.title}\n\n" in page.text and "track(" not in page.text
        for page in pages
    )


def test_language_prediction_reaches_95_percent_held_out_accuracy(beside_documents):
    result = beside_documents(jobs.predict_languages)
    assert (
        result["held_out"].equals(compute_hash_buckets(result, 3) == 1)
        and result["score"].between(0, 1).all()
    )
    assert (result["lang_pred"] == result["lang"])[result["held_out"]].mean() >= 0.95


def test_shards_are_balanced_and_colocate_duplicates(beside_documents):
    result = beside_documents(jobs.balance_shards)
    shard_sizes = result.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(40))
        and shard_sizes.max() < 1.01 * shard_sizes.min()
    )
    assert result.groupby("text")["shard"].nunique().max() == 1
    assert list(zip(result["size"] - 16, result["text_crc32"])) == [
        (len(text), zlib.crc32(text)) for text in result["text"].str.encode("utf-8")
    ]


def test_token_digests_match_tiktoken(beside_documents):
    codec = jobs.load_codec()
    reference = tiktoken.Encoding(
        "test", pat_str=codec.pattern, mergeable_ranks=codec.ranks, special_tokens={}
    )
    for row in beside_documents(jobs.byte_bpe_round_trip).itertuples():
        ids = np.array(reference.encode_ordinary(row.text), "<u4")
        digests = [
            hashlib.sha256(content).hexdigest() for content in (ids, row.text.encode())
        ]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [
            len(ids),
            *digests,
        ]


def test_only_held_out_documents_contain_out_of_vocabulary_words(beside_documents):
    result = beside_documents(jobs.lattice_likelihood)
    train = result[~result["held_out"]]
    held_out = result[result["held_out"]]
    assert result["held_out"].equals(compute_hash_buckets(result, 7) == 2)
    assert (
        train["n_known"].equals(train["n_tokens"])
        and held_out["n_known"].sum() < held_out["n_tokens"].sum()
    )
    assert set(result["train_tokens"]) == {train["n_tokens"].sum()}
    assert (result["score"] < 0).all() and result["score"].corr(
        result["base_score"]
    ) > 0.95
