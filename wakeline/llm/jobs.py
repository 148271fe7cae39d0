"""Jobs that run each operator with production settings on a full table from a folder of Parquet tables."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, length, lit, sha2, size, when

from wakeline.llm.alignment import align_tokens, count_links
from wakeline.llm.bottom_k import SimilarityConfig
from wakeline.llm.bpe import BytePairCodec, encode_texts
from wakeline.llm.html_text import extract_text
from wakeline.llm.language import fit_language_model, identify_languages
from wakeline.llm.learned_index import approximate_neighbours
from wakeline.llm.merkle import ManifestLayout, MerkleManifest
from wakeline.llm.mixing import MixRecipe, plan_mix
from wakeline.llm.near_duplicates import near_duplicate_groups
from wakeline.llm.quality import fit_quality_model, score_quality
from wakeline.llm.repeats import remove_repeated_substrings
from wakeline.llm.rows import digest, text_bytes
from wakeline.llm.sharding import assign_shards
from wakeline.llm.subword_model import SubwordModel, with_lattice_scores
from wakeline.llm.tokenizer_pair import TokenizerPair
from wakeline.llm.voronoi_join import quantise, top_inner_products
from wakeline.llm.word_counts import WordCounts, with_word_scores

TRAINING_MIX = MixRecipe(weights=(3, 1, 2), volume=1.5, max_copies=2)
NEIGHBOUR_COUNT = 5
SHARD_COUNT = 40
CORPUS_MANIFEST = ManifestLayout(arity=3)

# Storage overhead per document, in addition to its text.
_RECORD_OVERHEAD_BYTES = 16

_RANK_FILE = "byte_bpe_50k.tiktoken"
_BYTE_BPE_FILE = "byte_bpe_50k.json"
_PIECE_FILE = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def load_codec(tokenizers: str | None = None) -> BytePairCodec:
    """Load the byte-level BPE codec from the ``tokenizers`` folder, which defaults to ``$TOKENIZER_DIR``."""
    return BytePairCodec.from_rank_file(_get_tokenizer_path(tokenizers, _RANK_FILE))


def mix_to_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document contributes to a mix 1.5 times the corpus size, cycling source weights 3, 1, 2."""
    plan_df = plan_mix(
        read_documents(spark, folder).select("doc_id", "source", "text"), TRAINING_MIX
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
        "inclusion",
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return per-document removal stats and a digest of what remains."""
    deduped_df = remove_repeated_substrings(
        read_documents(spark, folder).select("doc_id", "text")
    )
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduped_df.select(
        "doc_id",
        (length("kept_bytes") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def learned_partition_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find five approximate nearest neighbours by cosine for every 50th embedding, using a learned partition index."""
    embeddings = _read_embeddings(spark, folder)
    return approximate_neighbours(
        _sample_queries(embeddings), embeddings, NEIGHBOUR_COUNT
    )


def minhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity of four-word shingles, and flag which to keep."""
    return near_duplicate_groups(
        read_documents(spark, folder), SimilarityConfig(shingle_words=4)
    )


def render_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the title and visible text of each web page, preserving block, list and table layout."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet")).select(
        "page_id", "url", "title", "text"
    )


def voronoi_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact top five by inner product for every 50th embedding, after quantising to steps of 1/256."""
    embeddings = quantise(_read_embeddings(spark, folder), scale=256)
    return top_inner_products(_sample_queries(embeddings), embeddings, NEIGHBOUR_COUNT)


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. One third of the documents are marked ``held_out`` and not used to train."""
    docs = _with_holdout_flag(read_documents(spark, folder), fold=1, folds=3)
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def balance_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, co-locating identical texts. Null text counts as empty."""
    metadata_df = read_documents(spark, folder).select(
        "doc_id",
        (length(text_bytes()).cast("long") + _RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("bytes").alias("law"),
        digest(text_bytes()).alias("content"),
    )
    sharded_df = assign_shards(
        metadata_df,
        SHARD_COUNT,
        group=col("content"),
        size=col("size"),
        order=col("doc_id"),
    )
    return sharded_df.drop("content").withColumn("grown_shard", lit(None).cast("int"))


def byte_bpe_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""
    return encode_with_digests(
        read_documents(spark, folder), load_codec(tokenizers)
    ).drop("token_ids")


def encode_with_digests(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode each document as packed ``token_ids``, with digests that consumers can use to verify them."""
    encoded_df = encode_texts(
        docs.select("doc_id", "text"), codec, packed=True, round_trip=True
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded_df.select("doc_id", "n_tokens", *digests, "token_ids")


def lattice_likelihood(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under a subword model and a word model.

    One seventh of the documents are marked ``held_out`` and not used to train.
    """
    docs = _with_holdout_flag(
        read_documents(spark, folder).select("doc_id", "text"), fold=2, folds=7
    )
    counts = WordCounts.of(docs.filter(~col("held_out")))
    model = SubwordModel.from_sentencepiece(
        _get_tokenizer_path(tokenizers, _PIECE_FILE)
    ).adapted_to(counts)
    scored_df = with_word_scores(
        with_lattice_scores(docs, model), counts, keep_text=False
    )
    train_tokens = lit(counts.tokens).cast("long").alias("train_tokens")
    return scored_df.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def align_tokenizers(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    pair = TokenizerPair.from_files(
        *(
            _get_tokenizer_path(tokenizers, name)
            for name in (_BYTE_BPE_FILE, _PIECE_FILE)
        )
    )
    docs = read_documents(spark, folder).select("doc_id", "text")
    aligned_df = align_tokens(docs, pair, count_links(docs, pair), keep_text=False)
    groups_sha256 = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    return aligned_df.withColumn("groups_sha256", groups_sha256).drop("groups")


def merkle_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Build the corpus's Merkle manifest and return each document's leaf, source digest, root and inclusion proof."""
    return MerkleManifest.build(read_documents(spark, folder), CORPUS_MANIFEST).proofs()


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality. One third of the documents are marked ``held_out`` and not used to train."""
    docs = _with_holdout_flag(
        read_documents(spark, folder).select("doc_id", "text"), fold=1, folds=3
    )
    model = fit_quality_model(
        docs.filter(~col("held_out")), spark.read.parquet(f"{folder}/labels.parquet")
    )
    return score_quality(docs, model).drop("text")


def _read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def _sample_queries(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(col("vec_id") % 50 == 0)


def _with_holdout_flag(docs: DataFrame, fold: int, folds: int) -> DataFrame:
    """Hash ``doc_id`` into ``folds`` buckets and mark bucket ``fold`` as ``held_out``. Null ids are never held out."""
    bucket = crc32(col("doc_id").cast("string").cast("binary")) % folds
    return docs.withColumn("held_out", bucket.eqNullSafe(fold))


def _get_tokenizer_path(tokenizers: str | None, filename: str) -> Path:
    return Path(tokenizers or os.environ["TOKENIZER_DIR"], filename)
