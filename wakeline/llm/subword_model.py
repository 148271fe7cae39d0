"""Score documents by their marginal probability under a unigram model of subword pieces (Kudo, 2018).

A text's probability is summed over all segmentations, not just the best one, using the forward algorithm in log space.
Pieces never span whitespace, so the sum factorises by word and a task scores each distinct word once.

The pieces and their initial scores come from an existing vocabulary. The scores can then be adapted to a corpus; the
vocabulary is fixed.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import make_text_udf
from wakeline.llm.lattice import Lattice, PieceTrie
from wakeline.llm.rows import text_bytes
from wakeline.llm.word_counts import SLICE_BYTES, WordCounts, split_words

# Assumed mean text length in pieces. Sets the end-of-text probability until the model is adapted to a corpus.
_PIECES_PER_TEXT = 1000


@dataclass(frozen=True)
class SubwordModel:
    """Natural-log probabilities for each piece in the trie and for end-of-text. The probabilities sum to 1."""

    trie: PieceTrie
    scores: np.ndarray
    end_score: float

    @classmethod
    def from_scores(cls, scores: Mapping[bytes, float]) -> "SubwordModel":
        """Build a model from per-piece log weights. A leading space starts a word; missing bytes get the lowest weight."""
        min_score = min(scores.values(), default=0.0)
        all_scores = {bytes([byte]): min_score for byte in range(256)} | dict(scores)
        weights = np.array(list(all_scores.values()))
        end_prob = 1 / _PIECES_PER_TEXT
        return cls(
            PieceTrie(list(all_scores)),
            weights - np.logaddexp.reduce(weights) + math.log1p(-end_prob),
            math.log(end_prob),
        )

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> "SubwordModel":
        """Load the pieces and scores of a SentencePiece model.

        Unigram scores are log probabilities. BPE scores are integers that only rank the pieces, so they are converted
        to weights using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_token_checks)
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        if (scores == np.round(scores)).all():
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        pieces = (
            model.id_to_piece(piece_id)
            .replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
            .encode()
            for piece_id in ids
        )
        return cls.from_scores(dict(zip(pieces, scores)))

    def adapted_to(
        self, word_counts: WordCounts, prior_pieces: float = 10_000
    ) -> "SubwordModel":
        """Return the model after one expectation-maximisation (EM) step over the word counts.

        The current scores act as a prior worth ``prior_pieces`` pseudo-counts, so no piece gets zero probability and
        an empty corpus leaves the model unchanged. One sum per piece is collected to the driver.
        """

        def compute_expected_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            piece_counts = np.zeros(len(self.scores))
            for batch in batches:
                for word_indices, lattice in Lattice.of_words(
                    batch["word"], self.trie, self.scores
                ):
                    piece_counts += lattice.expected_uses(
                        batch["count"].to_numpy()[word_indices]
                    )
            yield pa.record_batch(
                {
                    "piece": piece_counts.nonzero()[0],
                    "uses": piece_counts[piece_counts != 0],
                }
            )

        expected = word_counts.table.mapInArrow(
            compute_expected_counts, "piece long, uses double"
        )
        expected = expected.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        piece_counts = prior_pieces * np.exp(np.append(self.scores, self.end_score))
        piece_counts[expected["piece"].to_numpy()] += expected["uses"].to_numpy()
        piece_counts[-1] += word_counts.documents
        scores = np.log(piece_counts / piece_counts.sum())
        return replace(self, scores=scores[:-1], end_score=scores[-1])

    def log10_probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the log10 probability of each text in a binary array."""
        text_indices, words = split_words(texts)
        encoded = words.dictionary_encode()
        marginals = np.empty(len(encoded.dictionary))
        for word_indices, lattice in Lattice.of_words(
            encoded.dictionary, self.trie, self.scores
        ):
            marginals[word_indices] = lattice.forward()[-1]
        totals = np.bincount(
            text_indices, marginals[encoded.indices.to_numpy()], len(texts)
        )
        return pa.array((totals + self.end_score) / math.log(10))


def with_lattice_scores(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add ``score``: the log10 probability of the lower-cased words and end-of-text, summed over all segmentations.

    Null or blank text gets only the end-of-text score. The vocabulary covers every byte, so all scores are finite.
    Duplicate rows are each scored, and no shuffle is needed.
    """
    return docs.withColumn(
        "score",
        make_text_udf(model.log10_probabilities, "double", SLICE_BYTES)(text_bytes()),
    )
