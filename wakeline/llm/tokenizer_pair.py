"""A pair of tokenizers to align: A is a byte-level BPE and B is a SentencePiece model with byte fallback.

Neither produces a token that spans a space following a word, so texts are split at those spaces and each distinct word
in a batch is encoded once.
"""

import json
import re
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wakeline.llm.arrays import build_binary_array, byte_lengths, flatten_binary_array
from wakeline.llm.bpe import SPLIT_PATTERN

# Bytes that map to themselves in a byte-level vocabulary.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Short Latin-script texts, whose characters are classified the same way in every Unicode version.
_PLAIN_TEXT = re.compile(r"[\x00-\u024f]{1,4096}")

_WORDS_PER_RUN = 128
_SPACE = ord(" ")
_SPACE_MARK = "▁"


class TokenizerPair(NamedTuple):
    """Both tokenizers and their id-to-bytes tables. ``ranked`` is a much faster tiktoken version of A."""

    a: Tokenizer
    ranked: tiktoken.Encoding
    b: SentencePieceProcessor
    a_bytes: pa.Array
    b_bytes: pa.Array

    @classmethod
    def from_files(
        cls, bpe_path: str | Path, sentencepiece_path: str | Path
    ) -> "TokenizerPair":
        """Load a ``tokenizers`` JSON file and a SentencePiece model, rejecting unsupported tokenizer types."""
        config_json = Path(bpe_path).read_text(encoding="utf-8")
        ranks, base_config = _byte_level_ranks(
            config := json.loads(config_json)
        ), config | {"added_tokens": []}
        encoding = tiktoken.Encoding(
            "ranked", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        b = SentencePieceProcessor(model_file=str(sentencepiece_path))
        pieces = [_piece_bytes(b, piece_id) for piece_id in range(b.vocab_size())]
        if any(b" " in piece.lstrip(b" ") for piece in pieces):
            raise ValueError(f"{sentencepiece_path} has pieces that span words")
        a_bytes = pa.array(sorted(ranks, key=ranks.get), pa.binary())
        return cls(
            Tokenizer.from_str(json.dumps(base_config)),
            encoding,
            b,
            a_bytes,
            pa.array(pieces, pa.binary()),
        )

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of the :func:`pretokenize` words that round-trip in both tokenizers, and their flat A and B ids."""
        is_lossless = ~pc.match_substring(words, _SPACE_MARK).to_numpy(
            zero_copy_only=False
        )
        runs, run_sizes = _join_runs(words.filter(is_lossless))
        a_ids, b_ids, is_run_lossless = self._encode_each(runs)
        if not is_run_lossless.all():
            retry_indices = np.flatnonzero(is_lossless)[
                np.repeat(~is_run_lossless, run_sizes)
            ]
            is_lossless[retry_indices] = self._encode_each(words.take(retry_indices))[2]
            a_ids, b_ids, _ = self._encode_each(words.filter(is_lossless))
        return is_lossless, a_ids, b_ids

    def _encode_each(self, runs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        texts = [run.decode(errors="replace") for run in runs.to_pylist()]
        a_encoded = [
            (
                self.ranked.encode_ordinary(text)
                if _PLAIN_TEXT.fullmatch(text)
                else self.a.encode(text, add_special_tokens=False).ids
            )
            for text in texts
        ]
        b_encoded = (
            self.b.encode([text[1:] for text in texts], num_threads=1) if texts else []
        )
        a_ids = pa.array(a_encoded, pa.list_(pa.int32()))
        b_ids = pa.array(b_encoded, pa.list_(pa.int32()))
        is_lossless = _decodes_to_words(a_ids, self.a_bytes, runs) & _decodes_to_words(
            b_ids, self.b_bytes, runs
        )
        return a_ids.values.to_numpy(), b_ids.values.to_numpy(), is_lossless


def pretokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Prepend a space to each non-empty text and split it before interior spaces not preceded by whitespace.

    ``texts`` is a binary array. Returns each word's source text index and the words, with their spaces preserved.
    """
    non_empty = np.flatnonzero(byte_lengths(texts))
    content, offsets = flatten_binary_array(
        pc.binary_join_element_wise(b"", texts.take(non_empty), b" ")
    )
    is_start = content == _SPACE
    is_start[offsets[1:] - 1] = False
    spaces = np.flatnonzero(is_start)
    is_start[spaces] = ~_may_follow_white_space(content, spaces)
    is_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_start)
    text_indices = np.repeat(non_empty, np.diff(np.searchsorted(starts, offsets)))
    return text_indices, build_binary_array(content, np.append(starts, len(content)))


def _join_runs(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Concatenate adjacent words that would split apart again, to reduce encoder calls. Return runs and word counts."""
    content, offsets = flatten_binary_array(words)
    is_boundary = np.arange(len(offsets)) % _WORDS_PER_RUN == 0
    is_boundary[1:] |= _may_follow_white_space(content, offsets[1:])
    is_boundary[-1] = True
    return build_binary_array(content, offsets[is_boundary]), np.diff(
        np.flatnonzero(is_boundary)
    )


def _may_follow_white_space(content: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check the two bytes before each position for whitespace. A false positive only produces a longer word."""
    space_suffixes = [
        int.from_bytes(char.encode()[-2:])
        for char in map(chr, range(0x80, 0x3001))
        if char.isspace()
    ]
    prev_byte = content[positions - 1]
    return (prev_byte <= _SPACE) | np.isin(
        content[positions - 2].astype(np.int32) << 8 | prev_byte,
        space_suffixes,
        kind="table",
    )


def _decodes_to_words(
    ids: pa.ListArray, token_bytes: pa.Array, words: pa.Array
) -> np.ndarray:
    content, offsets = flatten_binary_array(token_bytes.take(ids.values))
    return pc.equal(
        build_binary_array(content, offsets[ids.offsets.to_numpy()]), words
    ).to_numpy(zero_copy_only=False)


def _byte_level_ranks(config: dict) -> dict[bytes, int]:
    """Map token bytes to token ids, after validating that ids increase in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not config["normalizer"]
    )
    merge_ids = (
        [model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]]
        if is_supported
        else []
    )
    if not is_supported or merge_ids != sorted(set(merge_ids)):
        raise ValueError(
            "Tokenizer A must be a byte-level BPE without normaliser, numbered in the order of its merges"
        )
    non_printable = (value for value in range(256) if value not in _PRINTABLE_BYTES)
    byte_decoder = {256 + index: value for index, value in enumerate(non_printable)}
    return {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in model["vocab"].items()
    }


def _piece_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    return (
        bytes([int(piece[1:-1], 16)])
        if model.is_byte(piece_id)
        else piece.replace(_SPACE_MARK, " ").encode()
    )
