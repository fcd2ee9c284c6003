"""Compute exact token counts for every prefix of every text using dynamic programming.

This relies on two properties of byte-pair encoding (BPE). Dropping the last token of an encoding
gives the encoding of the remaining prefix, and a token sequence is a valid encoding if and only if
every adjacent pair re-encodes to itself. So exactly one of the pieces ending at a position can follow
the last token of its preceding prefix, and the count at that position is that prefix's count plus one.
"""

import os
from array import array
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    element_at,
    least,
    lit,
    size,
    transform,
    when,
)

from careloom.llm.blocks import to_list_array, to_byte_buffer, lengths_to_offsets
from careloom.llm.frames import map_texts

# SentencePiece's space marker, which it also prepends to every text.
SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
DEFAULT_MODEL = "piece_bpe_32k.model"

# Per-worker cache limits for runs and piece pairs. These affect only speed and memory usage.
REMEMBERED_RUNS = 500_000
MAX_CACHED_RUN_LENGTH = 64
MAX_CACHED_PAIRS = 200_000

# Test inputs that detect models that normalise text, lack byte fallback or do not use BPE.
PROBE_TEXTS = (
    "  Two  spaces,\ta tab\nand a line. ",
    "ﬁ ① Ｗ e\u0301 \U0001fae8",
    "<s> interrelatedness",
)


class PrefixCounter:
    """Prefix token counter for a SentencePiece BPE model with byte fallback and no normalisation."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._pieces = ahocorasick.Automaton()
        # No token can span a byte pair that occurs in no piece, so texts are split into runs there.
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[:, 0x80:0xC0] = True
        for piece in scores:
            self._pieces.add_word(piece, piece)
            piece_bytes = list(piece.encode())
            self._joinable[piece_bytes[:-1], piece_bytes[1:]] = True
        self._pieces.make_automaton()
        self._known_runs: dict[str, bytes] = {}
        self._may_follow = lru_cache(MAX_CACHED_PAIRS)(self._stay_apart)

    def __reduce__(self):
        return PrefixCounter, (self._scores,)

    @classmethod
    def from_model(cls, path: str) -> "PrefixCounter":
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = (
            i
            for i in range(model.vocab_size())
            if not any(check(i) for check in special_checks)
        )
        scores = {
            model.id_to_piece(i).replace(SPACE, " "): model.get_score(i)
            for i in regular_ids
        }
        counter = cls(scores)
        for text, counts in zip(
            PROBE_TEXTS, counter.count(pa.array(PROBE_TEXTS)).to_pylist()
        ):
            if counts != [
                len(model.encode(text[:end])) for end in range(len(text) + 1)
            ]:
                raise ValueError(
                    f"{path} must be BPE with byte fallback and no normalisation."
                )
        return counter

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token counts of each text's prefixes of 0, 1, 2, ... characters."""
        data, text_offsets = to_byte_buffer(
            pc.replace_substring(texts, SPACE, " "), before=" "
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        run_offsets = np.flatnonzero(is_boundary)
        runs = pa.LargeStringArray.from_buffers(
            len(run_offsets) - 1, *map(pa.py_buffer, (run_offsets, data))
        )
        runs = runs.dictionary_encode()
        get_cached = self._known_runs.get
        deltas = [
            get_cached(run) or self._steps(run) for run in runs.dictionary.to_pylist()
        ]
        deltas = pa.array(deltas, pa.large_binary()).take(runs.indices)
        offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        deltas = np.frombuffer(deltas.buffers()[2], np.int32, offsets[-1])
        counts = np.cumsum(deltas, dtype=np.int32)
        starts = offsets[:-1]
        counts -= np.repeat(counts[starts] - deltas[starts], np.diff(offsets))
        # The position of the leading space represents the empty prefix, which has no tokens.
        counts[starts] = 0
        return to_list_array(offsets, counts)

    def _steps(self, run: str) -> bytes:
        """Return the token count delta for each character of a run, as packed 32-bit integers."""
        last_tokens = [""] * (len(run) + 1)
        for end_index, piece in self._pieces.iter(run):
            if not last_tokens[end_index + 1]:
                prev_token = last_tokens[end_index + 1 - len(piece)]
                if self._may_follow(prev_token, piece):
                    last_tokens[end_index + 1] = piece
        counts = [0]
        for character, token in zip(run, last_tokens[1:]):
            if token:
                counts.append(counts[-len(token)] + 1)
            else:
                # Byte fallback: an out-of-vocabulary character takes one token per byte.
                counts.append(counts[-1] + len(character.encode()))
        deltas = array("i", map(sub, counts[1:], counts)).tobytes()
        if len(self._known_runs) >= REMEMBERED_RUNS:
            self._known_runs.clear()
        if len(run) <= MAX_CACHED_RUN_LENGTH:
            self._known_runs[run] = deltas
        return deltas

    def _stay_apart(self, before: str, piece: str) -> bool:
        """Return whether `piece` is the last token of `before + piece`. `before` may be empty."""
        tokens = list(before + piece)
        while True:
            pairs = enumerate(map("".join, pairwise(tokens)))
            merges = [
                (-self._scores[pair], index)
                for index, pair in pairs
                if pair in self._scores
            ]
            if not merges:
                return tokens[-1] == piece
            _, index = min(merges)
            tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]


def count_prefix_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add `prefix_tokens`, an array whose element `i` is the token count of the first `i` characters.

    Each count matches encoding that prefix alone with SentencePiece, without special tokens. A null
    or empty text gets `[0]`. Once the column is stored, `total_tokens`, `tokens_in_prefix` and
    `longest_prefix` can query it without the tokenizer. The model file is read only on the driver
    and defaults to `DEFAULT_MODEL` in `$TOKENIZER_DIR`.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    counter = docs.sparkSession.sparkContext.broadcast(PrefixCounter.from_model(path))
    counts = map_texts(lambda texts: counter.value.count(texts), "array<int>")
    return docs.withColumn("prefix_tokens", counts)


def total_tokens(counts: Column) -> Column:
    return element_at(counts, -1).cast("long")


def tokens_in_prefix(counts: Column, max_chars: Column | int) -> Column:
    """Return the token count after truncating the text to at most `max_chars` characters."""
    return counts[least(lit(max_chars), size(counts) - 1)].cast("long")


def longest_prefix(counts: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most `budget` tokens (`budget` >= 0).

    Adding a character can lower the count, so the result may extend past the first over-budget prefix.
    """
    valid_lengths = transform(
        counts, lambda count, length: when(count <= budget, length)
    )
    is_within_budget = total_tokens(counts) <= budget
    return (
        when(is_within_budget, size(counts) - 1)
        .otherwise(array_max(valid_lengths))
        .cast("long")
    )
