"""Exact and near-duplicate line removal using a deletion-neighbourhood join.

Edit distance is measured in words. A variant of a line has one gap per allowed edit, either in
place of a deleted word or between two words. Two lines are within the edit bound if and only if
they share a variant (Bocek, Hunt and Stiller, "Fast similarity search in large dictionaries",
2007). Because gap positions are preserved, all lines sharing a variant are within the bound of each
other, so each is verified only against the earliest, regardless of group size.

Variants outnumber the words in the corpus, so two lossless pruning steps run first: identical lines
are deduplicated to their first occurrence, and only lines that share an anchor emit variants.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from careloom.llm.blocks import (
    TokenizedTexts,
    to_list_array,
    to_struct_array,
    distinct,
    lengths_to_offsets,
    segment_positions,
    mix64,
)
from careloom.llm.frames import (
    arrow_function,
    document_key,
    let,
    map_texts,
    unpack_rows,
    pack_rows,
    working_folder,
)
from careloom.operators.joins import skew_safe_join
from careloom.storage import materialise

GAP = np.uint64(1)


@dataclass(frozen=True)
class LineMatcher:
    """Matches lines that have identical words, or at least `min_words` each and are within
    `max_edits` edits.
    """

    max_edits: int
    min_words: int

    def __post_init__(self):
        if not 0 <= self.max_edits < self.min_words:
            raise ValueError("max_edits must be at least 0 and less than min_words.")

    def lines(self, texts: pa.Array) -> pa.Array:
        """Return the line number, digest and anchors of every non-blank line in each text."""
        words = TokenizedTexts(texts)
        hashes = words.hashes()
        newlines = np.flatnonzero(words.data == ord("\n"))
        text_offsets = np.searchsorted(newlines, words.byte_offsets)
        ends = np.searchsorted(words.starts, newlines)
        starts = np.concatenate([[0], ends[:-1]])
        has_words = ends > starts
        starts, ends = starts[has_words], ends[has_words]
        spans = zip(starts.tolist(), ends.tolist())
        lines = to_struct_array(
            number=segment_positions(text_offsets)[has_words].astype(np.int32),
            digest=pa.array(
                [xxhash.xxh3_128_digest(hashes[a:b]) for a, b in spans], pa.binary()
            ),
            anchors=self._anchors(lengths_to_offsets(hashes), starts, ends),
        )
        return to_list_array(lengths_to_offsets(has_words)[text_offsets], lines)

    def variants(self, lines: pa.Array) -> pa.Array:
        """Return the distinct variant hashes of each line."""
        words = TokenizedTexts(lines)
        max_length = np.diff(words.offsets).max() + self.max_edits
        weights = mix64(np.arange(1, max_length + 1, dtype=np.uint64)) | 1
        variant_hashes = [
            distinct(_gapped_hashes(line, weights, self.max_edits)).view(np.int64)
            for line in np.split(words.hashes(), words.offsets[1:-1])
        ]
        return pa.array(variant_hashes, pa.list_(pa.int64()))

    def _anchors(
        self, prefix_sums: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Return each line's segment hashes as blocking keys; matching lines share at least one.

        Split the shorter line of a match into `max_edits + 1` segments. Some segment `j` is
        unchanged, with at most `j` edits before it and the rest after it, which bounds its shift.
        """
        num_segments = self.max_edits + 1
        lengths = ends - starts
        max_width = lengths // num_segments
        min_width = (lengths - self.max_edits) // num_segments
        eligible = (lengths >= self.min_words) & (self.max_edits > 0)
        anchors, is_valid = [], []
        for width, mask in (
            (max_width, eligible),
            (min_width, eligible & (min_width < max_width)),
        ):
            for segment in range(num_segments):
                max_shift = min(segment, self.max_edits - segment)
                base_offset = (
                    starts + segment * width
                    if max_shift == segment
                    else ends - (num_segments - segment) * width
                )
                for offset in (
                    base_offset + shift for shift in range(-max_shift, max_shift + 1)
                ):
                    start_sum, end_sum = prefix_sums.take(
                        [offset, offset + width], mode="clip"
                    )
                    anchors.append(end_sum - start_sum + np.uint64(segment))
                    is_valid.append(
                        mask & (offset >= starts) & (offset + width <= ends)
                    )
        anchors = np.column_stack(anchors)
        is_valid = np.column_stack(is_valid)
        return to_list_array(
            lengths_to_offsets(is_valid.sum(axis=1)), anchors[is_valid].view(np.int64)
        )


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 8
) -> DataFrame:
    """Remove lines of `text` that match an earlier line and list their numbers in `removed_lines`.

    Lines end at \\n and are numbered from 0. Words are split on ASCII whitespace and are
    case-sensitive. Lines match if their words are identical, or if both have at least `min_words`
    and at most `max_edits` words must be inserted, deleted or replaced. A line of `n` words has
    about `(2n) ** max_edits` variants, so keep `max_edits` small.

    Lines are ordered by `doc_id`, then line number, and an earlier line counts even if it is itself
    removed. Null ids sort last, and different texts with the same id are ordered by hash. Rows with
    the same id and text are treated as one document and get the same result. Blank lines are kept,
    and a null text stays null.
    """
    matcher = LineMatcher(max_edits, min_words)
    texts = docs.select(document_key(), "text")
    line_metadata = map_texts(
        matcher.lines, "array<struct<number int, digest binary, anchors array<long>>>"
    )
    with working_folder(docs.sparkSession) as scratch:
        lines = scratch.keep(texts.select("key", inline(line_metadata)))
        first_occurrences = scratch.keep(
            lines.groupBy("digest")
            .agg(
                F.min(struct("key", "number", "anchors")).alias("line"),
                count("*").alias("n"),
            )
            .select(
                "digest", "n", "line.*", monotonically_increasing_id().alias("line_id")
            )
        )
        candidates = scratch.keep(
            _with_line_text(
                scratch.keep(_find_candidate_lines(first_occurrences)), texts
            )
        )
        near_duplicates = scratch.keep(_find_near_duplicates(candidates, matcher))
        removals = materialise(
            _find_exact_duplicates(lines, first_occurrences)
            .union(near_duplicates)
            .groupBy("key")
            .agg(sort_array(collect_set("number")).alias("removed"))
        )
    removed = col("removed")
    text = when(removed.isNull(), col("row.text")).otherwise(
        _drop_lines("row.text", removed)
    )
    return unpack_rows(
        pack_rows(docs, document_key()).join(removals, "key", "left"),
        text=text,
        removed_lines=coalesce(removed, array()),
    )


def is_within_edit_distance(a: Sequence, b: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between `a` and `b` is at most `max_edits`."""
    if abs(len(a) - len(b)) > max_edits:
        return False
    mismatch = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), None)
    if mismatch is None:
        return True
    skips = ((1, 1), (1, 0), (0, 1))
    return any(
        is_within_edit_distance(a[mismatch + i :], b[mismatch + j :], max_edits - 1)
        for i, j in skips
    )


def _gapped_hashes(words: np.ndarray, weights: np.ndarray, num_gaps: int) -> np.ndarray:
    """Hash every variant with `num_gaps` gaps as the position-weighted sum of its word hashes."""
    num_words = len(words)
    if num_gaps > 1:
        variants = [
            np.concatenate([words[:position], [GAP], words[position + deleted :]])
            for deleted in (0, 1)
            for position in range(num_words + 1 - deleted)
        ]
        return np.concatenate(
            [_gapped_hashes(variant, weights, num_gaps - 1) for variant in variants]
        )
    prefix_sums = lengths_to_offsets(words * weights[:num_words])
    shifted_sums = lengths_to_offsets(words * weights[1 : num_words + 1])
    substitution_hashes = prefix_sums[-1] + (GAP - words) * weights[:num_words]
    insertion_hashes = (
        prefix_sums + GAP * weights[: num_words + 1] + (shifted_sums[-1] - shifted_sums)
    )
    return np.concatenate([substitution_hashes, insertion_hashes])


def _line_position() -> Column:
    return struct("key", "number")


def _find_exact_duplicates(lines: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    repeated = first_occurrences.filter("n > 1").select(
        "digest", _line_position().alias("first")
    )
    return (
        lines.join(repeated, "digest")
        .filter(_line_position() != col("first"))
        .select("key", "number")
    )


def _find_candidate_lines(lines: DataFrame) -> DataFrame:
    postings = lines.select("line_id", explode("anchors").alias("hash"))
    return lines.join(_filter_shared_postings(postings), "line_id", "left_semi").select(
        "key", "number", "line_id"
    )


def _filter_shared_postings(postings: DataFrame) -> DataFrame:
    shared_hashes = postings.groupBy("hash").count().filter("count > 1")
    return skew_safe_join(postings, shared_hashes, "hash", "left_semi")


def _with_line_text(lines: DataFrame, texts: DataFrame) -> DataFrame:
    lines_by_doc = lines.groupBy("key").agg(
        collect_list(struct("number", "line_id")).alias("lines")
    )
    lines_with_text = let(
        split("text", "\n"),
        lambda doc_lines: transform(
            "lines", lambda line: line.withField("text", doc_lines[line.number])
        ),
    )
    return (
        texts.join(lines_by_doc, "key")
        .select("key", inline(lines_with_text))
        .dropDuplicates(["line_id"])
    )


def _find_near_duplicates(candidates: DataFrame, matcher: LineMatcher) -> DataFrame:
    def verify_pairs(lines: pa.Array, other_lines: pa.Array) -> pa.Array:
        pairs = zip(
            *(side.cast(pa.large_binary()).to_pylist() for side in (lines, other_lines))
        )
        is_match = [
            is_within_edit_distance(a.split(), b.split(), matcher.max_edits)
            for a, b in pairs
        ]
        return pa.array(is_match, pa.bool_())

    variants = explode(map_texts(matcher.variants, "array<long>")).alias("hash")
    postings = _filter_shared_postings(candidates.select("line_id", variants)).join(
        candidates.drop("text"), "line_id"
    )
    earliest_ids = postings.groupBy("hash").agg(
        min_by("line_id", _line_position()).alias("earliest")
    )
    earlier_texts = candidates.select(
        col("line_id").alias("earliest"), col("text").alias("earlier")
    )
    return (
        skew_safe_join(postings, earliest_ids, "hash", "inner")
        .filter(col("line_id") != col("earliest"))
        .select("line_id", "earliest")
        .distinct()
        .join(earlier_texts, "earliest")
        .join(candidates, "line_id")
        .filter(arrow_function(verify_pairs, "boolean")("text", "earlier"))
        .select("key", "number")
    )


def _drop_lines(text_col: str, removed_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = array_except(
            sequence(lit(0), size(lines) - 1), removed_numbers
        )
        return array_join(
            transform(remaining_numbers, lambda number: lines[number]), "\n"
        )

    return let(split(text_col, "\n"), join_remaining_lines)
