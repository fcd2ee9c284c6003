"""Benchmark decontamination using word-level Wu-Manber multi-pattern matching.

The patterns are all sliding windows (word n-grams) of the benchmark items. The search hashes the
block of words at the end of its current window. A shift table gives the distance the window can
advance before that block could be part of any pattern. When the shift is zero, the block's hash
selects a bucket of candidate patterns, which are verified word by word. See Wu and Manber, "A fast
algorithm for multi-pattern searching" (1994).
"""

import math
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    xxhash64,
)

from careloom.llm.blocks import (
    NON_PUNCTUATION_MASK,
    TokenizedTexts,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    mix64,
)
from careloom.llm.frames import (
    let,
    map_texts,
    unpack_rows,
    text_or_empty,
    with_struct_fields,
    pack_rows,
    working_folder,
)
from careloom.storage import materialise

BLOCK_WORDS = 3
# Words are split into lanes of this length and scanned in lockstep to vectorise the search.
LANE_WORDS = 128
UNKNOWN_WORD_ID = 0

# Matches a word as tokenised by `_words`: a run of ASCII letters, digits or non-ASCII characters.
PLAIN_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class WuManber:
    """Matcher for distinct patterns of equal length, given as rows of word IDs."""

    def __init__(self, patterns: np.ndarray):
        n_patterns, self.length = patterns.shape
        self._patterns = patterns
        self._block = min(BLOCK_WORDS, self.length)
        self._bits = n_patterns.bit_length() + 5
        max_shift = self.length - self._block + 1
        word_ids = patterns.ravel()
        ends = self.length * np.arange(1, n_patterns + 1)
        self._shifts = np.full(
            1 << self._bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self._shifts[self._suffix(word_ids, ends - shift)] = shift
        keys = self._key(word_ids, ends)
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def find(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of each match."""
        ends = self.stops(word_ids)
        keys = self._key(word_ids, ends)
        lower, upper = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        candidate_offsets = lengths_to_offsets(upper - lower)
        starts = ends[segment_ids(candidate_offsets)] - self.length
        pattern_ids = self._by_key[
            lower[segment_ids(candidate_offsets)] + segment_positions(candidate_offsets)
        ]
        windows = word_ids[starts[:, None] + np.arange(self.length)]
        is_match = (windows == self._patterns[pattern_ids]).all(axis=1)
        return starts[is_match], pattern_ids[is_match]

    def stops(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the end positions of candidate windows, i.e. those with a shift of zero."""
        ends = np.arange(self.length, len(word_ids) + 1, LANE_WORDS)
        limits = np.minimum(ends + LANE_WORDS, len(word_ids) + 1)
        candidate_ends = [ends[:0]]
        while len(ends):
            shifts = self._shifts[self._suffix(word_ids, ends)]
            candidate_ends.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            ends, limits = ends[ends < limits], limits[ends < limits]
        return np.concatenate(candidate_ends)

    def _suffix(self, word_ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _hash_ngrams(word_ids, ends, self._block) >> 64 - self._bits

    def _key(self, word_ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Build a sort key from the suffix bucket and a prefix hash that orders its entries."""
        prefix_hash = _hash_ngrams(
            word_ids, ends - self._block, self.length - self._block
        )
        return self._suffix(word_ids, ends) << 32 | prefix_hash >> 32


class BenchmarkIndex:
    """Window-to-item index. Uses one matcher per length so that short items don't limit shifts."""

    def __init__(self, windows: pa.Table):
        """`windows` has one row per window, with its `words` and the `item_ids` that contain it."""
        words = pc.list_flatten(windows["words"]).cast(pa.large_string())
        encoded = words.combine_chunks().dictionary_encode()
        word_ids = encoded.indices.to_numpy().astype(np.uint32) + 1
        lengths = pc.list_value_length(windows["words"]).to_numpy()
        self._vocabulary = pa.concat_arrays(
            [pa.array([""], pa.large_string()), encoded.dictionary]
        )
        self._searches = [
            (
                WuManber(
                    word_ids[np.repeat(lengths == length, lengths)].reshape(-1, length)
                ),
                windows["item_ids"].filter(lengths == length).to_pylist(),
            )
            for length in np.unique(lengths)
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        words = _words(texts)
        word_ids = pc.index_in(words.strings(), self._vocabulary).fill_null(
            UNKNOWN_WORD_ID
        )
        word_ids = word_ids.to_numpy().view(np.uint32)
        is_hit = np.zeros(len(word_ids), bool)
        items_by_text = defaultdict(set)
        for matcher, items_by_pattern in self._searches:
            starts, pattern_ids = matcher.find(word_ids)
            text_ids = np.searchsorted(words.offsets, starts, "right") - 1
            within_text = starts + matcher.length <= words.offsets[text_ids + 1]
            is_hit[starts[within_text, None] + np.arange(matcher.length)] = True
            for text_id, pattern_id in set(
                zip(text_ids[within_text], pattern_ids[within_text])
            ):
                items_by_text[text_id].update(items_by_pattern[pattern_id])
        hits = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hits, words.offsets)
        item_ids = [
            sorted(items_by_text.get(text_id, ())) for text_id in range(len(texts))
        ]
        return to_struct_array(
            n_words=np.diff(words.offsets),
            hit_words=to_list_array(
                hit_offsets, hits - words.offsets[segment_ids(hit_offsets)]
            ),
            item_ids=pa.array(item_ids, pa.list_(pa.string())),
        )


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    windows_per_pass: int = 500_000,
) -> DataFrame:
    """Add `n_words`, `hit_words` (zero-based positions) and the sorted matching `item_ids`.

    Text is split on non-alphanumeric ASCII characters, with A-Z lowercased. A window is
    `window_words` consecutive words from a row of `benchmark` (`item_id`, `text`). Shorter items
    form a single window, and items without words are ignored. Every word in a matched window is a
    hit. Null text is treated as empty. Item IDs are returned as distinct strings; an item with a
    null ID still produces hits but is omitted from `item_ids`.

    Windows are hash-partitioned into groups of up to about `windows_per_pass`, which are indexed
    and broadcast one at a time. Each partition requires a pass over the documents; the number of
    passes does not affect the result.
    """
    with working_folder(docs.sparkSession) as scratch:
        windows = scratch.keep(_build_benchmark_windows(benchmark, window_words))
        n_passes = max(math.ceil(windows.count() / windows_per_pass), 1)
        # Include the item ID in the hash to avoid skew from windows shared by many items.
        partition_id = pmod(xxhash64("window", "item_id"), lit(n_passes))
        docs = with_struct_fields(
            docs, _search_windows(windows.filter(partition_id == 0))
        )
        for pass_index in range(1, n_passes):
            matches = _search_windows(windows.filter(partition_id == pass_index))
            docs = with_struct_fields(materialise(docs), let(matches, _merge_hits))
    return docs


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows of `docs`, unchanged, that have no `find_benchmark_passages` matches."""
    annotated_docs = find_benchmark_passages(
        pack_rows(docs, "text"), benchmark, window_words
    )
    return unpack_rows(annotated_docs.filter(size("hit_words") == 0))


def _words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.ascii_lower(texts), NON_PUNCTUATION_MASK)


def _hash_ngrams(word_ids: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(1, width + 1):
        hashes = mix64(hashes + word_ids[ends - offset] + np.uint64(1))
    return hashes


def _build_benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return distinct (`item_id`, `window`) pairs, with each window as space-separated words."""

    def build_ngrams(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - width + 1, lit(1)))
        return transform(
            starts, lambda start: array_join(F.slice(words, start, width), " ")
        )

    text = translate(make_valid_utf8(text_or_empty()), ascii_uppercase, ascii_lowercase)
    window = explode(
        let(regexp_extract_all(text, lit(PLAIN_WORD_PATTERN), 0), build_ngrams)
    ).alias("window")
    pairs = benchmark.select(col("item_id").cast("string"), window)
    return pairs.filter(col("window") != "").distinct()


def _search_windows(windows: DataFrame) -> Column:
    items_by_window = windows.groupBy("window").agg(
        collect_list("item_id").alias("item_ids")
    )
    window_table = items_by_window.select(
        split("window", " ").alias("words"), "item_ids"
    ).toArrow()
    index = windows.sparkSession.sparkContext.broadcast(BenchmarkIndex(window_table))
    return map_texts(
        lambda texts: index.value.search(texts),
        "n_words long, hit_words array<long>, item_ids array<string>",
    )


def _merge_hits(found: Column) -> Column:
    array_columns = ("hit_words", "item_ids")
    return struct(
        *(
            sort_array(array_union(name, found[name])).alias(name)
            for name in array_columns
        )
    )
