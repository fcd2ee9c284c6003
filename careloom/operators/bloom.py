"""Bloom filter for pre-filtering a large table by a smaller table's keys before a shuffle."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    call_function,
    explode,
    get,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from careloom.functions import ColumnOrName

# Maximum filter size in 64-bit words (8 MB), regardless of the number of keys.
MAX_WORDS = 2**20
BITS_PER_KEY = 3


class KeyFilter:
    """A Bloom filter on one key column. It allows false positives but no false negatives.

    It only reduces shuffle volume and must be followed by an exact join. Beyond a few tens of
    millions of keys, the filter saturates and passes every row.
    """

    def __init__(self, df: DataFrame, key: ColumnOrName):
        word_index, mask = _word_index_and_mask(key, MAX_WORDS)
        nonzero_words = df.groupBy(word_index).agg(bit_or(mask)).toArrow()
        indices, values = (column.to_numpy() for column in nonzero_words.columns)
        # Shrink the filter to a size at which at most about a fifth of its bits are set.
        min_words = int(np.bitwise_count(values.view(np.uint64)).sum()) // 12
        words = np.zeros(min(MAX_WORDS, 1 << min_words.bit_length()), np.int64)
        np.bitwise_or.at(words, indices % len(words), values)
        self._size = len(words)
        self._words = df.sparkSession.createDataFrame(pa.table({"words": [words]}))

    def might_hold(self, key: ColumnOrName) -> Column:
        """Test whether the filter might contain `key`, which must match the filter's key type."""
        word_index, mask = _word_index_and_mask(key, self._size)
        return bitwise_not(get(self._words.scalar(), word_index)).bitwiseAND(mask) == 0

    def thin_out(self, df: DataFrame, key: Column) -> DataFrame:
        """Filter rows with `might_hold` on a key expression that is expensive to compute.

        A predicate re-evaluates the key for each bit tested; a generator evaluates it once per row.
        """
        keyed = df.withColumn("_key", explode(array(key)))
        return keyed.filter(self.might_hold("_key")).drop("_key")


def _word_index_and_mask(key: ColumnOrName, num_words: int) -> tuple[Column, Column]:
    key_hash = xxhash64(key)
    # A shift uses only the low six bits of the shift amount.
    shifts = [
        shiftrightunsigned(key_hash, 40 + 6 * n).cast("int")
        for n in range(BITS_PER_KEY)
    ]
    masks = [call_function("shiftleft", lit(1).cast("long"), shift) for shift in shifts]
    return key_hash.bitwiseAND(num_words - 1).cast("int"), reduce(
        lambda a, b: a.bitwiseOR(b), masks
    )
