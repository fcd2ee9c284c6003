"""Mixing sources to target weights, with DataFrame functions only.

Each document draws a key from a hash. Within a source, documents are taken in the order of their
keys until the source's budget is met, going through all of them again as often as that takes. A
plan therefore needs just one row per source: the number of whole epochs, and the key at which the
last one is cut. That key comes from prefix sums of the sizes, taken first over ranges of keys and
then within a range, so no task ever sorts a whole source.

All functions need a `size` column in the unit of the budgets, where null counts as 0. A null
`source` is a source like any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from careloom.llm.frames import (
    WORD_PATTERN,
    unpack_rows,
    text_or_empty,
    pack_rows,
    working_folder,
)
from careloom.operators.joins import null_safe_join
from careloom.operators.ranking import with_row_index
from careloom.storage import Scratch, materialise

RANGE_BITS = 12


def word_count() -> Column:
    """A `size` in words, split at ASCII white space. A null text has none."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def mix_with_cyclic_weights(
    docs: DataFrame,
    cycle: Sequence[float] = (1, 2, 3),
    total_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """`allot` to targets from `share_out`, with the sources weighed by `cyclic_weights`."""
    sources = assign_cyclic_weights(compute_source_sizes(docs), cycle)
    return allocate_documents(
        docs, allocate_source_targets(sources, total_share, max_epochs), seed
    )


def compute_source_sizes(docs: DataFrame) -> DataFrame:
    return docs.groupBy("source").agg(F.sum(_size()).alias("source_size"))


def assign_cyclic_weights(sources: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Add a `weight` to each source, going round `cycle` in code point order, with null last."""
    weight = lit([float(weight) for weight in cycle])[col("number") % len(cycle)]
    return (
        with_row_index(sources, asc_nulls_last("source"))
        .withColumn("weight", weight)
        .drop("number")
    )


def allocate_source_targets(
    sources: DataFrame, total_share: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Add each source's `target`: its part, by `weight`, of `total_share` of all `source_size`.

    No target exceeds `max_epochs` times its source's size. The excess is shared among the others
    by weight, again and again until none is above. A source without a positive weight gets 0.
    """
    sources = materialise(sources)
    weight = greatest(col("weight").cast("double"), lit(0.0))
    most = max_epochs * col("source_size")
    per_weight = 0.0
    while True:
        is_full = per_weight * weight > most
        left = total_share * F.sum("source_size") - F.sum(
            when(is_full, most).otherwise(0)
        )
        [raised] = sources.agg(try_divide(left, F.sum(when(~is_full, weight)))).first()
        if raised is None or raised <= per_weight:
            return sources.withColumn(
                "target", least(per_weight * weight, most.cast("double"))
            )
        per_weight = raised


def allocate_documents(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add each document's `source_size` and `target`, and how much of it is `taken` in all epochs.

    `targets` has one row per `source` with its `target`; a source that it lacks gets 0. What is
    taken from a source adds up to its rounded target, the document at the cut giving only a part.
    Rows that agree in `doc_id` and `size` draw the same key and are treated alike, so if the cut
    falls on them the sum may be short by less than their number. The result depends on the rows
    and `seed` alone.
    """
    key = xxhash64(lit(seed), "doc_id", _size())
    rows = pack_rows(docs, "source", _size().alias("size"), key.alias("key"))
    with working_folder(docs.sparkSession) as scratch:
        draws = scratch.keep(
            rows.groupBy("source", "key")
            .agg(F.sum("size").alias("size"), count("*").alias("copies"))
            .withColumn("range", shiftright("key", 64 - RANGE_BITS))
        )
        # As a table the plan has a known size, so while it is small no document is shuffled.
        plan = Scratch(docs.sparkSession).keep(_plan_epochs(draws, targets))
    last_epoch = (
        when(col("key") < col("cut_key"), col("size"))
        .when(col("key") == col("cut_key"), least("size", "cut_size"))
        .otherwise(0)
    )
    return unpack_rows(
        null_safe_join(rows, plan, ["source"]),
        source_size=col("source_size"),
        target=col("target"),
        taken=col("epochs") * col("size") + last_epoch,
    )


def explode_epochs(allotted: DataFrame) -> DataFrame:
    """The mix itself, for sizes in words: one row per document and `epoch`, counted from 0.

    Where only a part is `taken`, `text` ends after that many words. Documents of which nothing is
    taken are left out, among them those without words.
    """
    rows = allotted.filter("taken > 0").select(
        "text", "size", "taken", struct("*").alias("row")
    )
    epochs = sequence(lit(0), expr("(taken - 1) div size"))
    words = col("taken") - col("epoch") * col("size")
    words_with_spaces = split("text", r"(?<=\S)(?=\s)")
    start = array_join(F.slice(words_with_spaces, 1, words.cast("int")), "")
    return unpack_rows(
        rows.withColumn("epoch", explode(epochs)),
        text=when(words < col("size"), start).otherwise(col("text")),
        epoch=col("epoch"),
    )


def _size() -> Column:
    return coalesce(col("size").cast("long"), lit(0))


def _plan_epochs(draws: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, its whole `epochs`, and `cut_key` and `cut_size` if a part of one follows."""
    ranges = draws.groupBy("source", "range").agg(F.sum("size").alias("size"))
    budgets = (
        null_safe_join(
            compute_source_sizes(ranges),
            targets.select("source", "target"),
            ["source"],
            "left",
        )
        .withColumn("target", coalesce(col("target").cast("double"), lit(0.0)))
        .withColumn("budget", F.round("target").cast("long"))
        .withColumn("epochs", expr("budget div greatest(source_size, 1)"))
        .withColumn("rest", expr("budget % greatest(source_size, 1)"))
    )
    rests = budgets.select("source", "rest")
    cut_ranges = _find_cutoff_part(
        null_safe_join(ranges, rests, ["source"]), "range"
    ).drop("size")
    cuts = _find_cutoff_part(
        null_safe_join(draws, cut_ranges, ["source", "range"]), "key"
    ).select(
        "source", col("key").alias("cut_key"), expr("rest div copies").alias("cut_size")
    )
    return null_safe_join(budgets, cuts, ["source"], "left")


def _find_cutoff_part(parts: DataFrame, order: str) -> DataFrame:
    """The part of each source in which its prefix sum passes `rest`, and what is left for it."""
    so_far = Window.partitionBy("source").orderBy(order)
    left = col("rest") - (F.sum("size").over(so_far) - col("size"))
    return parts.withColumn("rest", left).filter("rest > 0 AND rest <= size")
