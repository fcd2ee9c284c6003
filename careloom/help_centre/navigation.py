"""Clickstream analyses of customer navigation through the help centre."""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_xor,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    desc,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from careloom.functions.dates import seconds_between, week
from careloom.help_centre.visits import (
    get_customer_page_views,
    page_view_sort_key,
    truncate_at_first_contact,
)
from careloom.operators.absorption import compute_expected_totals
from careloom.operators.counting import group_total, share_of_group, sum_where
from careloom.operators.joins import null_safe_join, skew_safe_join
from careloom.operators.quantiles import duration_summary
from careloom.operators.ranking import top_overall
from careloom.operators.timelines import with_next_event, with_preceding_sums
from careloom.sources import STEPS
from careloom.storage import materialise
from careloom.vocabulary import ARTICLE_PREFIX, CHAT_FORM

PATH_SEPARATOR = " > "

# Tied paths are compared by prefix. The prefix length is this value squared, then cubed, and so on.
PATH_READ_FACTOR = 32


def help_centre_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the weekly session funnel per entry page: article, chat form, contact."""
    views = get_customer_page_views(STEPS.read(spark, source_dir))
    form_views = (
        views.filter(col("page_id") == CHAT_FORM).drop("opens_contact").distinct()
    )

    def timestamp_if(condition: Column) -> Column:
        return when(condition, col("created_at"))

    sessions = views.groupBy("session_id").agg(
        F.min(page_view_sort_key()).alias("entry"),
        F.min(timestamp_if(col("page_id").startswith(ARTICLE_PREFIX))).alias("read_at"),
        F.max(timestamp_if(col("opens_contact"))).alias("last_contact_at"),
    )
    first_form_views = (
        skew_safe_join(
            form_views, sessions.select("session_id", "read_at"), "session_id", "inner"
        )
        .filter(col("created_at") >= col("read_at"))
        .groupBy("session_id")
        .agg(F.min("created_at").alias("form_at"))
    )
    return (
        sessions.join(first_form_views, "session_id", "left")
        .groupBy(
            week("entry.created_at").alias("week"),
            col("entry.page_id").alias("entry_page"),
        )
        .agg(
            F.count("*").alias("sessions"),
            F.count("read_at").alias("read_article"),
            F.count("form_at").alias("opened_form"),
            count_if(col("last_contact_at") >= col("form_at")).alias("created_contact"),
        )
        .withColumn("conversion", col("created_contact") / col("sessions"))
    )


def navigation_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute page transition probabilities and median delays. A null `to_page` marks an exit."""
    views = (
        get_customer_page_views(STEPS.read(spark, source_dir))
        .drop("opens_contact")
        .distinct()
    )
    group_keys = ["from_page", "to_page"]
    transitions = with_next_event(views, "session_id", "created_at", "page_id").select(
        "session_id",
        col("page_id").alias("from_page"),
        col("next.page_id").alias("to_page"),
        seconds_between("created_at", "next.created_at").alias("secs"),
    )
    delays = duration_summary(transitions, group_keys, "secs", {"median_secs": 0.5})
    session_counts = transitions.groupBy(group_keys).agg(
        count_distinct("session_id").alias("sessions")
    )
    return null_safe_join(delays, session_counts, group_keys).select(
        *group_keys,
        col("row_count").alias("moves"),
        "sessions",
        share_of_group("row_count", "from_page").alias("probability"),
        "median_secs",
    )


def top_paths_to_contact(
    spark: SparkSession, source_dir: str, top: int = 50
) -> DataFrame:
    """Return the most common page sequences from help centre entry to the first contact.

    Page reloads are collapsed, and ties are broken by path text in ascending order. Paths are
    grouped by a digest to which each step contributes independently. Only the returned paths are
    built in full, so very long bot sessions aren't collected into a single task.
    """
    views = truncate_at_first_contact(
        get_customer_page_views(STEPS.read(spark, source_dir)), "inner"
    )
    segment = concat(
        "page_id", when(col("next").isNull(), "").otherwise(PATH_SEPARATOR)
    )
    segments = materialise(
        with_next_event(
            views.drop("opens_contact"), "session_id", "created_at", "page_id"
        )
        .filter(~col("page_id").eqNullSafe(col("next.page_id")))
        .select("session_id", "created_at", "page_id", segment.alias("piece"))
    )
    # Split after every space so equal paths yield the same words regardless of page boundaries.
    words = regexp_extract_all("piece", lit("[^ ]* |[^ ]+"), 0)
    sizes = {"words_before": size(words), "start": length("piece")}
    steps = materialise(
        with_preceding_sums(segments, "session_id", "created_at", "page_id", **sizes)
    )
    paths = materialise(
        steps.groupBy("session_id")
        .agg(
            F.sum(length("piece")).alias("length"), _path_digest(words).alias("digest")
        )
        .groupBy("digest", "length")
        .agg(F.count("*").alias("sessions"), F.min("session_id").alias("session_id"))
        .drop("digest")
    )
    share = col("sessions") / paths.select(F.sum("sessions")).scalar()
    top_paths = _get_top_paths_with_text(paths, steps, top)
    return top_paths.select("position", "path", "sessions", share.alias("share"))


def page_escalation_probability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each page's escalation probability and expected number of remaining page views.

    Navigation is modelled as an absorbing Markov chain that follows the observed transition
    probabilities until a contact or an exit. Both metrics are limiting values of that chain.
    """
    views = truncate_at_first_contact(
        get_customer_page_views(STEPS.read(spark, source_dir)), "left"
    )
    transition_counts = materialise(
        with_next_event(views, "session_id", "created_at", "page_id")
        .withColumns({"state": col("page_id"), "to": col("next.page_id")})
        .groupBy("state", "to", "opens_contact")
        .count()
        .withColumn("steps", group_total("count", "state"))
    )
    pages = transition_counts.groupBy("state", "steps").agg(
        (sum_where("count", col("opens_contact")) / col("steps")).alias(
            "contact_probability"
        ),
        lit(1.0).alias("expected_pages"),
    )
    transitions = transition_counts.filter(col("to").isNotNull()).select(
        "state", "to", (col("count") / col("steps")).alias("probability")
    )
    reward_cols = ["contact_probability", "expected_pages"]
    return (
        pages.drop(*reward_cols)
        .join(compute_expected_totals(pages, transitions, reward_cols), "state")
        .withColumn(
            "contact_probability", least(F.abs("contact_probability"), lit(1.0))
        )
        .withColumnRenamed("state", "page_id")
    )


def _path_digest(words: Column) -> Column:
    """Aggregate a session's words into a 128-bit digest, hashing each with its path position."""

    def digest64(seed: int) -> Column:
        hashes = transform(
            words,
            lambda word, index: xxhash64(lit(seed), col("words_before") + index, word),
        )
        zero = lit(0).cast("long")
        return bit_xor(aggregate(hashes, zero, lambda acc, x: acc.bitwiseXOR(x)))

    return array(digest64(0), digest64(1))


def _get_top_paths_with_text(paths: DataFrame, steps: DataFrame, top: int) -> DataFrame:
    """Return the `top` paths with their text, extending prefixes only as needed to break ties."""
    cutoff = (
        paths.orderBy(desc("sessions")).limit(top).select(F.min("sessions")).scalar()
    )
    candidates = paths.filter(col("sessions") >= cutoff)
    path_text = concat_ws(
        "", sort_array(collect_list(struct("start", "piece")))["piece"]
    )
    sort_key = struct((-col("sessions")).alias("rarity"), "path")
    for exponent in count(2):
        prefix_len = min(PATH_READ_FACTOR**exponent, 2**31 - 1)
        prefixes = materialise(
            skew_safe_join(
                steps.filter(col("start") < prefix_len),
                candidates,
                "session_id",
                "inner",
            )
            .groupBy(*paths.columns)
            .agg(left(path_text, lit(prefix_len)).alias("path"))
        )
        top_paths = top_overall(prefixes, [sort_key, "length"], top)
        if top_paths.filter(col("length") > prefix_len).isEmpty():
            return top_paths
        max_sort_key = top_paths.select(F.max(sort_key)).scalar()
        candidates = prefixes.filter(sort_key <= max_sort_key).drop("path")
