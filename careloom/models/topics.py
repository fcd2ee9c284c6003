"""Topic modelling of customer comments."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    inline_outer,
    lit,
    md5,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    trim,
    unhex,
)

from careloom.functions.dates import week
from careloom.functions.text import normalise_text, extract_words
from careloom.models.training import repartition_deterministically, build_kmeans
from careloom.operators.counting import group_total, share_of_group, sum_columns
from careloom.operators.joins import skew_safe_join
from careloom.operators.ranking import top_per_group
from careloom.sources import LEGS, RESPONSES
from careloom.sources.views import care_legs, filter_customer_rows
from careloom.storage import materialise

TERMS_PER_LABEL = 5
NO_TOPIC = -1

# Minimum share of a topic's clauses that a label term must appear in. This excludes filler words.
LABEL_SHARE = 0.2

# Comments are in Spanish. Clauses are split on punctuation, 'and' and 'but'. MLlib treats
# negations as stop words, but they are kept because they reverse a topic's meaning.
CLAUSE_DELIMITER_PATTERN = r"[.,;:!?¡¿()…\n]+|\s(?:y|pero)\s"
NEGATIONS = ("no", "ni", "nada", "sin")
COURTESY_WORDS = ("hola", "buenas", "gracias", "saludos", "favor", "chau", "adiós")


def comment_topics(
    spark: SparkSession, source_dir: str, topics: int = 48, hashed_terms: int = 2**13
) -> DataFrame:
    """Extract topics from response and contact comments, and compute each topic's weekly share.

    A comment often covers several topics, so clustering runs on clauses (k-means on TF-IDF
    vectors), and a comment counts once for each of its topics. `terms` and `example` describe the
    topic. `share` is its fraction of the week's mentions and `lift` divides that by its share over
    all weeks, which highlights a new problem before the reason tree has a code for it.
    No comment is dropped: those without content words are assigned to topic -1, 'no theme'.
    """
    clauses = materialise(
        _split_into_clauses(
            _extract_comments(
                RESPONSES.read(spark, source_dir), LEGS.read(spark, source_dir)
            )
        )
    )
    distinct_clauses = (
        clauses.filter(col("terms").isNotNull())
        .groupBy("terms")
        .agg(count("*").alias("weight"), F.min("clause").alias("example"))
    )
    clause_topics = _with_topic(
        repartition_deterministically(distinct_clauses, "terms"), topics, hashed_terms
    )
    weekly_counts = materialise(
        skew_safe_join(
            clauses,
            clause_topics.select("terms", "topic"),
            "terms",
            spread_by="comment",
        )
        .groupBy("week", coalesce("topic", lit(NO_TOPIC)).alias("topic"))
        .agg(count_distinct("comment").alias("comments"))
    )
    baseline_share = (
        group_total("comments", "topic")
        / weekly_counts.select(F.sum("comments")).scalar()
    )
    return (
        weekly_counts.withColumn("share", share_of_group("comments", "week"))
        .withColumn("lift", col("share") / baseline_share)
        .join(_build_topic_labels(clause_topics), "topic", "left")
        .fillna({"terms": "no theme"})
        .select("week", "topic", "terms", "example", "comments", "share", "lift")
    )


def _extract_comments(responses: DataFrame, legs: DataFrame) -> DataFrame:
    """Return customer comments with their week. Duplicates share the same `comment` hash.

    Rows without an id are duplicates only if they match in every column.
    """

    def select_comments(
        df: DataFrame, id_col: str, date_col: str, text_col: str
    ) -> DataFrame:
        record_key = coalesce(id_col, to_json(struct("*")))
        return df.filter(col(text_col).isNotNull()).select(
            week(date_col).alias("week"),
            unhex(md5(concat_ws("\n", lit(id_col), record_key, text_col))).alias(
                "comment"
            ),
            col(text_col).alias("text"),
        )

    response_comments = select_comments(
        filter_customer_rows(responses), "response_id", "created_date", "qcomment"
    )
    contact_comments = select_comments(
        care_legs(legs), "contact_id", "created_date_mvd", "sat_comment"
    )
    return (
        response_comments.union(contact_comments)
        .distinct()
        .withColumn("text", normalise_text("text"))
    )


def _split_into_clauses(comments: DataFrame) -> DataFrame:
    """Return a row per clause with content words. A comment with none gets a null `terms` row."""
    stop_words = [
        w
        for w in StopWordsRemover.loadDefaultStopWords("spanish")
        if w not in NEGATIONS
    ]

    def parse_clause(clause: Column) -> Column:
        content_words = F.filter(
            extract_words(clause, 2),
            lambda word: ~word.isin(*stop_words, *COURTESY_WORDS),
        )
        terms = sort_array(array_distinct(content_words))
        return struct(trim(clause).alias("clause"), terms.alias("terms"))

    clauses = transform(split("text", CLAUSE_DELIMITER_PATTERN), parse_clause)
    non_empty_clauses = F.filter(clauses, lambda clause: size(clause["terms"]) > 0)
    return comments.select("week", "comment", inline_outer(non_empty_clauses))


def _with_topic(clauses: DataFrame, topics: int, hashed_terms: int) -> DataFrame:
    if clauses.isEmpty():
        return clauses.withColumn("topic", lit(0))
    stages = [
        HashingTF(inputCol="terms", outputCol="counts", numFeatures=hashed_terms),
        IDF(inputCol="counts", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
        build_kmeans(topics, "topic", seed=0),
    ]
    model = Pipeline(stages=stages).fit(clauses)
    return materialise(model.transform(clauses).select(*clauses.columns, "topic"))


def _build_topic_labels(clause_topics: DataFrame) -> DataFrame:
    """Return each topic's top terms and most frequent clause."""
    most_frequent = F.max(struct("weight", "example"))["example"]
    topic_stats = clause_topics.groupBy("topic").agg(
        most_frequent.alias("example"), *sum_columns("weight")
    )
    term_counts = (
        clause_topics.select("topic", explode("terms").alias("term"), "weight")
        .groupBy("topic", "term")
        .agg(F.sum("weight").alias("uses"))
    )
    ranked_terms = sort_array(collect_list(struct("position", "term")))["term"]
    return (
        top_per_group(term_counts, ["topic"], [desc("uses"), "term"], TERMS_PER_LABEL)
        .join(topic_stats, "topic")
        .filter((col("position") == 1) | (col("uses") >= LABEL_SHARE * col("weight")))
        .groupBy("topic", "example")
        .agg(array_join(ranked_terms, ", ").alias("terms"))
    )
