"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "node",
    "label",
    "count",
    "copy",
    "removed",
    "odd.name",
)

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at wh ing tion".split(),
    "de": "sch ung ch ei ie keit ä ö ü ß ver ge tz pf".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ж".split(),
}
FUNCTION_WORDS = {
    "en": ["the", "of", "and"],
    "de": ["der", "und", "die"],
    "ru": ["и", "в", "не"],
}


def words(rng: random.Random, num_words: int, lang: str = "en") -> list[str]:
    return [
        (
            rng.choice(FUNCTION_WORDS[lang])
            if rng.random() < 0.2
            else "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    ]


def generate_prose(rng: random.Random, num_words: int = 80, lang: str = "en") -> str:
    """Generate sentences of up to 20 words, one per line."""
    tokens = words(rng, num_words, lang)
    sentences = (" ".join(tokens[i : i + 20]) for i in range(0, num_words, 20))
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


def generate_junk_text(rng: random.Random, num_words: int = 80) -> str:
    """Generate one line of all-caps, symbol-heavy or repetitive text."""
    tokens = words(rng, num_words)
    variants = [
        [f"{word.upper()}!!" for word in tokens],
        [word + rng.choice("#$%&*") * 3 for word in tokens],
        sorted(tokens[:4] * (num_words // 4)),
    ]
    return " ".join(rng.choice(variants))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with nulls, blanks, duplicates, an ID conflict and a text longer than a block."""
    rng = random.Random(0)
    shared_text = generate_prose(rng)
    other_text = generate_prose(rng)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \n\t\r\n"),
        (None, shared_text),
        (None, None),
        (-5, other_text),
        (-5, other_text),
        (-5, "12 ?! ÉCOLE\u00a0école 😀\0"),
        (-6, shared_text),
        (-7, generate_prose(rng, 90_000)),
    ]


def create_texts_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows).repartition(2)


def make_document_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Expand (`doc_id`, `text`) pairs into full document rows across three sources, one null."""
    return [
        (
            doc_id,
            text,
            text and "en",
            ["a", "b", None][(doc_id or 0) % 3],
            len(text or "") or None,
        )
        for doc_id, text in rows
    ]
