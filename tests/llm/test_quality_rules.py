"""Test the threshold-based quality rules against reference counts computed in plain Python."""

import re
from collections import Counter

from careloom.llm.quality_rules import Rule, apply_quality_rules
from tests.llm.corpus import (
    generate_junk_text,
    make_edge_case_rows,
    generate_prose,
    create_texts_df,
    words,
)
from tests.support import assert_rows_equal, collect_tuples


def reference_counts(text: str | None) -> tuple[int, ...]:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark, dice):
    alphabet = ["a", "b", "A", "#", "😀", " ", " ", "\n", "\r", "\x0b", "\u00a0"]
    texts = [
        "".join(dice.choices(alphabet, k=dice.randint(1, 200))) for _ in range(200)
    ]
    texts += [
        "a a a",
        "a a a a",
        "a b c a b c",
        "ab c d a bc d",
        *(generate_junk_text(dice) for _ in range(9)),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result_df = apply_quality_rules(create_texts_df(spark, rows)).select(
        "doc_id", *count_columns
    )
    assert_rows_equal(
        result_df, [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    )


def test_each_rule_flags_only_matching_violations(spark, dice):
    def generate_lines(template: str) -> str:
        return "\n".join(template.format(" ".join(words(dice, 15))) for _ in range(6))

    failed_rules_by_text = {
        generate_prose(dice, 50): [],
        generate_prose(dice, 5000, "de"): [],
        generate_prose(dice, 49): ["n_words"],
        generate_prose(dice, 50) + " again" * 50: [],
        generate_prose(dice, 50) + " again" * 51: ["repeat_word_ratio"],
        generate_prose(dice) + "x" * 900: ["mean_word_length"],
        generate_prose(dice) + "#" * 9: ["symbol_ratio"],
        generate_prose(dice, 80, "ru"): ["stop_word_ratio"],
        generate_prose(dice)
        + "".join(f" {n}" for n in range(1000, 1040)): ["letter_word_ratio"],
        generate_prose(dice) + f"\n{'x' * 100}" * 4: ["dup_line_char_ratio"],
        generate_lines("• {}"): ["bullet_line_ratio"],
        generate_lines("{}… "): ["unfinished_line_ratio"],
    }
    result_df = apply_quality_rules(
        create_texts_df(spark, enumerate(failed_rules_by_text))
    )
    expected = [
        (doc_id, rules, not rules)
        for doc_id, rules in enumerate(failed_rules_by_text.values())
    ]
    assert (
        sorted(collect_tuples(result_df.select("doc_id", "failed_rules", "kept")))
        == expected
    )


def test_custom_rules_run_without_python_udfs_or_shuffles(spark, capsys):
    docs_df = spark.range(3).selectExpr("repeat('same line\\n', int(id)) AS text")
    filtered_df = apply_quality_rules(
        docs_df, [Rule("dup_line_ratio", most=0.4)]
    ).filter("kept")
    assert_rows_equal(filtered_df.select("n_lines"), [(0,), (1,)])
    assert apply_quality_rules(docs_df, []).filter("kept").count() == 3
    filtered_df.explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)
