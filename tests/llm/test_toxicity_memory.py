"""Test the executor memory requirements of toxicity scoring. All texts are synthetic test data."""

import re

from pyspark.sql.functions import lit, repeat

from careloom.llm import frames, toxicity
from careloom.llm.blocks import blocks
from careloom.llm.jobs import document_toxicity
from careloom.storage import Scratch
from tests.llm.corpus import create_texts_df, words
from tests.support import collect_dicts, create_df

LABELS_SCHEMA = "doc_id long, toxic int"


def workers_per_task(plan: str) -> int:
    """Return the maximum number of Python operators chained in a plan without an exchange."""
    ancestors, max_workers = [(-1, 0)], 0
    for indent, node in re.findall(
        r"^([ :+-]*)(?:\*\(\d+\) )?(\w+)", plan, re.MULTILINE
    ):
        while ancestors[-1][0] >= len(indent):
            ancestors.pop()
        is_python = bool(re.search("Python|Arrow|Pandas", node))
        chain_length = 0 if "Exchange" in node else ancestors[-1][1] + is_python
        ancestors.append((len(indent), chain_length))
        max_workers = max(max_workers, chain_length)
    return max_workers


def test_training_uses_one_python_worker_per_task(spark, dice, monkeypatch, capsys):
    worker_counts = []

    def track_workers(func):
        def wrapper(*args):
            args[-1].explain()
            worker_counts.append(workers_per_task(capsys.readouterr().out))
            return func(*args)

        return wrapper

    monkeypatch.setattr(Scratch, "keep", track_workers(Scratch.keep))
    monkeypatch.setattr(toxicity, "_tally", track_workers(toxicity._tally))
    toxic_words = ["idiot", "scum", "grobnik"]
    rows = [
        (n, " ".join(words(dice, 40) + toxic_words * (n % 5 == 0))) for n in range(200)
    ]
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(n, int(n % 5 == 0)) for n in range(100)]
    )
    model = toxicity.train_toxicity(create_texts_df(spark, rows), labels_df)
    assert "grobnik" in model.vocabulary.lexicons["companions"]
    assert max(worker_counts) == 1


def test_training_and_scoring_use_small_batches_for_long_texts(
    spark, tmp_path, monkeypatch
):
    def blocks_with_size_check(texts):
        if texts.nbytes > 5_000_000:
            raise ValueError(f"A batch of {texts.nbytes} bytes reached a worker.")
        return blocks(texts)

    monkeypatch.setattr(frames, "blocks", blocks_with_size_check)
    docs_df = spark.range(200, numPartitions=1).toDF("doc_id")
    docs_df = docs_df.withColumn("text", repeat(lit("harmless filler "), 4000))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, LABELS_SCHEMA, [(0, 0)]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    scored_rows = collect_dicts(document_toxicity(spark, str(tmp_path)))
    assert sorted(row["doc_id"] for row in scored_rows) == list(range(200))
    assert not any(row["predicted"] for row in scored_rows)
