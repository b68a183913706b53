"""The corpus pipeline as a whole and on tables without rows.  All texts are made up for these tests."""

import random

import pytest

import corpus_pipeline

ITEM = "Which of these seven rivers has its source in the oldest mountains of the whole northern continent?"
KEY = "password: Zk3P9qLm2XwR7tYb"


def prose(seed, n=60):
    rng = random.Random(seed)
    letters = "abcdefghiklmnoprstuvw"
    return " ".join("".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n)) + "."


@pytest.fixture
def tables(spark, tmp_path):
    def write(rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int, _id string")
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        items = spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string")
        items.write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return write


def test_each_stage_takes_effect(spark, tables):
    texts = {
        1: prose(1), 2: prose(2), 3: prose(2).replace(".", " indeed."), 4: f"{prose(4)} {ITEM} {prose(5)}",
        5: f"{prose(6)}\n{KEY} is it.", 6: "Too short.", 7: None, 8: "", 9: prose(9, 20_000), 10: prose(1),
    }
    rows = [(i, text, f"s{i}", len(text or ""), "x") for i, text in texts.items()]
    folder = tables(rows + rows[:1])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "source", "n_chars", "_id"]
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    assert kept == [[1, 1, 2, 3, 4, 5, 9, 10], [1, 2, 4, 5, 9], [1, 2, 5, 9], [1, 2, 5, 9]]

    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert sorted(found) == [1, 2, 5, 9]
    assert all(found[i].text == texts[i] for i in (1, 2, 9))
    assert "Zk3P9" not in found[5].text and found[5].text.startswith(prose(6)) and found[5].n_chars == len(found[5].text)
    assert all(len(r.piece_ids) > 50 for r in found.values())


def test_no_documents(spark, tables):
    result = corpus_pipeline.run(spark, tables([]))
    assert result.count() == 0 and "piece_ids" in result.columns
