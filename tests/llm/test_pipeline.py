"""The corpus pipeline on built tables: repeated rows, shared ids, missing values, extra columns and empty tables."""

import pytest

import corpus_pipeline

from .test_operators import words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept_id string"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(i, i % 2) for i in range(100, 160)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, words(50_000, 20))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, len(t or ""), "x") for i, t in texts], SCHEMA)


def test_repeated_rows_and_shared_ids(spark, root):
    a, b, c = words(0, 120), words(1000, 120), words(2000, 120)
    stage = dict(corpus_pipeline.STAGES)["near duplicates"]
    rows = stage(spark, _docs(spark, [(1, a), (1, a), (2, a + " more"), (2, b), (3, c), (3, b + " more"), (None, c), (4, None), (4, None)]), root)
    assert rows.columns == [f.split()[0] for f in SCHEMA.split(", ")]
    assert sorted((r.doc_id, r.text or "") for r in rows.collect()) == sorted([(1, a), (2, b), (3, c), (4, "")])


def test_all_stages(spark, root):
    shared, tested = words(60_000, 70), words(50_000, 20)
    texts = [(i, words(i * 300, 90) if i % 2 else "!!! " * 40 + words(i * 300, 9).upper()) for i in range(100, 160)]
    texts += [(1, words(70_000, 80) + " " + shared), (2, words(80_000, 80) + " " + shared), (3, words(90_000, 80) + " " + tested), (5, words(91_000, 80))]
    docs = {r.doc_id: r for r in [*_docs(spark, texts).collect()]}
    current = _docs(spark, texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        current = stage(spark, current, root).checkpoint()
        assert current.columns == _docs(spark, []).columns, name
    left = {r.doc_id: r for r in current.collect()}
    assert {1, 2, 5, *range(101, 160, 2)} <= set(left) and 3 not in left and not set(range(100, 160, 2)) & set(left)
    assert left[1].text == docs[1].text and shared not in left[2].text and left[2].n_chars == len(left[2].text)
    mixed = corpus_pipeline.STAGES[-1][1](spark, current, root)
    assert mixed.count() == len(left) and sum(r.taken for r in mixed.collect()) > 0


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, root, name):
    assert dict(corpus_pipeline.STAGES)[name](spark, _docs(spark, []), root).count() == 0
