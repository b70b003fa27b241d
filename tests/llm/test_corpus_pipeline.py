"""The corpus pipeline on odd rows: what each stage keeps, and that columns stay."""

from __future__ import annotations

import corpus_pipeline
from shoplytics.sources.storage import list_dirs, shared_root


def test_stages_keep_what_they_should(spark):
    prose = " ".join(f"the {a}{b} of" for a in "bcdfghj" for b in ("and", "ore", "ing", "est"))
    rows = [
        (1, f"{prose} one", "en", None, 1), (2, f"{prose} one", "en", "s", 1), (3, None, "en", "s", None),
        (4, "12 34", None, "s", 5), (5, "too short", "en", "s", 9), (6, f"{prose} mail ann@example.com", None, "s", 1),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        kept.append(sorted(r.doc_id for r in docs.collect()))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert kept[0] == [1, 2, 5, 6] and kept[1] == [1, 2, 6] and kept[2][0] == 1 and 2 not in kept[2]
    assert not docs.filter("text like '%ann@example.com%'").count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r.doc_id for r in packed.collect()} == set(kept[-1])
    assert corpus_pipeline.STAGES[0][1](spark, docs.filter("false"), "").count() == 0


def test_one_document_of_each_group_of_copies_stays(spark):
    one, two, three = ("red green blue yellow black", "salt pepper sugar flour rice", "north south east west up down")
    rows = [(1, one), (1, one), (2, two), (1, two), (3, two), (None, one), (None, three), (None, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, one), (1, two), (None, three)]
    assert corpus_pipeline.drop_near_copies(spark, docs.filter("false"), "").count() == 0


def test_texts_in_no_language_of_the_corpus_go(spark):
    rows = [(1, "the language of the corpus", "en"), (2, "Η γλώσσα είναι ένα σύστημα", None), (3, "the corpus", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()) == [1, 3]


def test_columns_named_like_results_stay(spark):
    """Extra columns named like those that operators add, or like the stages' own."""
    extra = ["n_date", "_number", "_row", "_place", "fingerprint", "lang_pred", "kept", "score", "component_id"]
    prose = " ".join(f"the {a}{b} of" for a in "bcdfghj" for b in ("and", "ore", "ing", "est"))
    row = (1, f"{prose} 1990-02-28", "en", *extra)
    docs = spark.createDataFrame([row], ["doc_id", "text", "lang", *extra])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", *extra]
        assert [tuple(r)[2:] for r in docs.collect()] == [row[2:]]


def test_run_leaves_only_its_last_table(spark, tmp_path):
    """Each stage's table goes once the next is written."""
    prose = " ".join(f"the {a}{b} of" for a in "bcdfghj" for b in ("and", "ore", "ing", "est"))
    rows = [(i, f"{prose} {w}", "en") for i, w in enumerate(("one", "two", "three"))]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() >= 1
    left = {d.split("-")[0] for d in list_dirs(spark, f"{shared_root(spark)}/shoplytics")}
    assert "packing" in left and not left & {name for name, _ in corpus_pipeline.STAGES[:-1]}
