"""Stages of the corpus pipeline on small made-up documents."""

from corpus_pipeline import drop_near_duplicates, keep_known_languages

SCHEMA = "doc_id long, text string, lang string"


def test_documents_without_any_language_label_stay(spark):
    texts = ["the river runs past the old mill", "Привет", "12 + 30", "", None]
    docs = spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], SCHEMA)
    assert sorted(r.doc_id for r in keep_known_languages(spark, docs, "").collect()) == [0, 1]


def test_rows_that_share_an_id_are_judged_one_by_one(spark):
    english, other = ("the river runs past the old mill " * 3, "wir gehen heute noch in den Wald " * 3)
    docs = spark.createDataFrame([(1, english, "en"), (1, "12 + 30", None), (None, other, "de"), (None, "...", None)], SCHEMA)
    found = keep_known_languages(spark, docs, "").collect()
    assert sorted(r.text for r in found) == [english, other]


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d = (" ".join(f"{name}{k}" for k in range(40)) for name in "abcd")
    made = [(9, a), (4, a), (4, a), (None, a), (None, b), (None, b), (4, c), (7, c + " end"), (2, d), (3, ""), (3, "")]
    docs = spark.createDataFrame([(k, t, None) for k, t in made], SCHEMA).repartition(3)
    found = [(r.doc_id, r.text) for r in drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(found, key=str) == sorted([(4, a), (None, b), (4, c), (2, d), (3, ""), (3, "")], key=str)
