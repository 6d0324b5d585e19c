import hashlib
import re

from lendspark.llm.exact import drop_exact_duplicates, exact_duplicates
from tests.llm.helpers import documents, prose


def expected(rows):
    """Group by the levelled text in plain Python."""
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    return {
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }


TEXTS = [None, "", " ", "\n\t ", "a b", "a  b", "a\x0bb", "a b", "A b", prose(1, 5000), "é", "é", *["copy of one"] * 200, prose(1, 5000)]


def test_groups_equal_plain_python(spark):
    found = exact_duplicates(documents(spark, TEXTS).repartition(7))
    assert {tuple(r) for r in found.collect()} == expected(list(enumerate(TEXTS)))


def test_one_row_stays_when_id_and_text_repeat(spark):
    docs = spark.createDataFrame([(3, "a"), (3, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    found = exact_duplicates(docs).collect()
    assert sorted((r.text_sha256, r.keep_id, r.group_size) for r in found) == sorted(
        [(hashlib.sha256(b"a").hexdigest(), 3, 3)] * 3 + [(hashlib.sha256(b"b").hexdigest(), None, 2)] * 2
    )
    assert sum(r.kept for r in found) == 2
    assert sorted((r.text, r.doc_id) for r in drop_exact_duplicates(docs).collect()) == [("a", 3), ("b", None)]


def test_dropping_keeps_all_columns_and_every_distinct_text(spark):
    docs = documents(spark, TEXTS)
    left = drop_exact_duplicates(docs)
    assert left.schema == docs.schema
    assert {r.doc_id for r in left.collect()} == {keep for _, keep, *_ in expected(list(enumerate(TEXTS)))}


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, []).limit(0)).count() == 0
    assert drop_exact_duplicates(documents(spark, []).limit(0)).count() == 0
