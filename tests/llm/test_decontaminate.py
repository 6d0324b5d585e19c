import hashlib
import re

import pytest

from lendspark.llm.decontaminate import add_benchmark_matches, benchmark_leaks, drop_benchmark_leaks
from tests.llm.helpers import documents, prose


def words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(texts, items):
    out = set()
    for doc_id, text in enumerate(texts):
        own, hit, names = words(text), set(), set()
        for name, item in items:
            parts = words(item)
            n = min(len(parts), 10)
            for at in range(len(parts) - n + 1 if n else 0):
                for i in range(len(own) - n + 1):
                    if own[i : i + n] == parts[at : at + n]:
                        hit.update(range(i, i + n))
                        names.add(str(name))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        out.add((doc_id, len(own), len(hit), len(names), digest, bool(hit)))
    return out


ITEMS = [(10, prose(7, 40)), (9, prose(8, 12)), (2, "Solo!"), (3, "two words"), (4, ""), (5, None), (6, "... !!"), (7, prose(7, 40)), (8, prose(9, 10))]
TEXTS = [
    None,
    "",
    "--- ...",
    prose(1, 300),
    prose(1, 100) + prose(7, 40).upper().replace("É", "é").replace("Ü", "ü") + prose(2, 50),
    "solo solo, SOLO",
    "two\nwords two-words twowords",
    prose(8, 12)[:-12],
    prose(3, 3000) + prose(9, 10) + "solo " + prose(9, 10),
    prose(7, 9),
    prose(7, 40) * 30,
]


@pytest.mark.parametrize("block_bytes", [10_000_000, 300])
def test_matches_equal_plain_python(spark, block_bytes):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = add_benchmark_matches(documents(spark, TEXTS), benchmark, "m", block_bytes=block_bytes).collect()
    want = {w[0]: w for w in expected(TEXTS, ITEMS)}
    for row in found:
        _, n_words, n_hit, n_items, _, _ = want[row.doc_id]
        assert (row.m.n_words, sum(s.end - s.start for s in row.m.spans), len(row.m["items"])) == (n_words, n_hit, n_items)
    assert len(found) == len(TEXTS)


def test_report_and_filter(spark):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = documents(spark, TEXTS)
    found = benchmark_leaks(docs, benchmark).drop("longest_match")
    assert {tuple(r) for r in found.collect()} == expected(TEXTS, ITEMS)
    left = drop_benchmark_leaks(docs, benchmark)
    assert left.schema == docs.schema
    assert {r.doc_id for r in left.collect()} == {w[0] for w in expected(TEXTS, ITEMS) if not w[-1]}


def test_longest_match_is_located(spark):
    benchmark = spark.createDataFrame([(1, prose(7, 40))], "item_id long, text string")
    text = "before it " + prose(7, 40) + "after it"
    row = benchmark_leaks(documents(spark, [text]), benchmark).first()
    n = len(words(prose(7, 40)))
    assert tuple(row.longest_match) == (n, 2, "1")


def test_empty_tables_and_missing_ids(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = documents(spark, TEXTS)
    assert benchmark_leaks(docs, none).where("contaminated").count() == 0
    assert benchmark_leaks(docs.limit(0), none).count() == 0
    unnamed = spark.createDataFrame([(None, "solo")], "item_id long, text string")
    row = benchmark_leaks(docs, unnamed).where("doc_id = 5").first()
    assert (row.n_hit, row.n_items, row.contaminated) == (3, 0, True)
