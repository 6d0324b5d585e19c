import hashlib

import pytest

from lendspark.llm.substrings import repeated_bytes
from tests.llm.helpers import documents, prose


def expected(texts, length):
    places = {}
    data = [(t or "").encode() for t in texts]
    for k, text in enumerate(data):
        for at in range(len(text) - length + 1):
            places.setdefault(text[at : at + length], []).append((k, at))
    hit = [bytearray(len(t)) for t in data]
    for spots in places.values():
        if len(spots) > 1:
            for k, at in spots:
                hit[k][at : at + length] = b"\1" * length
    out = set()
    for k, (text, mask) in enumerate(zip(data, hit, strict=True)):
        kept = bytes(b for b, m in zip(text, mask, strict=True) if not m)
        spans = sum(1 for i, m in enumerate(mask) if m and (i == 0 or not mask[i - 1]))
        out.add((k, len(text), sum(mask), spans, hashlib.sha256(kept).hexdigest()))
    return out


def texts():
    shared = prose(50, 90)
    whole = prose(51, 300)
    out = [None, "", "short", prose(1, 200), whole, whole, whole, whole.replace("ka", "ko", 3), whole[40:700] + "x" + whole[700:]]
    out += [prose(100 + i, 30) + shared + prose(200 + i, 30) for i in range(30)]
    out += [prose(300 + i, 5) + shared[i : i + 130 + i] + prose(400 + i, 5) for i in range(0, 100, 7)]
    return out + ["ab" * 300, "abc" * 47, prose(60, 20) * 6, "é" * 200, shared[:99], shared[:100]]


@pytest.mark.parametrize("limits", [{}, {"task_rows": 3, "broadcast_bytes": 1}])
def test_removed_bytes_equal_brute_force(spark, limits):
    found = repeated_bytes(documents(spark, texts()), length=100, **limits).collect()
    assert {tuple(r)[:5] for r in found} == expected(texts(), 100)
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in found)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    text = prose(5, 60)
    docs = spark.createDataFrame([(1, text), (1, text), (1, prose(6, 60)), (None, prose(7, 60)), (None, None)], "doc_id long, text string")
    found = repeated_bytes(docs, length=100).collect()
    n = len(text.encode())
    assert sorted(r.n_removed for r in found) == [0, 0, 0, n, n]
    assert [s.asDict() for r in found if r.n_removed for s in r.spans] == [{"start": 0, "end": n}] * 2
    assert repeated_bytes(docs.limit(0)).count() == 0


def test_long_text_is_taken_in_pieces(spark):
    long = "".join(chr(97 + i * i % 23) + str(i) for i in range(900_000))
    docs = documents(spark, [long, long[2_000_000:2_000_500], "x" * 10])
    assert {(r.doc_id, r.n_removed) for r in repeated_bytes(docs).collect()} == {(0, 500), (1, 500), (2, 0)}
