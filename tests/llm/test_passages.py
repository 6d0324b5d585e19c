import random
import re

import numpy as np

from lendspark.llm.passages import DIFFERENT, PASSAGE, SLOTS, compact_windows, near_duplicate_passages, rare_shingles
from tests.llm.helpers import documents, prose


def test_every_wide_stretch_lies_in_the_window_of_its_least_value():
    values = np.random.default_rng(2).permutation(120)
    windows = {centre: (left, right) for left, centre, right in zip(*compact_windows(values, 10), strict=True)}
    for low in range(120):
        for high in range(low + 10, 121):
            left, right = windows[low + int(values[low:high].argmin())]
            assert left <= low and high - 1 <= right
    assert len(compact_windows(values[:9], 10)[0]) == 0


def test_shared_passages_link_and_other_texts_stay_out(spark):
    def own(seed, words=150):
        return prose(seed, words, vocabulary=1700)

    equal, near = own(1, 51), own(2, 140)
    changed = near.split(" ")
    changed[20] = changed[90] = "zzz"
    texts = [None, "", own(9, 30)]
    texts += [own(10), own(11) + equal + " " + own(12), own(13, 20) + equal + " " + own(14)]  # 4 and 5
    texts += [own(15) + near + " " + own(16), " ".join(changed)]  # 6 and 7
    texts += [own(17)] * 40  # 8 to 47
    texts += [own(18, 49), own(19) + own(18, 49)[:150] + own(20), own(21)]
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicate_passages(documents(spark, texts)).collect()}
    assert {i: row for i, row in found.items() if not row[1]} == {i: (i, 0) for i in (0, 1, 2, 3, 48, 49, 50)}
    assert {i: row for i, row in found.items() if row[1]} == {4: (4, 1), 5: (4, 1), 6: (6, 1), 7: (6, 1), 8: (8, 39)} | {i: (8, 1) for i in range(9, 48)}


def test_repeated_rows_missing_ids_and_empty_table(spark):
    text = prose(3, 100)
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (5, None)], "doc_id long, text string")
    assert sorted(tuple(r) for r in near_duplicate_passages(docs).collect()) == [(1, 1, 0), (5, 5, 0)]
    assert near_duplicate_passages(docs.limit(0)).count() == 0


def classes(spark, texts):
    return {r.doc_id: r.class_id for r in near_duplicate_passages(documents(spark, texts)).where("n_links > 0").collect()}


def test_rare_shingles_of_alike_passages_meet():
    rng = np.random.default_rng(7)
    counts = rng.integers(0, 50, SLOTS)
    for _ in range(300):
        one = rng.choice(10_000, PASSAGE, replace=False).astype(np.uint32)
        other = one.copy()
        other[rng.choice(PASSAGE, DIFFERENT, replace=False)] += 20_000
        assert np.intersect1d(rare_shingles(one, counts), rare_shingles(rng.permutation(other), counts)).size


def test_rare_shingles_of_text_that_repeats_itself_are_few_and_meet():
    counts = np.zeros(SLOTS, np.int64)
    phrase = np.arange(100, 120, dtype=np.uint32)
    text = np.tile(phrase, 4)
    edited = text.copy()
    edited[30 : 30 + DIFFERENT] = np.arange(DIFFERENT)
    first, second = rare_shingles(text, counts), rare_shingles(edited, counts)
    assert len(first) < len(phrase) / 2
    assert set(first) & set(second)


def test_links_equal_comparing_all_passages(spark):
    rng = random.Random(4)
    texts = []
    for k in range(40):
        words = prose(k, 110, vocabulary=1700).split()
        texts.append(" ".join(words))
        for _ in range(rng.randrange(3)):
            part = words[(low := rng.randrange(40)) : low + rng.randrange(30, 70)]
            for _ in range(rng.randrange(3)):
                part[rng.randrange(len(part))] = f"new{rng.random()}"
            texts.append(" ".join([*prose(1000 + len(texts), 40, vocabulary=1700).split(), *part]))
    runs = []
    for text in texts:
        words = [w.lower() for w in re.findall(r"\w+", text)]
        shingles = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        runs.append([set(shingles[i : i + PASSAGE]) for i in range(len(shingles) - PASSAGE + 1)])
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if any(len(a & b) >= 0.8 * len(a | b) for a in runs[i] for b in runs[j]):
                group = [group[j] if g == group[i] else g for g in group]
    linked = {i: min(k for k in range(len(texts)) if group[k] == g) for i, g in enumerate(group) if group.count(g) > 1}
    assert len(linked) > 15 and classes(spark, texts) == linked


def test_a_passage_behind_a_common_head_or_edited_text_is_found(spark):
    def own(seed, words):
        return prose(seed, words, vocabulary=1700)

    texts = []
    for k in range(0, 60, 2):
        head, passage = own(1000 + k, 35), own(2000 + k, 60)
        texts += [head + own(3000 + k, 80) + passage, head + own(4000 + k, 80) + passage]
    for k in range(60, 80, 2):
        text = own(5000 + k, 300).split(" ")
        edited = [f"new{i}" if i % 12 == 0 and i < len(text) // 2 else word for i, word in enumerate(text)]
        texts += [" ".join(text), " ".join(edited)]
    assert classes(spark, texts) == {i: i - i % 2 for i in range(80)}


def test_equal_passages_link_behind_earlier_documents_with_a_part_or_variant(spark):
    def own(seed, words=60):
        return prose(seed, words, vocabulary=1700)

    texts, expected = [], {}
    for k in range(30):
        passage = own(100 + k, 50)
        words = passage.split()
        part = " ".join(words[7:43])
        texts += [own(1000 + 10 * k + i) + part + " " + own(5000 + 10 * k + i) for i in range(2)]
        expected |= {len(texts): len(texts), len(texts) + 1: len(texts)}
        texts += [own(1000 + 10 * k + i) + passage + own(5000 + 10 * k + i) for i in range(2, 4)]
    assert classes(spark, texts) == expected


def test_near_passages_link_in_groups_of_several_blocks(spark):
    def own(seed, words=60):
        return prose(seed, words, vocabulary=1700)

    phrase = " ".join(own(1, 34).split())
    texts = [f"{own(10 + k)} {phrase} {own(1000 + k)}" for k in range(300)]
    words = texts[299].split()
    words[10] = words[100] = "zzz"
    words[55] = "yyy"
    texts.append(" ".join(words))
    assert classes(spark, texts) == {299: 299, 300: 299}
