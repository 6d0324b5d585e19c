from pyspark.sql import functions as F

from lendspark.llm.lines import remove_repeated_lines
from tests.llm.helpers import documents, prose


def expected(texts, size):
    seen, out = set(), {}
    rows = [(t or "").splitlines(keepends=True) for t in texts]
    for k, lines in enumerate(rows):
        gone = set()
        bare = [line.rstrip("\n").removesuffix("\r") for line in lines]
        for at in range(len(lines) - size + 1):
            run = tuple(bare[at : at + size])
            if run in seen:
                gone.update(range(at, at + size))
            seen.add(run)
        out[k] = (len(lines), len(gone), "".join(line for i, line in enumerate(lines) if i not in gone))
    return out


def texts():
    block = "".join(f"line {i}\n" for i in range(9))
    head = "first\nsecond\nthird\n"
    out = [None, "", "\n", "\n\n\n\n", "one", block, "own\n" + block + "end", block[:-1], block + block, "line 1\nline 2", "line 1\r\nline 2\r\nline 3"]
    out += [head + prose(i, 60).replace("  ", " ") for i in range(40)] + ["same\n" * 50, "x\nsame\nsame\nsame"]
    return out


def test_later_copies_go(spark):
    for size in (1, 2, 3, 5):
        found = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in remove_repeated_lines(documents(spark, texts()), size).collect()}
        assert found == expected(texts(), size)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    text = "a\nb\nc\nd"
    docs = spark.createDataFrame([(2, text), (2, text), (3, text), (None, "a\nb\nc"), (None, None)], "doc_id long, text string")
    found = sorted(((r.doc_id or 0), r.n_removed, r.n_runs) for r in remove_repeated_lines(docs).collect())
    assert [f[0] for f in found] == [0, 0, 2, 2, 3]
    assert found[-1] == (3, 4, 1)
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_later_copies_of_long_paragraphs_on_one_or_two_lines_go(spark):
    whole, short = (" ".join(prose(seed, words).split()) for seed, words in ((1, 50), (2, 49)))
    halves = "\n".join(" ".join(prose(seed, 25).split()) for seed in (3, 4))
    texts = [whole, f"a\n{whole}\nb", whole, short, short, f"c\n{halves}\nd", halves, f"{halves}\r\ne"]
    found = {r.doc_id: r.text for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert found == dict(enumerate([whole, "a\nb", "", short, short, texts[5], "", "e"]))


def test_a_row_stored_many_times_is_no_more_work(spark):
    docs = spark.createDataFrame([(7, "one\ntwo\nthree\nfour")], "doc_id long, text string")
    many = docs.join(spark.range(3000).select(F.lit(7).alias("doc_id")), "doc_id")
    found = remove_repeated_lines(many).groupBy("n_removed").count().collect()
    assert [tuple(r) for r in found] == [(0, 3000)]
