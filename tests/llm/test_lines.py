"""Common lines go exactly as a plain pass over all documents would drop them."""

import pytest
from pyspark.sql import functions as F

from benchlab.llm import lines

BLANK = " \t\n\x0b\x0c\r"


def plain(texts: dict, min_docs: int, min_chars: int, keep_first: bool) -> dict:
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANK))
    docs, first = {}, {}
    split = {k: (t or "").split("\n") for k, t in texts.items()}
    for k in sorted(split):
        for i, line in enumerate(split[k]):
            docs.setdefault(key(line), set()).add(k)
            first.setdefault(key(line), (k, i))
    out = {}
    for k, ls in split.items():
        kept = [x for i, x in enumerate(ls) if len(key(x)) < min_chars or len(docs[key(x)]) < min_docs
                or (keep_first and first[key(x)] == (k, i))]
        out[k] = ("\n".join(kept), len(ls), len(ls) - len(kept))
    return out


@pytest.mark.parametrize("min_docs,min_chars,keep_first", [(3, 1, False), (2, 0, False), (3, 4, True)])
def test_same_as_plain_pass(spark, min_docs, min_chars, keep_first):
    texts = {i: f"own {i}\n Menu \nMENU\nshared {i % 4}\n\nÉcole" for i in range(12)}
    texts |= {20: None, 21: "", 22: "menu", 23: "\n" * 200 + "menu\r\n" + "x\n" * 90 + "own 1", 24: "école ", 25: "école"}
    docs = spark.createDataFrame([(k, t, 7) for k, t in texts.items()], "doc_id long, text string, n_dropped int")
    docs = docs.withColumns({"n_lines": F.lit(1), "dropped": F.lit("x"), "line_no": F.lit(2), "n": F.lit(3)})
    got = lines.apply_bitmaps(docs, lines.line_bitmaps(spark, docs, min_docs, min_chars, keep_first)).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got} == plain(texts, min_docs, min_chars, keep_first)


def test_no_python_on_the_way(spark):
    docs = spark.createDataFrame([(1, "a\nb"), (2, "a")], "doc_id long, text string")
    plan = lines.apply_bitmaps(docs, lines.line_bitmaps(spark, docs, 2))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InArrow" not in plan


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "menu\na"), (1, "menu\na"), (2, "menu"), (3, "a\nb"), (None, "menu\nb")],
                                 "doc_id long, text string")
    got = lines.apply_bitmaps(docs, lines.line_bitmaps(spark, docs, 2)).collect()
    assert sorted((r.doc_id or 0, r.text, r.n_dropped) for r in got) == [
        (0, "menu\nb", 0), (1, "", 2), (1, "", 2), (2, "", 1), (3, "b", 1)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lines.apply_bitmaps(docs, lines.line_bitmaps(spark, docs)).count() == 0
