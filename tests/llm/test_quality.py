"""Quality measures equal a plain count, and boilerplate is found across documents."""

import random

from benchlab.llm import quality


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    spaces = " \t\n\x0b\x0c\r"
    words = "".join(" " if c in spaces else c for c in text).split(" ")
    words = [w for w in words if w]
    windows: dict[tuple, list[int]] = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if x.strip(spaces)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_measures(spark):
    # Invented texts, with repeated lines, symbols and odd white space.
    rng = random.Random(6)
    parts = ["a", "bé", "#x", "<p>", "\n", "\n\n", "one line\n", "\x0b", "\x85", "　", "日本", "a b c d e f g h i "]
    texts = {i: " ".join(rng.choice(parts) for _ in range(rng.randint(0, 90))) for i in range(80)} | {100: None, 101: "", 102: " \n "}
    docs = spark.createDataFrame([(k, t, "h", True) for k, t in texts.items()], "doc_id long, text string, source string, kept boolean")
    for r in quality.judge_documents(spark, docs).collect():
        want = plain_measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, r.doc_id
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert r.kept == (not r.base_failed)


def test_boilerplate(spark, monkeypatch):
    monkeypatch.setattr(quality, "MAX_LINE_DOCS", 5)
    notice = "Please read our notice on the use of this site before you go on with it today or at any later time"

    def own(i, n):
        return " ".join(f"w{i}x{j}" for j in range(n))
    rows = [(i, f"{own(i, 40)}\n {notice.upper()}", "a") for i in range(6)]
    rows += [(20, f"{notice}\n{own(20, 2)}", "a"), (21, f"{notice}\n{own(21, 2)}", "b"), (22, f"{notice}\n{own(22, 2)}", None)]
    rows += [(i, own(30, 25), "c") for i in range(30, 40)]  # exact copies are one text, not boilerplate
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in quality.clean_documents(spark, docs).collect()}
    assert set(got) == {r[0] for r in rows} - {20}
    assert got[0] == own(0, 40) and got[21] == rows[7][1] and got[35] == own(30, 25)


def test_long_lines_are_boilerplate_too(spark, monkeypatch):
    monkeypatch.setattr(quality, "MAX_LINE_DOCS", 5)
    licence = " ".join(f"term{j}" for j in range(200))  # an invented licence, written as one line
    own = {i: " ".join(f"w{i}x{j}" for j in range(300)) for i in range(8)}
    rows = [(i, f"{t}\n{licence}", "a") for i, t in own.items()] + [(20, f"{licence}\nthe end", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in quality.clean_documents(spark, docs).collect()} == own


def test_limit_follows_the_host(spark):
    own = {i: " ".join(f"w{i}x{j}" for j in range(25)) for i in range(1300)}
    rows = [(i, f"{t}\nmenu" if i < 12 else t, "large") for i, t in own.items()]
    rows += [(2000 + i, f"{own[i]}\nmenu" if i < 12 else own[i], "small") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    lost = {r.doc_id for r in quality.judge_documents(spark, docs).where("n_lost_words > 0").collect()}
    assert lost == set(range(2000, 2012))


def test_one_of_many_near_copies_stays_whole(spark):
    lines = [" ".join(f"l{k}x{j}" for j in range(8)) for k in range(20)]
    # Invented copies: each has another word in one or in six of its 20 lines.
    for changed in (1, 6):
        copies = {i: "\n".join(f"{x} y{i}" if (k + i) % 20 < changed else x for k, x in enumerate(lines)) for i in range(150)}
        others = {i: " ".join(f"w{i}x{j}" for j in range(40)) for i in range(200, 400)}
        docs = spark.createDataFrame([(i, f"{t}\nmenu", "a") for i, t in (copies | others).items()],
                                     "doc_id long, text string, source string")
        got = {r.doc_id: r.text for r in quality.clean_documents(spark, docs).collect()}
        assert {i: got[i] for i in others} == others
        assert any(got.get(i) == t for i, t in copies.items())


def test_repeated_rows_and_missing_ids(spark, monkeypatch):
    monkeypatch.setattr(quality, "MAX_LINE_DOCS", 2)
    own = {i: " ".join(f"w{i}x{j}" for j in range(30)) for i in range(4)}
    rows = [(i, f"{own[i]}\nmenu", "a") for i in (0, 0, 1, 2, 3)] + [(None, own[0], "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = quality.judge_documents(spark, docs).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_lost_words) for r in judged) == [
        (False, 0, 1), (False, 0, 1), (False, 1, 1), (False, 2, 1), (False, 3, 1), (True, 0, 0)]
    got = sorted((r.doc_id, r.text) for r in quality.clean_documents(spark, docs).collect())
    assert got == [(i, own[i]) for i in (0, 0, 1, 2, 3)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert quality.judge_documents(spark, docs).count() == 0 and quality.clean_documents(spark, docs).count() == 0
