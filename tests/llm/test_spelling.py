"""Spelling variants against all pairs of words."""

import random

import pytest

from tidemark.llm import spelling


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected_groups(vocab, ratio=5):
    rows = {}
    for w, n in vocab.items():
        near = sorted((-vocab[v], v) for v in vocab if one_edit(w, v))
        form = near[0] if near and -near[0][0] >= ratio * n else None
        rows[w] = (form and form[1], n, len(near), form and -form[0])
    out = set()
    for w, (form, n, n_near, form_n) in rows.items():
        root = w
        while rows[root][0]:
            root = rows[root][0]
        out.add((w, form, root, n, n_near, form_n))
    return out


def test_scan_of_a_sorted_list_finds_all_words_one_edit_away():
    rng = random.Random(5)
    words = sorted({"".join(rng.choice("abc") for _ in range(rng.randint(0, 7))) for _ in range(900)})
    shared = [0] + [spelling.shared_prefix(a, b) for a, b in zip(words, words[1:])]
    for query in words + ["", "abcabcabca", "zz"]:
        assert [words[t] for t in spelling.one_edit_away(query, words, shared)] == [w for w in words if one_edit(query, w)]


@pytest.mark.parametrize("most", [spelling.MOST, 3])
def test_groups_equal_all_pairs(spark, monkeypatch, most):
    monkeypatch.setattr(spelling, "MOST", most)  # few words a list: gaps narrow down to one letter
    rng = random.Random(7)
    vocab = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 8))): 5 ** rng.randint(0, 6) for _ in range(500)}
    vocab |= {"same" + "".join(rng.choice("xyzw") for _ in range(4)): rng.randint(5, 500) for _ in range(200)}
    vocab |= {"a" * 3000: 5, "a" * 3001: 25, "a" * 1500 + "b" + "a" * 1500: 700}
    got = spelling.group_variants(spark.createDataFrame(list(vocab.items()), "word string, n long"))
    rows = [tuple(r) for r in got.select("word", "form", "root", "n", "n_near", "form_n").collect()]
    assert len(rows) == len(vocab) and set(rows) == expected_groups(vocab)


def test_vocabulary_counts_letter_runs(spark):
    # texts made up for the test
    docs = spark.createDataFrame([(1, "Straße STRAßE über-Überraschung 12 étude"), (2, None), (3, ""), (4, "straße")], "doc_id long, text string")
    words = docs.select(spelling.letter_runs(docs.text).alias("word")) \
                .selectExpr("explode(word) AS word")
    assert {tuple(r) for r in spelling.vocabulary(words, 6, 3).collect()} == {("straße", 3)}
    assert "Überraschung" in {r.word for r in words.collect()}


def test_no_words_give_no_groups(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long, extra int")).collect() == []
    assert spelling.group_variants(spark.createDataFrame([(None, 5)], "word string, n long")).where("word IS NOT NULL").collect() == []
