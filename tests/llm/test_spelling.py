"""Spelling variants against all pairs of words."""

import random

import pytest

from odoframe.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    return any(a[:i] == b[:i] and a[i + (len(a) == len(b)):] == b[i + 1:] for i in range(len(b)))


@pytest.mark.parametrize("longest_list", [1, 24])
def test_variants_match_all_pairs(spark, longest_list):
    rng = random.Random(2)
    words = {"".join(rng.choice(["an", "ti", "on", "é", "re"]) for _ in range(rng.randrange(3, 6))): rng.choice([1, 2, 3, 40, 500]) for _ in range(400)}
    words |= {"a" * n: 2 + n for n in range(1, 9)}
    rows = [(w, n - 1) for w, n in words.items()] + [(w, 1) for w in words] + [(None, 5), ("", 9)]
    expected = {}
    kept = {w: n for w, n in words.items() if len(w) >= 4 and n >= 2}
    near = {w: [v for v in kept if one_edit(w, v)] for w in kept}
    best = {w: min(near[w], key=lambda v: (-kept[v], v), default=None) for w in kept}
    form = {w: v if v and kept[v] >= 10 * kept[w] else None for w, v in best.items()}
    for word, n in kept.items():
        root = word
        while form[root]:
            root = form[root]
        expected[word] = (n, len(near[word]), form[word], kept.get(form[word]), root)
    counted = spark.createDataFrame(rows, "word string, times long").repartition(3)
    found = spelling.group_variants(counted, count_col="times", least_length=4, longest_list=longest_list).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == expected
    assert any(form[form[w]] for w in kept if form[w])


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string")).collect() == []
