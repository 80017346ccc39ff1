"""Held-out accuracy on two invented languages and mixed texts of both."""

import random

from fitloom.llm.languages import LanguageModel, best_path, identify_languages

import numpy as np

SYLLABLES = {"aa": ["ka", "ro", "mi", "ta"], "bb": ["sch", "ung", "eit", "ver"], "cc": ["при", "вет", "мир"]}


def say(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))) for _ in range(n))


def test_held_out_and_mixed(spark):
    rng = random.Random(3)
    labelled = [(say(rng, lang, 50), lang) for lang in SYLLABLES for _ in range(20)] + [("kami", None), (None, "aa")]
    model = LanguageModel(spark.createDataFrame(labelled, "text string, label string"))
    rows = [(i, say(rng, lang, 20)) for i, lang in enumerate([*SYLLABLES] * 10)]
    mixed = say(rng, "aa", 30) + ". " + say(rng, "bb", 15)
    rows += [(100, mixed), (101, None), (102, "12 34 !"), (103, ""), (104, "漢字")]
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [found[i].lang_pred for i in range(30)] == [*SYLLABLES] * 10
    assert [s["lang"] for s in found[100].spans] == ["aa", "bb"] and found[100].lang_pred == "aa" and 0.4 < found[100].score < 1
    assert {found[i].lang_pred for i in (101, 102, 103)} == {"und"} and found[104].lang_pred in SYLLABLES


def test_shortcut_equals_full_search():
    rng = np.random.default_rng(5)
    for _ in range(300):
        scores = rng.normal(0, 3, (rng.integers(1, 8), 3))
        paths = np.stack(np.meshgrid(*[range(3)] * len(scores), indexing="ij"), -1).reshape(-1, len(scores))
        value = lambda p: scores[np.arange(len(p)), p].sum() - 4 * (np.diff(p) != 0).sum()
        assert np.isclose(value(best_path(scores, 4.0)), max(map(value, paths)))
