"""Source divergence against sums over all terms, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from caudal.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_divergence(rows, min_docs, top):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        groups[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = []
    for lang in docs:
        kept = sorted(t for t, n in docs[lang].items() if n >= min_docs)
        counts = {s: c for (g, s), c in groups.items() if g == lang}
        whole = sum(counts.values(), Counter())

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        p, q = {s: shares(c) for s, c in counts.items()}, shares(whole)
        for s in p:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in p if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if counts[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, i.decode(), -v, r) for r, (v, i) in enumerate(found, 1)]
    return sorted(out)


def sample_rows(seed):
    rnd = random.Random(seed)
    rows = [("en", "void", None), ("en", None, ""), (None, "a", "x x x"), (None, "b", "x-X_x 7"), ("zz", "a", "once"), ("zz", "b", "1 2")]
    for i in range(160):
        lang, source = rnd.choice(["en", "en", "fr"]), rnd.choice(["a", "a", "a", "b", "c", "d-2", "é", "Z"])
        vocabulary = [f"{chr(97 + k % 26) * (1 + k // 26)}" for k in range(70)] + ["Été", "été", "漢字", "𝒳y"]
        text = " ".join(rnd.choices(vocabulary, weights=[1 / (k + 1 + 3 * (source == "b")) for k in range(74)], k=rnd.randrange(60)))
        rows.append((lang, source, text.upper() if i % 7 == 0 and lang == "en" else text.replace(" ", rnd.choice([" ", "\x7f", "--", "9"]))))
    return rows


@pytest.mark.parametrize(("seed", "pairs", "top"), [(1, 1 << 18, 200), (2, 3, 5)])
def test_divergence_equals_sums_over_all_terms(spark, monkeypatch, seed, pairs, top):
    monkeypatch.setattr(divergence, "PAIRS", pairs)
    rows = sample_rows(seed)
    frame = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, source string, text string, n int, term int")
    found = divergence.source_divergence(frame, top_terms=top)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == plain_divergence(rows, 3, top)


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []


def test_terms_are_shuffled_once(spark):
    rows = [("en", "a", "One two"), ("en", "b", "two one TWO"), ("fr", "a", "two")]
    kept = divergence.kept_terms(spark.createDataFrame(rows, "lang string, source string, text string"), 2)
    assert kept._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted((r.lang, r.term, r.term_total, sorted(map(tuple, r.counts))) for r in kept.collect()) == [
        ("en", "one", 2, [("a", 1), ("b", 1)]), ("en", "two", 3, [("a", 1), ("b", 2)])]


def test_shared_paths_are_corrected_once():
    tree = divergence.PatternTree()
    for _ in range(50):
        tree.insert([(0, 9, 2), (1, 7, 3), (2, 8, 1)], 1)
    tree.insert([(0, 9, 2), (1, 7, 3), (3, 8, 1)], 4)
    tree.leave(0)
    assert [(a.shape[1], node[0], n) for a, node, n in tree.done] == [(2, 2, 50), (2, 3, 4), (1, 1, 54)]
