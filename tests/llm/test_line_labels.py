"""Line labels of the quality rules, on lines made up for the tests."""

from itertools import product

import numpy as np
import pyarrow as pa

from caudal.llm.quality import LineLabeller, label_lines, text_facts, train_line_labeller
from caudal.llm.textvec import text_chunks


def test_decoding_equals_a_search_over_all_label_sequences():
    rng = np.random.default_rng(3)
    cuts = np.array([0, 1, 1, 8, 12, 21])
    for _ in range(20):
        features, model = rng.normal(size=(21, 3)), LineLabeller(rng.normal(size=3), rng.normal(size=(2, 2)) * 2)
        found, score = model.content(features, cuts), features @ model.emit
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            best = max(product((0, 1), repeat=b - a), key=lambda y: sum(score[a:b] * y) + sum(model.change[i, j] for i, j in zip(y[:-1], y[1:], strict=True)))
            assert tuple(found[a:b].astype(int)) == best


def test_half_of_the_lines_keep_the_label_of_their_document():
    score, cuts = np.array([-1, 5, -3, -2, -9, 4, 3, 2.0]), np.array([0, 5, 8])
    assert label_lines(score, cuts, np.array([1, 0])).tolist() == [1, 1, 0, 1, 0, 1, 0, 0]


def test_a_menu_around_an_article_gets_a_label_of_its_own(spark):
    rng = np.random.default_rng(5)

    def prose():
        return " ".join(f"w{rng.integers(400)}" for _ in range(14)) + "."

    def menu():
        return " | ".join(f"Go{rng.integers(400)}" for _ in range(5))

    # Good documents have some menu lines, bad ones some prose.
    texts = ["\n".join([menu(), *[prose() for _ in range(5)], menu()]) if good else "\n".join([*[menu() for _ in range(5)], prose()])
             for good in [1, 0] * 100]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = train_line_labeller(docs, spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id long, quality int"))
    (chunk,) = text_chunks(pa.array([texts[0]]))
    facts = text_facts(chunk)
    assert model.content(facts.features, np.array([0, 7])).tolist() == [False, *[True] * 5, False]
