"""Limits and probabilities of the language models, on texts made up for the test."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from caudal.llm.language import ALPHABET, DISCOUNT, Judge, in_known_languages, train_language_model


def test_rare_languages_keep_their_clean_documents(spark):
    rnd = random.Random(5)
    syllables = {"aa": ["ka", "lo", "mi", "tu", "re"], "cc": [chr(c) for c in range(0x4E00, 0x5100)]}

    def text(lang, n):
        return " ".join("".join(rnd.choices(syllables[lang], k=3)) for _ in range(n))

    rows = [(i, text("aa", 8), "aa") for i in range(6000)]
    rows += [(i, "\u4e00\u4e01 " * 60, "cc") for i in (10856, 15236, 13310)] + [(i, text("cc", 60), "cc") for i in (17865, 19336, 10958)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(docs)
    kept = {r.doc_id for r in in_known_languages(docs, model).select("doc_id").collect()}
    assert kept >= {r[0] for r in rows}


def _plain_model(texts):
    """Interpolated Kneser-Ney by its definition: nats of the last character of a four-character sequence."""
    tables = [Counter(t[i : i + 4] for t in ("\0\0\0" + t for t in texts) for i in range(len(t) - 3))]
    for _ in range(3):
        tables.append(Counter(g[1:] for g in tables[-1]))
    contexts = [defaultdict(list) for _ in tables]
    for table, found in zip(tables, contexts):
        for gram, n in table.items():
            found[gram[:-1]].append(n)

    def probability(gram, i=0):
        if i == 4:
            return 1 / ALPHABET
        n = contexts[i].get(gram[:-1])
        shorter = probability(gram[1:], i + 1)
        if not n:
            return shorter
        return (max(tables[i][gram] - DISCOUNT, 0) + DISCOUNT * len(n) * shorter) / sum(n)

    return lambda gram: -math.log(probability(gram))


@pytest.mark.parametrize("cells", [1_000_000, 40])
def test_all_sequences_count_however_the_model_is_divided(spark, cells):
    rnd = random.Random(11)
    texts = {"aa": ["".join(rnd.choices("abcdefgh ", k=60)) for _ in range(40)],
             "bb": ["".join(rnd.choices("efghijkl\u4e2d\u6587", k=60)) for _ in range(40)]}
    texts = {lang: [" ".join(t.split()) for t in found] for lang, found in texts.items()}
    rows = [(i, t, lang) for lang, found in texts.items() for i, t in enumerate(found)]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), part_cells=cells)
    assert len(model.parts) == 8 if cells > 40 else len(model.parts) > 50
    plain = [_plain_model(texts[lang]) for lang in model.languages]
    grams = [t[i : i + 4] for found in texts.values() for t in found[:4] for i in range(57)]
    grams += ["".join(rnd.choices("abghxyz\u4e2d", k=4)) for _ in range(200)]
    packed = np.array([sum(ord(c) << 16 * (3 - i) for i, c in enumerate(g)) for g in grams if len(g) == 4], np.uint64)
    expected = [[cost(g) for cost in plain] for g in grams if len(g) == 4]
    for held in (48, 2):
        assert np.allclose(Judge(model, held).costs(packed), expected, atol=1e-3)
