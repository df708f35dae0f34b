"""Token files, archives, page text and URL lists, with rows made up for the tests."""

import gc
import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caudal.llm.html_text import main_text, page_blocks, shared_runs
from caudal.llm.token_files import CHUNK_IDS, Encoder, KnownWords, TokenFile, TokenFileWriter, read_token_files, write_token_files
from caudal.llm.url_filter import bloom_filter, filter_urls, possible_hits, rule_table
from caudal.llm.warc import Bundle, read_archives, write_archives


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_encoder_equals_the_tokenizer(tokenizer):
    encode, plain, rnd = Encoder(tokenizer), Tokenizer.from_file(tokenizer), random.Random(7)
    letters = "aZé ΣÉ\n\t .,'s|&%12ßİ漢́<|endoftext|>ñ \x1c-_ª٣ǅ"
    texts = ["".join(rnd.choices(letters, k=rnd.randint(0, 14))) for _ in range(4000)]
    expected = [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encode(texts) == expected


def test_encoder_remembers_words_in_little_memory(tokenizer):
    encode, rnd = Encoder(tokenizer), random.Random(3)
    text = " ".join("".join(rnd.choices("abcdeinorst", k=9)) for _ in range(40_000))
    encode([" " * len(text)])
    tracemalloc.start()
    try:
        encode([text])
        gc.collect()
        assert tracemalloc.get_traced_memory()[0] < 4_000_000
    finally:
        tracemalloc.stop()


def test_words_are_encoded_once_whatever_mark_follows(tokenizer, monkeypatch):
    encode, asked = Encoder(tokenizer), []
    words = encode._words
    monkeypatch.setattr(encode, "_words", lambda new: asked.extend(new) or words(new))
    encode(["house plant, house. plant!", "house; plant: house"])
    encode(["plant? house"])
    assert sorted(w for w in asked if len(w) > 1) == ["house", "plant"]


def test_full_word_memory_keeps_what_was_asked_for_again(tokenizer):
    encode, plain, rnd = Encoder(tokenizer), Tokenizer.from_file(tokenizer), random.Random(5)
    encode.known = KnownWords(most=60)
    for _ in range(40):
        texts = [" ".join([*(rnd.choice(["often", "Often.", "3.5%"]) for _ in range(5)), str(rnd.random()), "x" * rnd.randint(1, 40)])
                 for _ in range(9)]
        assert encode(texts) == [np.array(plain.encode(t).ids, "<u4").tobytes() for t in texts]
        assert len(encode.known.keys) < 100


def test_token_file_reads_any_range(tmp_path):
    rnd = np.random.default_rng(1)
    parts = [rnd.integers(0, 2**32, n, dtype=np.uint32) for n in (0, 5, CHUNK_IDS, 3 * CHUNK_IDS + 1, 7)]
    writer = TokenFileWriter(str(tmp_path / "x" / "ids.bin"))
    for i, ids in enumerate(parts):
        writer.add(None if i == 1 else i, ids.astype("<u4").tobytes())
    writer.close()
    file, whole = TokenFile(str(tmp_path / "x" / "ids.bin")), np.concatenate(parts)
    assert file.documents == [(None if i == 1 else i, len(p)) for i, p in enumerate(parts)]
    for a, b in ((0, len(whole)), (3, 9), (CHUNK_IDS - 1, CHUNK_IDS + 2), (len(whole) - 1, len(whole) + 5), (4, 4)):
        assert (file.ids(a, b) == whole[a:b]).all()


def test_token_files_round_trip(spark, tokenizer):
    texts = {5: "Hello there", 2: None, 9: "", 7: "a longer text, " * 4000, 1: "ünï 漢字"}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, shard int")
    plain, at, expected = Tokenizer.from_file(tokenizer), 0, []
    for i in sorted(texts):
        ids = [*plain.encode(texts[i] or "", add_special_tokens=False).ids, 1]
        expected.append((i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    manifest = write_token_files(docs, tokenizer)
    assert sorted(tuple(r) for r in read_token_files(manifest).collect()) == expected
    assert read_token_files(write_token_files(docs.limit(0), tokenizer)).count() == 0


def test_archives_round_trip_with_revisits(spark):
    long = "<p>é</p>" * 300
    rows = [(1, "http://a/1", long), (2, "http://a/ä b\r\nX: y", long), (3, None, long), (4, "u", None), (5, "u", "short"),
            (6, "u", "short"), (None, "u", long), (7, "u", "z" * 3_000_000), (3, "again", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("x"))
    index = write_archives(pages)
    found = sorted(((r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
                    for r in read_archives(index).collect()), key=str)
    expected = []
    for i, _, html in rows:
        data = (html or "").encode()
        revisit = html == long and i in (1, 2)
        expected.append((i or 0, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 3 if revisit else None))
    assert found == sorted(expected, key=str)
    place = index.where("page_id = 7").first()
    headers, block = Bundle(place.path).record(place.frame, place.offset, place.length)
    assert headers["WARC-Record-ID"] == "<urn:page:7>" and block.endswith(b"z" * 3_000_000)
    assert read_archives(write_archives(pages.limit(0))).count() == 0


def test_blocks_of_a_page():
    html = """<!DOCTYPE html><title>No</title><body class="has-sidebar"><header>Top</header><nav><a>Home</a></nav>
        <article><header><h1>A &amp; B</h1></header><p>One<br>two <b>th</b>ree&nbsp;<p>four<div class="ad-box">buy</div>
        <script>if (a < b) "</p>"</script><section id="comments"><article>me too</article></section><!-- <p>x</p> -->
        <table><tr><td>1<td>2</table></article><footer>(c)</footer><aside>x</aside><form>mail</form>"""
    assert page_blocks(html) == [("A & B", True), ("One two three", True), ("four", True), ("1 2", True)]
    for odd in ("", "plain", "<", "<p", "</p></p>", "<a <b>", "<script>x"):
        page_blocks(odd)


def test_repeated_runs_go_and_unique_runs_stay(spark):
    menu = "<div>Home News Sport Weather Travel Money Contact</div>"
    pages = [(i, f"http://h.example/{i}", f"<html><body>{menu}<div>{' '.join(f'p{i}w{j}' for j in range(30))}</div>"
              "<div>All rights reserved by the daily example</div>") for i in range(5)] + [(9, None, None)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("host", F.lit(1))
    rows = {r.page_id: r for r in main_text(frame).collect()}
    assert [rows[i].text for i in range(5)] == [" ".join(f"p{i}w{j}" for j in range(30)) for i in range(5)]
    assert rows[9].text == "" and rows[9].n_chars == 0
    assert main_text(frame.limit(0)).count() == 0


def test_shared_runs_equal_brute_force():
    rnd = np.random.default_rng(3)
    for _ in range(30):
        words, page = rnd.integers(0, 4, 120).astype(np.uint64), np.sort(rnd.integers(0, 6, 120))
        pages = {}
        for i in range(116):
            if page[i] == page[i + 4]:
                pages.setdefault(tuple(words[i : i + 5]), set()).add(page[i])
        expected = np.zeros(120, bool)
        for i in range(116):
            if page[i] == page[i + 4] and len(pages[tuple(words[i : i + 5])]) >= 2:
                expected[i : i + 5] = True
        assert (shared_runs(words, page, 5, 2) == expected).all()


def test_url_rules(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]
    urls = ["http://a.com/x", "https://Example.COM/en/1?q#f", "http://www.example.com/en/", "http://notexample.com/en/",
            "x://b.net/es/?a", "http://b.net/es", "http://com", None, "no scheme", "http://bad.org/x", "http://a.bad.org/", "http:///p",
            "https://r.net/go?u=http://bad.org/"]
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls)], "page_id long, url string, entry string")
    rows = filter_urls(pages, rule_table(pages, rules), rule_table(pages, [("bad.org/", "block")])).orderBy("page_id").collect()
    for u, r in zip(urls, rows, strict=True):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", u or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(e), e, v) for e, v in rules for h, _, p in [e.partition("/")]
                if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
        _, rule, verdict = max(fits, default=(0, None, "block" if host.endswith("bad.org") else "allow"))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict), u


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    listed = spark.range(2000).select(F.concat(F.lit("h"), "id", F.lit("/")).alias("entry"))
    words = bloom_filter(listed, 500)
    assert possible_hits(listed, words, 500).count() == 2000
    others = spark.range(20000).select(F.concat(F.lit("other"), "id", F.lit("/")).alias("entry"))
    assert possible_hits(others, words, 500).count() < 600


def test_pipeline_keeps_clean_documents(spark, data_dir):
    import corpus_pipeline

    folder = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    assert 0.8 * docs.count() < len(rows) < docs.count()
    at = 0
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
