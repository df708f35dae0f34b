"""Runs of the text operators over a table folder.

Each ``run_<name>(spark, root, ...)`` reads ``<root>/documents.parquet`` or
``<root>/pages.parquet`` whole and returns one digest row for each document, page or finding.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm.clustering import centroid_clusters
from caudal.llm.decontamination import benchmark_overlaps
from caudal.llm.divergence import source_divergence
from caudal.llm.html_text import main_text
from caudal.llm.language import identify_language, train_language_model
from caudal.llm.licenses import scan_licenses
from caudal.llm.mixing import mix_sources
from caudal.llm.quality import judge_quality, train_line_labeller
from caudal.llm.token_files import read_token_files, write_token_files
from caudal.llm.toxicity import toxicity, train_toxicity_chain
from caudal.llm.url_filter import filter_urls, rule_table
from caudal.llm.warc import read_archives, write_archives

URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"),
             ("net/fr/", "block"))
# Hosts whose pages no corpus wants, whatever their topic.
BLOCKED_URLS = ("spam-farm.example.org/", "casino-win.example.com/", "adult-x.example.net/")
# Words that tell what kind of abuse a toxic text holds.
INSULTS = "idiot|moron|loser|clown|scum|stupid"
CONTEMPT = "trash|pathetic|worthless|disgusting"
TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(root).rstrip('/')}/{name}.parquet")


def run_language(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of them, by a checksum of doc_id, teaches nothing."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    if model is None:
        return docs.select("doc_id", held_out.alias("held_out"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "cross_entropy", "rejected")


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxic documents with the probability of each category, learned from the labelled ones."""
    docs = _table(spark, root, "documents")
    labels = _table(spark, root, "labels").where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(8000)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        "doc_id", "text", *[((F.col("toxic") == 1) & F.lower("text").rlike(rf"\b({terms})\b")).cast("int").alias(name)
                            for name, terms in (("insult", INSULTS), ("contempt", CONTEMPT))], "toxic")
    chain = train_toxicity_chain(labelled, ["insult", "contempt", "toxic"])
    if chain is None:
        return docs.select("doc_id", F.lit(0.0).alias("p_toxic"), F.lit(False).alias("toxic")).limit(0)
    return toxicity(docs, chain).where("toxic")


def run_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text(_table(spark, root, "pages"))


def run_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    docs = _table(spark, root, "documents")
    return judge_quality(docs, train_line_labeller(docs, _table(spark, root, "labels")))


def run_mixing(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in a mixture of its sources."""
    return mix_sources(_table(spark, root, "documents").select("doc_id", "source"))


def run_url_filter(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's URL."""
    pages = _table(spark, root, "pages")
    return filter_urls(pages, rule_table(pages, URL_RULES), rule_table(pages, [(u, "block") for u in BLOCKED_URLS]))


def run_benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents."""
    return benchmark_overlaps(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def run_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to web archives and read the archives back."""
    return read_archives(write_archives(_table(spark, root, "pages"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def run_token_files(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document, write the ids to token files and read the files back."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return read_token_files(write_token_files(_table(spark, root, "documents"), tokenizer))


def run_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every usable embedding, with its distance and the sums of its cluster."""
    return centroid_clusters(_table(spark, root, "embeddings"))


def run_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language differ from each other and from the language."""
    return source_divergence(_table(spark, root, "documents"))


def run_license_scan(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that every document names."""
    return scan_licenses(_table(spark, root, "documents"))
