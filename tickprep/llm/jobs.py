"""One job per operator over the tables of a data folder, each taking ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickprep.llm import (
    filter_audit,
    impact_search,
    main_text,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    personal_data,
    pitman_yor,
    sharding,
    toxicity,
)
from tickprep.llm.tables import load


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer in the folder that ``TOKENIZER_DIR`` names; by default that for packing."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return neighbours.nearest_neighbours(load(spark, data_dir, "embeddings"))


def pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    return packing.packing_manifest(load(spark, data_dir, "documents"), tokenizer_file())


def find_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding."""
    return impact_search.top_products(load(spark, data_dir, "embeddings"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.main_texts(load(spark, data_dir, "pages"))


def score_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of every document under a language model of nine tenths of them."""
    return pitman_yor.language_report(load(spark, data_dir, "documents"))


def mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all sources takes from each document."""
    return mixing.mix_report(load(spark, data_dir, "documents"))


def score_toxic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels."""
    return toxicity.toxicity_report(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 percent."""
    return near_duplicates.near_duplicates(load(spark, data_dir, "documents"), size=3, percent=85)


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_report(load(spark, data_dir, "documents"))


def shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards, with the shard each would have among nine."""
    return sharding.shard_documents(load(spark, data_dir, "documents"))


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove at each step of every order, per language."""
    return filter_audit.filter_report(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))
