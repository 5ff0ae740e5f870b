"""The corpus operators applied to a folder of Parquet tables, one function per job.

Each takes the session and the folder that holds ``<table>.parquet`` and returns
one row per document or page. Tokenizer files are found in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.llm import collocations, exact_dedup, lexical_search, mixing, packing, piece_codec, ppm, quality_trees, simhash, token_counts, toxicity, url_reputation
from claimstar.llm.url_reputation import Rule
from claimstar.sources.source import table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 4096
TOXIC_SCORE = 0.3
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_model() -> str:
    return tokenizer_file(PIECE_MODEL)


def _share(parts: int) -> Column:
    """A fixed part of the documents, from 0 to ``parts`` - 1, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate group, to see what near-deduplication removes."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), width=3, max_distance=3)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How predictable every document is to a model of nine tenths of them; the rest measures the model."""
    docs = _table(spark, folder, "documents")
    scored = ppm.score_documents(docs, _share(10) != 0)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from every document when sources weigh 5, 2 and 1 in turn."""
    plan = mixing.mix_plan(_table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, limit=2.0)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the model's context."""
    counted = token_counts.count_tokens(_table(spark, folder, "documents"), piece_model())
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the crawl keeps: by written rules, else by how good the labelled pages of the host are."""
    outcomes = _table(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), F.col("quality").alias("good"))
    return url_reputation.judge_urls(_table(spark, folder, "pages"), outcomes, URL_RULES)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether quality filtering keeps it."""
    judged = quality_trees.judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document with the offending spans, learned from three quarters of the labels."""
    docs, held_out = _table(spark, folder, "documents"), _share(4) == 2
    tagger = toxicity.learn_toxicity(docs, _table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(tagger)(F.col("text")).alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= TOXIC_SCORE).cast("int").alias("predicted"), "t.spans")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that exact deduplication keeps and a digest of its text."""
    found = exact_dedup.exact_duplicates(_table(spark, folder, "documents"))
    return found.withColumn("text_sha256", F.lower(F.hex("sha256"))).drop("sha256")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    return encode_documents(_table(spark, folder, "documents"))


def encode_documents(docs: DataFrame) -> DataFrame:
    encoded = docs.select("doc_id", piece_codec.encode_and_restore(piece_model())(F.col("text")).alias("e")).select("doc_id", "e.*")
    return encoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "restored")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which part of every document goes where in training sequences of 2048 tokens that keep the mix of sources."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER), window=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents most like each benchmark item, to see which parts of the corpus a benchmark may have leaked into."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), most=20)


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language, for vocabulary work and to spot boilerplate."""
    return collocations.collocations(_table(spark, folder, "documents"), least=100, longest=5, most=2000)
