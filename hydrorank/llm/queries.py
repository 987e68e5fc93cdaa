"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrorank.llm import (decontamination, divergence, html_text, language_id, lm_scoring, manifest, mixing, neighbours,
                           packing, secrets, simhash_dedup, token_counts, toxicity)
from hydrorank.llm.common import crc_bucket, load


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones.

    Columns: doc_id, held_out (not learned from), score, predicted, evidence.
    """
    docs = load(spark, folder, "documents")
    model = toxicity.fit(docs, load(spark, folder, "labels"), crc_bucket("doc_id", 5) != 0)
    return toxicity.score(docs, model).select(
        "doc_id", F.coalesce(crc_bucket("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of those with a known one.

    Columns: doc_id, held_out (not learned from), lang_pred, score, ambiguous.
    """
    docs = load(spark, folder, "documents")
    model = language_id.fit(docs, crc_bucket("doc_id", 3) != 1)
    return language_id.predict(docs, model).select(
        "doc_id", F.coalesce(crc_bucket("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
        "lang_pred", "score", "ambiguous")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash: doc_id, fingerprint, component_id."""
    return simhash_dedup.near_duplicates(load(spark, folder, "documents"), shingle_words=4, max_bits=4)


def document_token_counts(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document under a SentencePiece vocabulary: doc_id, n_tokens.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(load(spark, folder, "documents"), token_counts.read_vocabulary(path))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learned from six sevenths of them.

    Columns: doc_id, held_out (not learned from), n_tokens, n_known, train_tokens, base_score, score.
    """
    docs = load(spark, folder, "documents")
    scored = lm_scoring.score(docs, lm_scoring.fit(docs, crc_bucket("doc_id", 7) != 2))
    return scored.select("doc_id", F.coalesce(crc_bucket("doc_id", 7) == 2, F.lit(False)).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat passages of the benchmark: doc_id, item_id, share."""
    return decontamination.benchmark_overlaps(load(spark, folder, "documents"), load(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one: query_id, rank, vec_id, score."""
    return neighbours.nearest(load(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256 (digest of the spans of
    these three kinds), spans (all spans as kind:start:end in code points, end exclusive).
    """
    rules = secrets.BASE_RULES + secrets.MORE_RULES
    found = secrets.find_secrets(load(spark, folder, "documents").select("doc_id", "text"), rules)
    base = F.filter("secret_spans", lambda s: s["kind"] < len(secrets.BASE_RULES))
    kinds = F.transform("secret_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, number))).cast("long").alias(f"n_{rule.kind}")
              for number, rule in enumerate(secrets.BASE_RULES)]
    return found.select("doc_id", *counts, F.sha2(secrets.describe(base, rules), 256).alias("base_sha256"),
                        secrets.describe(F.col("secret_spans"), rules).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars."""
    pages = load(spark, folder, "pages")
    return html_text.extract(pages, html_text.fit(pages))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix by source weights takes.

    Columns: doc_id, size, source_size, target (words of the document, its source
    and the source's share of the mix), taken (words, repeats counted), copies.
    """
    mixed = mixing.mix(load(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def tamper_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle manifest of all documents, and whether each would still verify if a fifth of them were lower-cased.

    Columns: doc_id, leaf, subroot, root, proof_sha256, folded_root, verified.
    """
    return manifest.audit_lowered(load(spark, folder, "documents"), crc_bucket("doc_id", 5) == 0)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words: lang, source, part, item, value, rank."""
    return divergence.source_divergence(load(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, one row per piece.

    Columns: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.
    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        packed = packing.pack(load(spark, folder, "documents"), file.read())
    return packed.select("doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
