"""Corpus jobs: each applies one operator, with production settings, to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm import (decontamination, language_id, lm_scoring, secret_scan, sentencepiece_codec,
                            simhash_dedup, toxicity, warc, whitening)
from parcelflow.llm import manifest
from parcelflow.llm import substring_dedup as substrings
from parcelflow.llm import token_counts as counts
from parcelflow.llm.work_tables import saved
from parcelflow.session import new_work_dir
from parcelflow.sources.tables import read_table

PIECE_MODEL, BYTE_VOCABULARY = "piece_bpe_32k.model", "byte_bpe_50k.json"


def _held_out(parts: int, part: int) -> F.Column:
    """Whether a document is in the part that is never learned from, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many words repeat an earlier document for 13 words or more, and a digest of the rest."""
    cut = substrings.cut_repeats(read_table(spark, sf_dir, "documents"), min_words=13)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "repeats")


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, its words inside ten-word passages of the benchmark, and the items that these are from."""
    found = decontamination.benchmark_overlaps(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return (found.withColumn("n_hit", n_hit)
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "hits"))


def lm_selection_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much more every document is like the ones labelled good than like the whole corpus."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    return lm_scoring.cross_entropy_difference(docs, labels.where("quality = 1"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document: three-word shingles, three bits."""
    return simhash_dedup.near_duplicates(read_table(spark, sf_dir, "documents"), shingle_words=3, max_bits=3)


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, repeated payloads as revisits, and list the records read back."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(warc.page_records(read_table(spark, sf_dir, "pages"), min_bytes=0), path)
    records = warc.read_archives(spark, path, "record_id string, record_type string, refers_to string, payload_digest string, payload_bytes long")
    return records.select(warc.page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          warc.page_id("refers_to").alias("refers_to"))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every string of the documents that could be a secret, with the forest's verdict."""
    return secret_scan.find_secrets(read_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document. A third of the documents is held out from training."""
    docs, held_out = read_table(spark, sf_dir, "documents"), _held_out(3, 1)
    labels = read_table(spark, sf_dir, "labels").where(~held_out)
    model = toxicity.train(toxicity.labelled_sample(docs, labels))
    return toxicity.toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def piece_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document, and a digest of the text that they decode to.

    The model file is taken from the folder that TOKENIZER_DIR names.
    """
    pieces = sentencepiece_codec.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    decoded = sentencepiece_codec.decode(sentencepiece_codec.encode(read_table(spark, sf_dir, "documents"), pieces), pieces)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.sha2("text", 256).alias("decoded_sha256"))


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document. A quarter of the documents is held out from training."""
    docs, held_out = read_table(spark, sf_dir, "documents"), _held_out(4, 2)
    coder = language_id.train(docs.where(~held_out))
    return language_id.languages(docs, coder).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 32 main components of every embedding, scaled to a variance of one."""
    return whitening.whiten(read_table(spark, sf_dir, "embeddings"), count=32)


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of tokens of every document, and whether it is over 512.

    The vocabulary is taken from the folder that TOKENIZER_DIR names.
    """
    merges = counts.load_merges(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY))
    return counts.token_counts(read_table(spark, sf_dir, "documents"), merges, limit=512)


def document_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A leaf and proof for every document, checked against the root of all of them.

    To show that changes are found, the text of a fifth of the documents is put
    in lower case before their check.
    """
    docs = read_table(spark, sf_dir, "documents")
    names = ["doc_id", "source", "lang", "n_chars", "text"]
    leaf_of = lambda text: manifest.leaf_hash([*(F.col(name) for name in names[:-1]), text])
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, leaf_of(lowered))
    leaves = saved(docs.select("doc_id", F.col("source").alias("tree"), leaf_of(F.col("text")).alias("leaf"), changed.alias("changed")))
    proofs = manifest.prove(leaves, ["doc_id"])
    found = manifest.folded(F.coalesce("changed", "leaf"), F.col("steps"))
    return (proofs.select("doc_id", "leaf", "subroot", "root", manifest.proof_hash(F.col("steps")).alias("proof_sha256"), found.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
