"""Each operator over a whole table of ``data_dir``, with its result in a few plain columns."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitflow.llm import quality, toxicity
from hitflow.llm.bpe import encode_decode
from hitflow.llm.decontamination import find_leaks
from hitflow.llm.fingerprints import compare_with_edits
from hitflow.llm.hashed_text import hash_remainder, labelled_texts
from hitflow.llm.language_id import identify_languages
from hitflow.llm.manifest import folded, merkle_proofs, row_digest, siblings
from hitflow.llm.mixing import document_sizes, source_rates, with_copies
from hitflow.llm.near_duplicates import jaccard_groups
from hitflow.llm.nearest import nearest_vectors
from hitflow.llm.page_text import extract_text
from hitflow.llm.quality import grade_documents
from hitflow.llm.repeated_spans import cut_repeated_spans
from hitflow.llm.token_alignment import align_tokens, with_pair_counts
from hitflow.llm.toxicity import score_toxicity
from hitflow.plans.tables import load_table


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from each document, by source weights."""
    sizes = document_sizes(load_table(spark, data_dir, "documents"))
    return with_copies(sizes, source_rates(sizes)).select(
        "doc_id",
        "size",
        F.col("mix.source_size").alias("source_size"),
        F.col("mix.target").alias("target"),
        (F.col("size") * F.col("mix.copies")).cast("long").alias("taken"),
        "source",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the 400-byte strings found twice or more in the corpus, and how much went.

    The digest is that of all bytes left; text has the whole characters among them.
    """
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut_repeated_spans(docs, length=400).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("cut.kept")).alias("n_removed"),
        F.coalesce(F.size("cut.spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2("cut.kept", 256).alias("kept_sha256"),
        F.col("cut.text").alias("text"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of each document: 3-word shingles, Jaccard 0.9 or more."""
    return jaccard_groups(load_table(spark, data_dir, "documents"), words=3, percent=90)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of each document."""
    return encode_decode(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the documents."""
    docs = load_table(spark, data_dir, "documents")
    held_out = hash_remainder("doc_id", 3) == 1
    found = identify_languages(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.predicted").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.ambiguous").alias("ambiguous"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from four fifths of the labelled ones."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = load_table(spark, data_dir, "labels").select("doc_id", "toxic")
    held_out = hash_remainder("doc_id", 5) == 0
    labelled = labelled_texts(docs, labels.where(~held_out), "toxic", toxicity.SAMPLE)
    found = score_toxicity(docs, labelled)
    score = F.col("toxicity.score")
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document, and how near it is to an edited text and to the next one."""
    return compare_with_edits(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_chars",
        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
        "shared_bytes",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected grade of each document and whether it is selected for training.

    The grades are 0 for toxic texts, 1 for poor and 2 for good prose. A document is selected if good
    prose is at least as likely as one of three grades by chance.
    """
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = load_table(spark, data_dir, "labels")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("toxic") == 0, F.col("quality") + 1).cast("int")
    held_out = hash_remainder("doc_id", 5) == 0
    grades = labels.where(~held_out).select("doc_id", grade.alias("grade"))
    rated = labelled_texts(docs, grades, "grade", quality.SAMPLE)
    return grade_documents(docs, rated, good=2).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality.expected").alias("expected_grade"),
        F.col("quality.good").alias("score"),
        (F.col("quality.good") >= 1 / 3).alias("selected"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    texts = extract_text(load_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one, searched among all."""
    vectors = load_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, F.col("vec_id") % 20 == 0, most=20)


def token_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers cover each document, with corpus-wide pair counts."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(
        load_table(spark, data_dir, "documents"),
        os.path.join(folder, "byte_bpe_50k.tiktoken"),
        os.path.join(folder, "piece_bpe_32k.model"),
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return with_pair_counts(aligned.withColumn("groups", digest)).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        F.col("groups").alias("groups_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that each document repeats ten words or more of."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, load_table(spark, data_dir, "benchmark"), words=10)
    return found.select(
        "doc_id",
        "leak.n_words",
        "leak.n_hit",
        F.size("leak.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leak.items", ","), 256).alias("items_sha256"),
        (F.col("leak.n_hit") > 0).alias("contaminated"),
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's proof in the manifest of all, and whether its row still agrees with it.

    For every fifth document, the row that is checked was tampered with: its text is in lower case.
    """
    docs = load_table(spark, data_dir, "documents")
    tampered = F.translate("text", ascii_uppercase, ascii_lowercase)
    rows = docs.select(
        "doc_id",
        "source",
        row_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
        F.when(
            hash_remainder("doc_id", 5) == 0,
            row_digest("doc_id", "source", "lang", "n_chars", tampered),
        ).alias("tampered"),
    )
    found = merkle_proofs(rows).withColumn(
        "folded_root", folded(F.coalesce("tampered", "leaf"), F.col("proof.path"))
    )
    return found.select(
        "doc_id",
        "leaf",
        "proof.subroot",
        "proof.root",
        F.sha2(siblings(F.col("proof.path")), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("proof.root")).alias("verified"),
    )
