"""Text jobs over a data folder: each takes (spark, data_dir) and reads whole tables."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optmargin.llm import (
    bpe,
    chat,
    exact_dedup,
    fill_in_middle,
    hard_negatives,
    html_text,
    language_model,
    line_dedup,
    mixing,
    simhash,
    suffix_repeats,
    toxicity,
    vector_search,
)
from optmargin.llm.tables import held_out, read_table


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(documents: DataFrame) -> DataFrame:
    """Encode and decode every text, and report the length and digests of both results.

    Ids are digested as little-endian unsigned 32-bit integers.
    """
    vocabulary = bpe.read_vocabulary(tokenizer_file())
    decode = bpe.decoder(vocabulary)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in decode(batches):
            ids = [x.values.to_numpy().astype("<u4") for x in batch.column(1)]
            texts = (x.as_buffer() for x in batch.column(2))
            columns = [
                pa.array([len(x) for x in ids], pa.int64()),
                pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in ids], pa.string()),
                pa.array([hashlib.sha256(x).hexdigest() for x in texts], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            )

    return bpe.encode(documents, vocabulary).mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`token_digests` of all documents."""
    return token_digests(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint over three-word shingles and its group within two bits."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), words_per_shingle=3, distance=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")
    )
    return mixing.sampled(documents).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def toxic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is toxic; one in five is kept from learning."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"), 5))
    return toxicity.score(documents, toxicity.learn(documents, labels)).select(
        "doc_id",
        held_out(F.col("doc_id"), 5).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    return line_dedup.without_repeats(read_table(spark, data_dir, "documents"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of the corpus; one in ten is kept from training."""
    return language_model.score(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.search(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page."""
    pages = html_text.extract(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for training and report what is read back from the result."""
    vocabulary = bpe.read_vocabulary(tokenizer_file())
    return chat.read_back(chat.format_conversations(turns, vocabulary), vocabulary)


def repeated_strings_removed(spark: SparkSession, data_dir: str, min_bytes: int = 400) -> DataFrame:
    """Every document without any of the long strings that occur more than once, as sizes and a digest."""
    documents = read_table(spark, data_dir, "documents")
    lengths = F.transform("removed", lambda span: span["after"] - span["first"])
    removed = F.aggregate(lengths, F.lit(0).cast("long"), lambda total, one: total + one)
    return suffix_repeats.without_repeats(documents, min_bytes, keep_first=False).select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def hard_negatives_mined(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three hardest negatives for each of the five positives of every fiftieth vector.

    The label of every seventh vector is moved to the next one of ten first, as noise.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", moved.alias("label"))
    return hard_negatives.mine(vectors, vectors.where("vec_id % 50 = 0"))


def middles_moved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, and the text rebuilt from it, as digests."""
    return fill_in_middle.digests(read_table(spark, data_dir, "documents"))
