"""One job per operator: a function of ``(spark, folder)`` over the corpus tables in ``folder``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.llm.alignment import align_documents
from packline.llm.centroids import cluster, with_inertia
from packline.llm.decontamination import contaminated
from packline.llm.language_model import score_documents
from packline.llm.licences import find_licences
from packline.llm.near_duplicates import near_duplicates
from packline.llm.packing import pack_documents
from packline.llm.quality import score_quality
from packline.llm.repeated_sentences import remove_repeats
from packline.llm.token_files import read_token_files, write_token_files
from packline.llm.tokens import default_tokenizer
from packline.llm.top_scores import top_scores
from packline.llm.word_table import round_trip
from packline.session import work_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with passages cut out that occur earlier in the corpus."""
    return remove_repeats(table(spark, folder, "documents")).select("doc_id", "text", "removed_words")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold most of a benchmark item, and which."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its number of shingles and its group of near duplicates."""
    return near_duplicates(table(spark, folder, "documents"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and paragraphs of documents that name or state a known licence."""
    return find_licences(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all vectors for each vector whose id is divisible by 100."""
    vectors = table(spark, folder, "embeddings")
    return top_scores(vectors, vectors.where("vec_id % 100 = 0"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a word model of the corpus; one in seven is held out."""
    return score_documents(table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 != 2)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token files, and list what is read back from them."""
    path = work_path(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), path, default_tokenizer())
    return read_token_files(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(table(spark, folder, "documents"), default_tokenizer())


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The centroid each vector belongs to, and how tight its cluster is."""
    return with_inertia(*cluster(table(spark, folder, "embeddings")))


def word_table_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded through a table of distinct words and decoded again, as digests of both."""
    return round_trip(table(spark, folder, "documents"), default_tokenizer())


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a piece model line up in every document."""
    byte_level, piece_model = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_documents(table(spark, folder, "documents"), byte_level, piece_model)
