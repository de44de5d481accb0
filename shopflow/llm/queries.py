"""Jobs over the text tables of a folder: documents, labels, benchmark and embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.decontamination import find_contamination
from shopflow.llm.language import identify_languages, train_language_model
from shopflow.llm.near_duplicates import near_duplicate_groups
from shopflow.llm.packing import pack_documents
from shopflow.llm.personal_data import find_personal_data, summarize_spans, train_personal_data_model
from shopflow.llm.repeated_sentences import remove_repeated_sentences
from shopflow.llm.repeated_substrings import remove_repeated_substrings
from shopflow.llm.tokens import count_tokens
from shopflow.llm.toxicity import score_toxicity, train_toxicity_model
from shopflow.llm.whitening import fit_whitening, identity_error, whiten

MAX_TOKENS = 1024


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from its id; a missing id is in the first."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds; the rest is held out."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    learned = _fold(3) != 1
    model = train_toxicity_model(documents.where(learned), labels.where(learned))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters; the rest is held out."""
    documents = read_table(spark, folder, "documents")
    model = train_language_model(documents.where(_fold(4) != 2))
    return identify_languages(documents, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "words_by_language")


def document_substring_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings that earlier documents have."""
    return remove_repeated_substrings(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), "word_bpe_49k.json")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 1024 tokens."""
    return count_tokens(read_table(spark, folder, "documents"), "byte_bpe_50k.json").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document is in."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def document_sentence_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the sentences that repeat a run of an earlier document."""
    return remove_repeated_sentences(read_table(spark, folder, "documents")).select(
        "doc_id", "text", "n_sentences", "n_removed")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds e-mail or IP addresses, card or phone numbers."""
    documents = read_table(spark, folder, "documents")
    return summarize_spans(find_personal_data(documents, train_personal_data_model(documents)))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding along the eight strongest components, one row per component."""
    embeddings = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(embeddings, "embedding")
    whitened = whiten(embeddings, "embedding", model)
    shares = [] if model is None else model.explained.tolist()
    error = identity_error(whitened, len(shares))
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
        F.expr("try_cast(deviation as bigint)").alias("deviation"), "whitened",
        F.get(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"))
