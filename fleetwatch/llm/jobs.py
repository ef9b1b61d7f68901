"""The corpus jobs: each reads its whole table from a folder of Parquet tables."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm import alignment, conversation_trie, fingerprints, language_model, mixture, near_vectors, personal_data, repeats, similar_sets, token_files, top_k, toxicity
from fleetwatch.llm.pieces import piece_model
from fleetwatch.llm.words import slices

#: Marks the end of a document in token files.
END_ID = 2


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _crc32(column: str) -> F.Column:
    return F.crc32(F.col(column).cast("string").cast("binary"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document. A third of the labels, by a hash of doc_id, is held out of training."""
    documents = table(spark, tables_dir, "documents")
    held_out = _crc32("doc_id") % 3 == 1
    model = toxicity.fit(documents, table(spark, tables_dir, "labels"), ~held_out)
    scores = toxicity.score(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.CUTOFF).cast("int").alias("predicted"), "toxic")


def token_file_index(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files; return what reading them back gives for each document."""
    tokenizer = _tokenizer("byte_bpe_50k.json", tokenizer_dir)
    return token_files.token_table(spark, token_files.write_token_files(spark, table(spark, tables_dir, "documents"), tokenizer, END_ID))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of personal data in each document, and how many meet the base rules of each kind."""
    found = personal_data.find_personal_data(table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["base"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.aggregate(base, F.lit(0).cast("long"), _counter(k)).alias(f"n_{k}") for k in personal_data.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def _counter(kind: str):
    return lambda total, span: total + (span["kind"] == kind).cast("long")


def piece_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode each document in pieces and decode it again; return digests of both."""
    return piece_digests(table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model", tokenizer_dir))


def piece_digests(documents: DataFrame, model_file: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and decoded_sha256."""

    def digest(batches):
        model = piece_model(model_file)
        sha = lambda texts: pa.array([hashlib.sha256(t).hexdigest() for t in texts])
        for batch in batches:
            for part in slices(batch, "text"):
                ids, bounds = model.encode(part.column("text"))
                listed = sha(t[:-1] for t in model.spell(model.digits, ids, bounds))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(bounds)), listed, sha(model.decode(ids, bounds))], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the source mix takes, in the order in which training first reads them; unread ones come first."""
    plan = mixture.plan_mix(table(spark, tables_dir, "documents"))
    found = plan.select("doc_id", "size", "source_size", "target", "taken", F.get("reads", F.lit(0))["position"].alias("first_position"))
    return found.repartitionByRange("first_position", "doc_id").sortWithinPartitions("first_position", "doc_id")


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of four-word shingles of each document, and the group of near copies it belongs to."""
    return similar_sets.similar_documents(table(spark, tables_dir, "documents"))


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of each embedding vector; one vector of each group is kept."""
    found = near_vectors.near_vectors(table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return top_k.top_k(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of the rest."""
    found = repeats.remove_repeats(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document; a seventh, by a hash of doc_id, is held out of training."""
    documents = table(spark, tables_dir, "documents")
    held_out = _crc32("doc_id") % 7 == 2
    model = language_model.train(documents.where(~held_out))
    found = language_model.score(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited form of it, with its likeness to that and to the next document."""
    found = fingerprints.compare_with_edited(table(spark, tables_dir, "documents"))
    digest = F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256")
    return found.select("doc_id", "n_chars", digest, "fingerprint", "edited_fingerprint", "near_edited", "near_next")


#: Conversations begin with up to five turns of the first one of their hundred ids.
FAMILY, SHARED_TURNS = 100, 5


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of all conversations, rebuilt so that families of ids begin alike."""
    turns = conversation_trie.turn_lists(table(spark, tables_dir, "conversations"))
    shared = (_crc32("conv_id") % (SHARED_TURNS + 1)).cast("int")
    return conversation_trie.prefix_trie(conversation_trie.continue_from(turns, F.col("conv_id") - F.col("conv_id") % FAMILY, shared, SHARED_TURNS))


def tokenizer_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a piece model line up in each document."""
    files = _tokenizer("byte_bpe_50k.json", tokenizer_dir), _tokenizer("piece_bpe_32k.model", tokenizer_dir)
    return alignment.align_documents(table(spark, tables_dir, "documents"), *files)
