"""The operators applied to a folder of tables: each job takes (spark, folder) and returns a DataFrame.

The operators return texts, tokens and links; the jobs derive compact columns
such as checksums from them, for reports and comparisons.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    annsearch, compression, editprints, linededup, mixing, packing, pagetext, prefixtrie, sharding, simhash, toxicity, warc,
)
from tidemark.llm.common import record_batch, staged, word_count
from tidemark.session import fresh_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file() -> str:
    """The byte-level BPE rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1024 tokens.

    One row per piece: doc_id, piece, start, length, ids_crc32 (checksum of its
    token ids), sequence_id and offset.
    """
    pieces = (packing.token_pieces(_table(spark, folder, "documents"), vocabulary_file())
                     .select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")))
    return packing.pack(pieces)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document.

    Sources weigh 5, 2, 1, repeating, and share one and a half times all words;
    none gives more than twice its own. One row per document: doc_id, size,
    source_size, target (its source's) and taken.
    """
    docs = _table(spark, folder, "documents")
    sizes = staged(docs.select(F.col("doc_id").cast("long"), "source", word_count(F.col("text")).alias("size")), "sizes")
    return mixing.taken_words(sizes)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal size, copies of a text together.

    One row per document: doc_id, size (UTF-8 bytes and one for the separator),
    text_crc32, law (what is kept equal), shard, slot, grown_shard (always null:
    adding a shard deals the documents anew).
    """
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.md5(text).alias("group"), word_count(text).alias("words"))
    return sharding.shard(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                                       F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate documents by SimHash over four-word shingles, at most four bits apart.

    One row per document: doc_id, fingerprint (16 hex digits) and component_id,
    the smallest doc_id that it hangs together with.
    """
    docs = _table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    hexed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return simhash.component_ids(simhash.near_duplicates(docs)).select("doc_id", hexed.alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from four fifths of the labelled ones.

    One row per document: doc_id, held_out (not learnt from, by a checksum of
    doc_id), score and predicted.
    """
    docs = _table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.fit(docs, _table(spark, folder, "labels").where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                                              (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How like each document's fingerprint is to that of an edited copy and of the next document.

    The edited copy ends with the beginning of the next document (by doc_id)
    instead of its own last quarter. One row per document: doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint (hex), near_edited and near_next.
    """
    compared = editprints.edited_likeness(_table(spark, folder, "documents").withColumn("doc_id", F.col("doc_id").cast("long")))
    return compared.withColumns({c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")})


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings: pairs with a cosine of 0.95 or more, whatever their labels.

    One row per vector: vec_id, n_links (other vectors linked to it), component_id
    (the smallest vec_id it hangs together with) and kept (whether it is that one).
    """
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").cast("long"), "embedding")
    return annsearch.near_duplicates(vectors).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to a language model learnt from four fifths of them.

    One row per document: doc_id, held_out (not learnt from, by a checksum of
    doc_id), n_tokens, n_known, train_tokens, base_score (smoothed word
    frequencies) and score (the byte model), both as log10 probabilities.
    """
    doc_id = F.col("doc_id").cast("long")
    held_out = F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 1, F.lit(False))
    docs = _table(spark, folder, "documents").select(doc_id.alias("doc_id"), held_out.alias("held_out"), "text")
    return compression.score(docs, compression.fit(docs.where(~F.col("held_out"))))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page: page_id, url, text and n_chars (its code points)."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return pagetext.main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that an earlier document has, give or take two characters.

    One row per document: doc_id, text (what is left), n_removed (lines) and n_chars.
    """
    docs = _table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    return linededup.deduplicate(docs).select("doc_id", "text", F.col("_removed").alias("n_removed"),
                                              F.length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page written to WARC archives, pages with equal contents once, and read back.

    One row per page: page_id, payload_bytes, payload_digest (base32 SHA-1),
    record_type (response or revisit) and refers_to, the page_id of the response
    that a revisit stands for.
    """
    pages = _table(spark, folder, "pages").select(F.col("page_id").cast("long").alias("id"), "url", F.col("html").alias("payload"))
    archives = fresh_dir(spark, "archives")
    warc.write(pages, archives)
    page_id = lambda uri: F.substring_index(uri, ":", -1).cast("long")
    return warc.read(spark, archives, payloads=False).select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_id("refers_to").alias("refers_to"))


_DIGESTS = pa.schema([("node", pa.string()), ("ends_sha256", pa.string())])


def _digests(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One checksum per node over its pieces, which follow each other in order."""
    node, sha = None, None
    for batch in pieces:
        done = []
        for name, ids in zip(*(batch.column(c).to_pylist() for c in ("node", "ids"))):
            if name == node:
                sha.update(b"," + ids.encode())
                continue
            if sha:
                done.append((node, sha.hexdigest()))
            node, sha = name, hashlib.sha256(ids.encode())
        yield record_batch(done, _DIGESTS)
    if sha:
        yield record_batch([(node, sha.hexdigest())], _DIGESTS)


def conversation_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The openings that conversations share, with a checksum of the conversations that end with each.

    Takes rows of (conv_id, turn, role, text), and the conv_ids of conversations
    that may have no turns. One row per opening: conv_id (the smallest that
    starts so), depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens and ends_sha256, over the ascending conv_ids, joined by commas.
    """
    paths = staged(prefixtrie.conversation_paths(turns, conversations), "conversations")
    pieces = (paths.groupBy("node", F.floor(F.col("conv_id") / 4096).alias("piece"))
                   .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    ends = (pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
                  .mapInArrow(_digests, "node string, ends_sha256 string"))
    return prefixtrie.prefix_nodes(paths).join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
