"""Jobs over a folder of tables, one for each training-data operator.

Each takes ``(spark, tables_dir)``, applies its operator to the whole table and
returns one row per input row, reduced to the figures a report needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.llm import (archives, clusters, embeddings, language_id, main_text, mixing, near_duplicates, personal_data, pieces,
                           ranked_search, repetition, url_rules)
from motorlake.llm import training_order as training_order_shards
from motorlake.operators.ids import materialize
from motorlake.session import scratch_path
from motorlake.sources.tables import read_table

#: Hosts and paths that may or may not be crawled.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into the mix, beside its source's size and target."""
    docs = read_table(spark, tables_dir, "documents")
    measured = materialize(docs.select("doc_id", "source", mixing.word_count().alias("size")))
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, draw: total + draw["words"])
    return (mixing.draw_documents(measured)
            .select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of each document, by distinct pairs of words."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicates.near_duplicate_groups(docs, shingle_words=2).drop("text_hash")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of personal data in each document."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    base = personal_data.KINDS[:4]
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *(of_kind(kind).alias(f"n_{kind}") for kind in base),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, symbol and repetition figures of each document and whether it is kept."""
    return repetition.rate_quality(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL may be crawled, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether they decode to the text again."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    # Digests stand for the texts, which so needn't be kept beside their ids.
    text = F.translate(F.coalesce("text", F.lit("")), pieces.SPACE, " ")
    encoded = pieces.encode_texts(docs.withColumn("digest", F.sha2(text, 256)), model).drop("text")
    decoded = pieces.decode_ids(encoded, model)
    return decoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"),
                          (F.sha2("decoded", 256) == F.col("digest")).alias("decodes"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's record after all pages went into WARC files and were read back."""
    path = scratch_path(spark, "archives")
    archives.write_archives(read_table(spark, tables_dir, "pages"), path)
    records = archives.read_archives(spark, path)
    rows = materialize(records.select(
        "page_id", "record_type", "refers_to", F.length("payload").cast("long").alias("payload_bytes"),
        F.coalesce(archives.payload_digest("payload"), "payload_digest").alias("payload_digest")))
    # A revisit has the size of the payload it shares.
    sizes = rows.where("payload_bytes is not null").groupBy("payload_digest").agg(F.max("payload_bytes").alias("stored_bytes"))
    revisits = rows.where("record_type = 'revisit'").join(sizes, "payload_digest", "left").withColumn("payload_bytes", F.col("stored_bytes"))
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return rows.where("record_type <> 'revisit'").select(*names).unionByName(revisits.select(*names))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page and its length."""
    texts = main_text.extract_main_text(read_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of each embedding and its number of links."""
    return embeddings.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token sequences, read back from shards in training order."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    path = scratch_path(spark, "training-order")
    sequences = training_order_shards.pack_sequences(read_table(spark, tables_dir, "documents"), ranks)
    training_order_shards.write_training_order(sequences, path)
    return training_order_shards.read_training_order(spark, path)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document; a fifth of them is held out from learning, to measure accuracy on."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False)))
    filters = language_id.learn_languages(docs.where("doc_id is not null and not held_out"))
    return language_id.identify_languages(docs, filters, ("doc_id", "held_out"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of each embedding, with the spread of its cluster; starts are drawn by a hash of ``vec_id``."""
    start_order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    return clusters.cluster_vectors(read_table(spark, tables_dir, "embeddings"), start_order)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
