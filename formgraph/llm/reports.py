"""The corpus jobs applied to the tables of a folder, each summed up in digests that are cheap to compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formgraph.llm import bpe, chat, contamination, lines, nearest, personal_data, quality, repeats, resampling, simhash, substrings, warc
from formgraph.llm.tables import written


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that benchmark items share, and which items these are."""
    found = contamination.find_contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each document, how many go because many documents repeat them, and a digest of the rest."""
    docs = read(spark, tables_dir, "documents")
    docs = docs.select("doc_id", "text", F.size(lines.text_lines(F.col("text"))).cast("long").alias("n_lines"))
    kept = lines.drop_repeated_lines(docs, dropped="n_dropped")
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, a digest of its ids and one of the bytes that they decode to."""
    ranks = bpe.read_ranks()
    docs = read(spark, tables_dir, "documents").select("doc_id", bpe.encode(F.col("text"), ranks).alias("ids"))
    return docs.select("doc_id", bpe.token_count(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and the first document of its group of near copies."""
    groups = simhash.near_copies(read(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format conversations, read the examples back and sum up turns and learnt text of each conversation."""
    examples = chat.training_examples(conversations)
    learnt = F.struct("example", chat.loss_text(examples).alias("text"))
    read_back = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"), F.array_sort(F.collect_list(learnt)).alias("learnt"),
        F.sum(F.char_length("text")).alias("formatted_chars"))
    read_back = read_back.select("conv_id", chat.read_turns(F.col("whole")).alias("turns"),
                                 F.array_join("learnt.text", "").alias("learnt"), "formatted_chars")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and read the archives back: kind, payload and reference of each record.

    A revisit's payload is that of the record it refers to, as read.
    """
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    records = written(warc.write_archive(read(spark, tables_dir, "pages")).records().select(*columns), "archived-pages")
    stored = records.where("record_type = 'response'")
    payloads = stored.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(payloads, "refers_to")
    return stored.unionByName(revisits)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document by a model that has not seen the labels of a fifth of them."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.GOOD).cast("int"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    vectors = read(spark, tables_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts and a digest of the exact finds, and all spans."""
    docs = read(spark, tables_dir, "documents")
    found = docs.select("doc_id", personal_data.find_spans(F.col("text"), personal_data.train(docs)).alias("spans"))
    base = F.filter("spans", lambda s: s["base"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    counts = [F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document, how many go because the passage stands earlier, and a digest of the rest."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    kept = repeats.drop_repeated_passages(docs, ("n_words", "n_removed"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document, how many go because they stand elsewhere too, in how many stretches, and a digest of the rest."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    kept = substrings.without_repeats(docs, "left", keep_first=False)
    return kept.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "left.n_removed", "left.n_spans",
                       F.sha2("left.bytes", 256).alias("kept_sha256"))


def target_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of each document by its likeness to the benchmark, and its rank in a draw of a tenth of them."""
    drawn = resampling.resample(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
