"""The corpus operators applied to whole tables; every function takes a session and a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm import bpe, centroids, decontamination, language, lexical, line_rules, ngram_join, quality, secret_scan, sharding, topk, warc
from cohortspark.session import scratch_folder


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return ngram_join.ngram_jaccard_components(spark.read.parquet(f"{data_dir}/documents.parquet"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of the secrets in every document; counts and digest are of the open ones."""
    found = secret_scan.scan_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in secret_scan.KINDS),
        F.sha2(secret_scan.spans_text(F.col("base")), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("spans")).alias("spans"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, equal texts together."""
    shards = sharding.shard_by_size(spark.read.parquet(f"{data_dir}/documents.parquet"), shards=24)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    index = warc.write_archives(pages, scratch_folder(spark, "warc"))
    return warc.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, and digests of the token ids and of the decoded text, of every document."""
    coded = bpe.encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), bpe.default_vocabulary())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    measured = quality.measure(docs.where(~held_out).select("doc_id", "text"))
    labelled = measured.join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
    scores = quality.score_documents(docs, quality.fit_ranking(labelled.select("features", "quality")))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.CUT).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one by integer inner product."""
    return topk.exact_top_k(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "id % 50 = 0", k=5, scale=256)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with that item."""
    return decontamination.find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the languages outside the held-out quarter."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = language.predict_languages(docs, language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty clusters of the embeddings after five rounds, with each vector's distance and the inertia."""
    found = centroids.cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, and whether it passes the quality rules."""
    return line_rules.clean_lines(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("clean_text")


def item_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    index = lexical.build_index(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return lexical.search(index, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
