"""Each operator applied to a whole folder of tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import (html_text, line_dedup, near_duplicates, packing, periodic_runs, prefix_trie,
                            quality_classifier, quality_ratio, sentencepiece_codec, source_mix, url_filter, vector_search,
                            warc)
from fleetpulse.operators.common import bounded_broadcast
from fleetpulse.operators.quantiles import global_positions
from fleetpulse.session import ensure_checkpoint_dir, new_workspace
from fleetpulse.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def held_out(key: Column) -> Column:
    """A third of all keys, never used to learn from labels."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def learning_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, label) of the labelled documents that models may learn from."""
    labels = read(spark, data_dir, "labels").select("doc_id", F.col("quality").cast("int").alias("label"))
    return labels.where(~held_out(F.col("doc_id")))


def classify_quality(spark: SparkSession, data_dir: str, max_per_class: int = 3000) -> DataFrame:
    """Probability-like quality score of every document."""
    docs = read(spark, data_dir, "documents")
    sample = quality_classifier.bounded_sample(docs, learning_labels(spark, data_dir), max_per_class)
    scored = quality_classifier.score(docs, quality_classifier.fit(sample))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts, likelihood ratio and verdict of every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    trusted = learning_labels(spark, data_dir).where("label = 1")
    return quality_ratio.judge(docs, quality_ratio.fit_ratios(docs, trusted)).drop("text")


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's pieces in sequences of at most 4096 tokens."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(read(spark, data_dir, "documents"), tokenizer_file)


def encode_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    decoded = sentencepiece_codec.decode(sentencepiece_codec.encode(docs, model_file), model_file, output="decoded")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids",
                          F.col("decoded").eqNullSafe(F.col("text")).alias("restored"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    judged = url_filter.judge(read(spark, data_dir, "pages"), allow=["com/", "www.example.com/en/"],
                              block=["example.com/en/", "net/es/", "net/fr/"],
                              model=url_filter.fit(url_filter.example_urls(spark)))
    return judged.select("page_id", "host", "path", "rule", "verdict", "unwanted")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives, equal long payloads once, read them back and assemble the captures.

    A page without an id is a capture like any other."""
    folder = new_workspace(spark, "archives") + "/warc"
    pages = warc.mark_revisits(read(spark, data_dir, "pages").select("page_id", "url", F.col("html").alias("payload")), "page_id")
    # Pages that repeat an id with other content are captures of their own.
    name = lambda page: F.concat_ws("-", F.coalesce(page.cast("string"), F.lit("none")), F.col("digest"))
    revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))
    warc.write(pages.withColumns({"capture_id": name(F.col("page_id")), "refers_to": F.when(revisit, name(F.col("original")))}), folder)
    page = lambda c: F.nullif(F.regexp_extract(c, r"<urn:capture:(-?\d+)-", 1), F.lit("")).cast("long")
    return warc.assemble(warc.read(spark, folder)).select(
        page(F.col("capture_id")).alias("page_id"), "capture.payload_bytes", "capture.payload_digest", "capture.record_type",
        page(F.col("capture.refers_to")).alias("refers_to"), F.col("capture.uri").alias("url"),
        F.col("request.record_id").isNotNull().alias("has_request"), F.col("metadata.record_id").isNotNull().alias("has_metadata"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = html_text.extract(read(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best rows for every fiftieth vector."""
    return vector_search.top_k(read(spark, data_dir, "embeddings"), F.col("id") % 50 == 0)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of shingles and group of near duplicates."""
    return near_duplicates.group(read(spark, data_dir, "documents"))


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one of the corpus."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeats(docs)


def report_runs(docs: DataFrame) -> DataFrame:
    """Of each document: how many periodic runs it has, the longest of them, and digests of all runs and of the collapsed text."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    first = F.array_sort("runs", lambda a, b: F.when(a["length"] != b["length"], F.signum(b["length"] - a["length"])).otherwise(
        F.when(a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(F.signum(a["period"] - b["period"]))).cast("int"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("x", F.get(first, F.lit(0))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "x.start", "x.length", "x.period",
        F.floor(1000 * F.col("x.length") / F.col("x.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def report_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every node of the conversations' prefix tree and a digest of the conversations that end there."""
    tree, ends = prefix_trie.build(turns, conversations)
    ids = ends.select("node", "conv", F.floor(F.col("conv") / 65536).alias("part"))  # long lists are put together from ordered parts
    parts = ids.groupBy("node", "part").agg(F.array_join(F.array_sort(F.collect_list("conv")), ",").alias("ids"))
    lists = parts.groupBy("node").agg(F.array_sort(F.collect_list(F.struct("part", "ids"))).alias("parts"))
    text = F.coalesce(F.array_join(F.transform("parts", lambda p: p["ids"]), ","), F.lit(""))
    return tree.join(lists, "node", "left").select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent_conv").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.sha2(text.cast("binary"), 256).alias("ends_sha256"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix as large as the corpus takes of every document, if the sources, in order
    of name, have the weights 1, 2, 3, 1, 2, 3 and so on, and no text comes more than three times."""
    ensure_checkpoint_dir(spark)
    docs = read(spark, data_dir, "documents").select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(quality_ratio.WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    sources = docs.groupBy("source").agg(F.sum("size").alias("size"))
    ranked = global_positions(sources, [F.col("source").asc_nulls_last()]).select("source", "size", (F.col("_pos") % 3 + 1).alias("weight")).checkpoint()
    targets = source_mix.shared_targets(ranked, float(ranked.agg(F.sum("size")).first()[0] or 0))
    named = targets.select(F.struct("source").alias("group"), F.col("size").alias("source_size"), "target")
    mixed = source_mix.mix(docs, targets).withColumn("group", F.struct("source"))
    return mixed.join(bounded_broadcast(named, 100_000), "group").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
