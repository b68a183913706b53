"""Named queries over the corpus tables: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.decontaminate import find_leaks
from pricelens.llm.importance import resample
from pricelens.llm.licenses import scan_licenses
from pricelens.llm.negatives import hard_negatives as mine_negatives
from pricelens.llm.pages import extract_text
from pricelens.llm.pieces import decode_pieces, encode_pieces, load_model
from pricelens.llm.quality import judge_quality
from pricelens.llm.repeats import BYTES, WORDS, remove_repeats
from pricelens.llm.secrets import BASE_KINDS, listed, scan_secrets, with_secrets
from pricelens.llm.sharding import shard_documents
from pricelens.llm.similarity import near_duplicates
from pricelens.llm.tables import read_table
from pricelens.llm.toxicity import learn_grammar, score_toxicity


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lost_percent",
    )


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and places by pattern, and how many look live."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    placed = with_secrets(docs, scan_secrets(docs))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return placed.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: ~s["widely_copied"])).cast("long").alias("n_live"),
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, equal texts together."""
    sharded = shard_documents(read_table(spark, tables_dir, "documents"), 8)
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = score_toxicity(docs, learn_grammar(docs, labels))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, exactly or with a few edits."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences and licence notices in documents."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to exactly its text."""
    model = load_model()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = decode_pieces(encode_pieces(docs, model), model, text="decoded")
    return decoded.select(
        "doc_id",
        F.size("piece_ids").alias("n_pieces"),
        "piece_ids",
        F.col("decoded").eqNullSafe(F.col("text")).alias("exact"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every text without the 50-byte strings of earlier documents."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"), BYTES)
    return cut.select(
        "doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every text without the 50-word passages of earlier documents."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"), WORDS)
    return cut.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def target_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of every document for the benchmark's distribution, and the twentieth that is drawn by it."""
    scored = resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return scored.select("doc_id", "n_features", "weight", "score", "rank")


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector.  One label in seven is moved on by one, as label noise."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_negatives(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, moved)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(read_table(spark, tables_dir, "pages"))
