"""How the lines of re-delivered files changed from one delivery to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def delivery_chain(sheets: DataFrame) -> DataFrame:
    """Every delivery with its place among those of its file and the delivery before."""
    order = Window.partitionBy("file_path").orderBy("received_at", "sheet_id")
    return sheets.select(
        "sheet_id", "file_path", "received_at",
        F.row_number().over(order).alias("revision"),
        F.lag("sheet_id").over(order).alias("prev_sheet_id"),
        F.lead("sheet_id").over(order).alias("_next_sheet_id"),
    )


def line_changes(body: DataFrame, chain: DataFrame) -> DataFrame:
    """``sheet_id, n_added, n_removed, n_changed`` of deliveries that follow or precede another.

    Only the lines of files with several deliveries are compared.  Joining them to
    their files may move every line, so a line travels as a digest of its cells.
    The versions of one line number are compared with their neighbours in the
    chain; a line that the next delivery lacks counts as removed there.
    """
    digest = F.unhex(F.md5(F.to_json("cells"))).alias("digest")
    several = chain.where(F.col("prev_sheet_id").isNotNull() | F.col("_next_sheet_id").isNotNull())
    lines = body.select("sheet_id", "line_no", digest).join(several, "sheet_id").dropDuplicates(["sheet_id", "line_no"])
    versions = Window.partitionBy("file_path", "line_no").orderBy("revision")
    compared = lines.select(
        "sheet_id", "_next_sheet_id",
        (F.lag("sheet_id").over(versions).eqNullSafe(F.col("prev_sheet_id")) & F.col("prev_sheet_id").isNotNull()).alias("kept"),
        (F.lag("digest").over(versions) != F.col("digest")).alias("differs"),
        (~F.lead("sheet_id").over(versions).eqNullSafe(F.col("_next_sheet_id"))).alias("dropped"),
    )
    events = compared.select(F.inline(F.array(
        F.struct(F.col("sheet_id"), (~F.col("kept")).alias("added"), F.lit(False).alias("removed"),
                 (F.col("kept") & F.col("differs")).alias("changed")),
        F.struct(F.when(F.col("dropped"), F.col("_next_sheet_id")).alias("sheet_id"), F.lit(False).alias("added"),
                 F.lit(True).alias("removed"), F.lit(False).alias("changed")))))
    return events.where(F.col("sheet_id").isNotNull()).groupBy("sheet_id").agg(
        *[F.count_if(F.col(c)).alias(f"n_{c}") for c in ("added", "removed", "changed")])


def sheet_revision_history(sheets: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per delivery: its data lines, and how many were added, removed and changed since the one before."""
    body = lines.where((F.col("line_no") > 0) & (F.size("cells") > 0))
    chain = delivery_chain(sheets)
    sizes = body.groupBy("sheet_id").agg(F.count_distinct("line_no").alias("n_lines"))
    changes = line_changes(body, chain)
    zero = F.lit(0).cast("bigint")
    first = F.col("prev_sheet_id").isNull()
    n_lines = F.coalesce("n_lines", zero)
    return chain.join(sizes, "sheet_id", "left").join(changes, "sheet_id", "left").select(
        "sheet_id", "file_path", "received_at", "revision", "prev_sheet_id", n_lines.alias("n_lines"),
        F.when(first, n_lines).otherwise(F.coalesce("n_added", zero)).alias("n_added"),
        F.coalesce("n_removed", zero).alias("n_removed"),
        F.coalesce("n_changed", zero).alias("n_changed"),
    )
