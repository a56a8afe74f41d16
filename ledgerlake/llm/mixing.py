"""Mixing sources to target weights by capped water-filling.

Every source gets its share of all words by weight, but none is repeated more
often than allowed.  What capped sources cannot take rises the level for the
others, until no source is above its cap.  Documents are then taken whole, as
often as the target holds the source, and once more in a seeded random order
until the target is met; the last of these is taken in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.tables import stored
from ledgerlake.operators.ordering import store_in_order, with_position
from ledgerlake.session import new_run_root

WORD = r"[^\x20\x09-\x0D]+"
# A source's documents are dealt into so many parts, to add them up in order.
PARTS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row (``source``,
    ``source_size``) for each source.

    Sources take the ``weights`` in turn, in code-point order with null last.  Targets
    add up to all words, and none exceeds ``most`` times its source."""
    order = [F.col("source").isNull(), F.col("source")]
    placed = with_position(store_in_order(sizes, order, new_run_root(sizes.sparkSession, "rows")), order)
    weight = F.get(F.array(*map(F.lit, weights)), ((F.col("position") - 1) % len(weights)).cast("int"))
    sources = stored(placed.select("source", "source_size", weight.alias("weight")))
    size, cap = F.col("source_size"), F.col("source_size") * most
    total, open_weight = sources.agg(F.sum(size), F.sum("weight")).first()
    level, capped = (total or 0) / (open_weight or 1), 0
    while True:
        above = F.col("weight") * level > cap
        taken, weight_left, now = sources.agg(
            F.sum(F.when(above, cap)), F.sum(F.when(~above, F.col("weight"))), F.count_if(above)
        ).first()
        if now <= capped or not weight_left:
            break
        level, capped = (total - taken) / weight_left, now
    target = F.least(F.col("weight") * F.lit(float(level)), cap.cast("double"))
    return sources.select("source", "source_size", target.alias("target"))


def mix(
    docs: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    most: int = 3,
    seed: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """What the mix takes of each document: ``size`` and ``source_size`` in words, the
    source's ``target``, ``taken`` words, and so many ``whole`` repetitions; the other
    ``part`` words are the document's first.

    A null text has no words and a null source is a source of its own.  Repeated rows
    are mixed one by one, an empty table gives no rows, and other columns are not read.
    Each source's words add up to its target, rounded.  Equal seeds give equal mixes.
    """
    draw = F.xxhash64(F.col(id_col), F.lit(seed))
    sized = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            draw.alias("draw"),
            F.pmod(draw, F.lit(PARTS)).alias("part"),
        )
    )
    parts = stored(sized.groupBy("source", "part").agg(F.sum("size").alias("part_size")))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round("target").cast("long") - F.col("whole") * F.col("source_size")
    targets = targets.withColumn("whole", whole.cast("long")).withColumn("rest", rest)
    parts = _beside(parts, targets, "source")
    parts = parts.withColumn("rest", F.col("rest") - _before("part_size", ["source"], ["part"]))
    rows = _beside(sized, parts, "source", "part")
    left = F.col("rest") - _before("size", ["source", "part"], ["draw", "id", "size"])
    rows = rows.withColumn("more", F.greatest(F.lit(0), F.least("size", left)))
    return rows.select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        (F.col("whole") * F.col("size") + F.col("more")).alias("taken"),
        (F.col("whole") + F.when((F.col("more") == F.col("size")) & (F.col("size") > 0), 1).otherwise(0)).alias("whole"),
        F.when(F.col("more") < F.col("size"), F.col("more")).otherwise(0).alias("part"),
    )


def _beside(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with the columns of ``other``, whose keys may be null too."""
    other = other.withColumnsRenamed({k: f"other_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"other_{k}")) for k in keys]
    return rows.join(other, same).drop(*[f"other_{k}" for k in keys])


def _before(size: str, group: list[str], order: list[str]) -> Column:
    """The sum of ``size`` over the earlier rows of a group."""
    earlier = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(size).over(earlier), F.lit(0))


def repeated_texts(docs: DataFrame, taken: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mixed corpus: each document as often as ``taken``, the result of
    :func:`mix`, says, and once more with its first ``part`` words only.  Identifiers
    must be unique."""
    plan = taken.where("taken > 0").select(id_col, F.col("whole").alias("_whole"), F.col("part").alias("_part"))
    copies = F.concat(F.array_repeat(F.lit(0).cast("long"), F.col("_whole").cast("int")),
                      F.when(F.col("_part") > 0, F.array("_part")).otherwise(F.array()))
    rows = docs.join(plan, id_col).withColumn("_words", F.explode(copies))
    # Each word with the space before it, so that a part is a prefix of its text.
    pieces = F.regexp_extract_all(text_col, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    first = F.array_join(F.slice(pieces, F.lit(1), F.col("_words").cast("int")), "")
    return rows.withColumn(text_col, F.when(F.col("_words") > 0, first).otherwise(F.col(text_col))).select(*docs.columns)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all documents takes of each, with sources weighing 1, 2 and 3 in turn."""
    return mix(spark.read.parquet(f"{tables_dir}/documents.parquet"))
