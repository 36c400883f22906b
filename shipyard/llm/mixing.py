"""Mix sources to target weights with a low-discrepancy schedule.

Each source is a shuffled stream of its documents, repeated up to ``max_repeats`` times.  Slot t
of the mix takes the golden-ratio point frac(t * phi) and maps it through the cumulative targets
to a source; a source that no point meets gets one slot in the place that its share has.  The r-th slot
of a source takes the r-th block of its stream.  Blocks have equal numbers of words, so the
schedule decides how much of each source is taken, and every stretch of the mix is close to the targets.
A source with few slots would miss its target by much, so its blocks are cut to add up to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipyard.llm.running import with_running_total
from shipyard.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = (5**0.5 - 1) / 2
#: Words of a block on average, and the least number of slots that a small corpus is cut into.
BLOCK_WORDS = 512
LEAST_SLOTS = 20_000
#: Slots from which on a source takes whole blocks; the points miss its share by a few slots at most.
MANY_SLOTS = 200
#: Cells by which points find their source, and slots that are ranked together.
CELLS = 4096
RUN = 1 << 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, max_repeats: int = 3) -> DataFrame:
    """One row per source: its size, weight and target, from rows of (source, size).

    Sources in code-point order, null last, weigh 1, 2, 3, repeating.  A target is the
    source's weighted share of all words but at most ``max_repeats`` times its size; what is cut
    off is shared out again by weight.  That is least(cap, level * weight) for one common
    level, the largest value that any number of capped sources gives.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sizes.withColumns({"source_no": rank, "weight": rank % 3 + 1, "cap": F.col("source_size") * max_repeats})
    whole = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), zero)) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), zero)
    )
    levelled = ranked.withColumn("level", level).withColumn("level", F.max("level").over(whole))
    return levelled.select(
        "source", "source_no", "source_size", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target")
    )


def _schedule(targets: DataFrame, slots: int) -> tuple[DataFrame, DataFrame]:
    """(source_no, block, slot): which source each slot takes, and how many it took before; and (source_no, blocks)."""
    spark = targets.sparkSession
    upto = F.sum("target").over(Window.orderBy("source_no"))
    total = F.sum("target").over(Window.partitionBy())
    bounds = targets.select("source_no", ((upto - F.col("target")) / total).alias("lo"), (upto / total).alias("hi"))
    last = F.col("hi") >= 1 - 1e-12
    bounds = bounds.where("hi > lo").withColumn("hi", F.when(last, F.lit(2.0)).otherwise(F.col("hi")))
    cells = bounds.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("lo") * CELLS), F.least(F.floor(F.col("hi") * CELLS), F.lit(CELLS - 1).cast("long")))))
    # The high and low parts of t are scaled apart, so that the fraction keeps its digits.
    high, low = F.floor(F.col("id") / RUN), F.col("id") % RUN
    x = high * ((RUN * GOLDEN) % 1.0) + low * GOLDEN
    points = spark.range(slots).select(F.col("id").alias("slot"), (x - F.floor(x)).alias("x"), high.alias("run"))
    taken = points.withColumn("cell", F.floor(F.col("x") * CELLS)).join(cells, "cell").where("x >= lo and x < hi")
    runs = staged(taken.groupBy("source_no", "run").count(), "slot-runs")
    met = runs.groupBy("source_no").agg(F.sum("count").alias("blocks"))
    missed = bounds.join(met, "source_no", "left_anti").select(
        "source_no", F.lit(0).cast("long").alias("block"), F.floor(F.col("lo") * slots).alias("slot"))
    earlier = Window.partitionBy("source_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("source_no", "run", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("earlier"))
    inside = F.row_number().over(Window.partitionBy("source_no", "run").orderBy("slot")) - 1
    dealt = taken.join(runs, ["source_no", "run"]).select("source_no", (F.col("earlier") + inside).alias("block"), "slot")
    return dealt.unionByName(missed), met.unionByName(missed.select("source_no", F.lit(1).cast("long").alias("blocks")))


def mixed_pieces(sized: DataFrame, order: list[Column], seed: int = 0, max_repeats: int = 3,
                 block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The streams of all rows, and the pieces of them that the mix takes.

    ``sized`` has ``source`` and ``size`` (words).  The first result is ``sized`` with source_no,
    source_size, target and ``start``, the row's place in its source's stream; the second
    has (source_no, start, slot, words): rows of size 0 are in no piece.  A table without words
    gives no pieces.
    """
    targets = source_targets(sized, max_repeats)
    total = sized.agg(F.sum("size")).first()[0] or 0
    block = max(1, min(block_words, total // LEAST_SLOTS))
    schedule, blocks = _schedule(targets, -(-total // block))
    most = F.col("source_size") * max_repeats
    whole = F.when(F.col("blocks") >= MANY_SLOTS, F.least(F.col("blocks") * block, most)).otherwise(F.round("target").cast("long"))
    # The first ``longer`` blocks of a source have a word more than the others, which have ``even`` words.
    cuts = targets.join(blocks, "source_no", "left").withColumn("whole", F.coalesce(whole, F.lit(0))).withColumns(
        {"even": F.expr("whole div blocks"), "longer": F.col("whole") % F.col("blocks")})
    known = targets.withColumnRenamed("source", "__source")
    rows = sized.join(known, sized["source"].eqNullSafe(known["__source"])).drop("__source")
    placed = with_running_total(rows, "start", F.col("size"), [F.lit(seed), *order], ["source_no"])
    cuts = cuts.where("whole > 0").select("source_no", "whole", "even", "longer")
    passes = placed.where("size > 0").select("source_no", "source_size", "start", "size").join(cuts, "source_no")
    last_pass = F.ceil(F.col("whole") / F.col("source_size")).cast("int") - 1
    passes = passes.withColumn("pass", F.explode(F.sequence(F.lit(0), last_pass)))
    begin = F.col("start") + F.col("pass") * F.col("source_size")
    spans = passes.withColumn("lo", begin).where("lo < whole").withColumn("hi", F.least(F.col("lo") + F.col("size"), "whole"))
    block_of = "if({0} < longer * (even + 1), {0} div (even + 1), longer + ({0} - longer * (even + 1)) div greatest(even, 1))"
    pieces = spans.withColumn("block", F.explode(F.sequence(F.expr(block_of.format("lo")), F.expr(block_of.format("(hi - 1)")))))
    first = F.col("block") * F.col("even") + F.least("block", "longer")
    last = first + F.col("even") + (F.col("block") < F.col("longer")).cast("long")
    pieces = pieces.select("source_no", "start", "block", (F.least("hi", last) - F.greatest("lo", first)).alias("words"))
    return placed, pieces.join(schedule, ["source_no", "block"])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted, and where in the mix they begin."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash"))
    sized = staged(sized, "sizes")  # the texts are read once
    return mixed_words(sized, [F.col("doc_id"), F.col("text_hash")]).select("doc_id", "size", "source_size", "target", "taken", "source", "first_slot")


def mixed_words(sized: DataFrame, order: list[Column], seed: int = 0) -> DataFrame:
    """``sized`` with source_size, target, ``taken`` (the words that the mix takes of each row) and the ``first_slot`` they fill."""
    placed, pieces = mixed_pieces(sized, order, seed)
    taken = pieces.groupBy("source_no", "start").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot")).withColumn("nonempty", F.lit(True))
    return (
        placed.withColumn("nonempty", F.col("size") > 0)
        .join(taken, ["source_no", "start", "nonempty"], "left")
        .withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))
        .drop("nonempty", "start", "source_no")
    )
