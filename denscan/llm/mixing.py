"""Mix sources so that each gives its target share of all words.

Every source's documents are laid end to end and cut into blocks of equally
many words.  Each output shard draws from a multinomial distribution how many
of its slots go to which source.  A source's slots are numbered over all
shards; each number leads through a pseudorandom permutation to a block, and
a new permutation starts when all blocks are used.  Slots and blocks then
join by the block's number.

A draw can miss a target, so the slots that a source has drawn beyond its
quota are handed to sources that lack some.  Everything runs as DataFrame
operations; no source, however large, is handled by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from denscan.llm.running import running_start
from denscan.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Rounds of the permutation; each may swap a number with its partner.
ROUNDS = 12
#: Equal parts of the range of a draw, to look up its source by.
CELLS = 1024


def word_count(text: Column) -> Column:
    """Runs without ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """``source``, its ``number``, ``source_size`` and ``target`` in words.

    Sources by code point, null last, take the ``weights`` in turn and share
    the words of all.  A target ends at ``most`` times the source's size, and
    what is over goes to the others by weight.  Works on one row a source.
    """
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("number", F.row_number().over(in_order) - 1).withColumn(
        "weight", F.element_at(cycle, (F.col("number") % len(weights) + 1).cast("int"))
    )
    limit = F.col("source_size") * F.lit(float(most))
    # By the words a unit of weight may take: up to some source all are full, and the rest share what is left.
    fullest = Window.orderBy(limit / F.col("weight"), "number")
    before, after = fullest.rowsBetween(Window.unboundedPreceding, -1), fullest.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    shared = sources.withColumn("level", level).withColumn("full", limit / F.col("weight") < F.col("level"))
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(Window.partitionBy())
    target = F.least(limit, F.col("weight") * F.coalesce(common, F.lit(0.0)))
    return shared.select("source", "number", "source_size", target.alias("target"))


def permuted(place: Column, size: Column, *salt: Column) -> Column:
    """A pseudorandom permutation of 0 .. size - 1, a new one for each salt.

    In every round a number and its partner, mirrored at a random point,
    either swap or stay, as a hash of the larger of the two says.
    """

    def swap_or_stay(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.xxhash64(turn, *salt) - x, size)
        swap = F.xxhash64(F.greatest(x, partner), turn, *salt) % 2 != 0
        return F.when(swap, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), place, swap_or_stay)


def draw_slots(sources: DataFrame, block: int, shard_slots: int, seed: int) -> DataFrame:
    """The slots of all shards: ``shard``, ``number`` of the source and its ``slot`` from 0.

    ``sources`` has ``number`` and ``slots``, the quota of each source.
    """
    spark = sources.sparkSession
    total = sources.agg(F.sum("slots")).first()[0] or 0
    upto = F.sum("slots").over(Window.orderBy("number"))
    ranges = sources.select("number", ((upto - F.col("slots")) / total).alias("low"), (upto / total).alias("high"))
    cells = ranges.where("high > low").withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS)))
    )
    uniform = F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) / F.lit(2.0**53)
    draws = spark.range(total).select(F.floor(F.col("id") / shard_slots).alias("shard"), uniform.alias("u"))
    drawn = (
        draws.withColumn("cell", F.floor(F.col("u") * CELLS))
        .join(cells, "cell")
        .where("u >= low and u < high")
        .groupBy("shard", "number")
        .agg(F.count("*").alias("drawn"))
    )
    starts = running_start(materialize(drawn, "draws"), ["number"], ["shard"], F.col("drawn"), "start")
    quotas = sources.select("number", "slots")
    kept = F.greatest(F.least(F.col("slots") - F.col("start"), F.col("drawn")), F.lit(0))
    counts = materialize(starts.join(quotas, "number").withColumn("kept", kept), "source_counts")

    def units(rows: DataFrame, many: str) -> DataFrame:
        """One row for each of ``many``, numbered over all rows."""
        every = running_start(rows.where(F.col(many) > 0).withColumn("all", F.lit(0)), ["all"], ["number", "shard"], F.col(many), "first")
        each = every.select("number", "shard", "first", F.explode(F.sequence(F.lit(0).cast("long"), F.col(many) - 1)).alias("i"))
        return each.select("number", "shard", "i", (F.col("first") + F.col("i")).alias("unit"))

    over = units(counts.withColumn("over", F.col("drawn") - F.col("kept")), "over").select("shard", "unit")
    had = counts.groupBy("number").agg(F.sum("kept").alias("had"))
    short = quotas.join(had, "number", "left").withColumn("had", F.coalesce("had", F.lit(0)))
    short = short.withColumns({"short": F.col("slots") - F.col("had"), "shard": F.lit(0)})
    moved = over.join(units(short, "short").drop("shard"), "unit").join(short.select("number", "had"), "number")
    own = counts.where("kept > 0").select(
        "shard", "number", F.explode(F.sequence("start", F.col("start") + F.col("kept") - 1)).alias("slot")
    )
    return own.unionByName(moved.select("shard", "number", (F.col("had") + F.col("i")).alias("slot")))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3.0,
    block: int = 128,
    shard_slots: int = 4096,
    seed: int = 1,
    key: str = "doc_id",
) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs`` (``key``, source, text), and every document's size.

    The mix has a row for each run of words it takes from a document:
    ``shard``, ``number`` and ``slot`` of its place, ``pass`` (how often the
    source was used up before), ``key``, ``first_word`` and ``words``.  A
    source gives its target to the word and no document more than ``most``
    times its words.  The second table has ``key``, ``source``, ``size``,
    ``number``, ``source_size`` and ``target``.  Documents without words have
    size 0 and are never taken; a null source is a source like any other.
    """
    sizes = materialize(docs.select(F.col(key), "source", word_count(F.col("text")).alias("size")), "sizes")
    words = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    targets = source_targets(sizes, weights, most).withColumns({"quota": words, "passes": passes})
    in_pass = F.ceil(F.col("source_size") / block)
    rest = F.col("quota") - F.col("passes") * F.col("source_size")
    targets = targets.withColumns({"in_pass": in_pass, "rest": rest})
    sources = materialize(
        targets.withColumn("slots", F.col("passes") * F.col("in_pass") + F.ceil(F.col("rest") / block)), "sources"
    )
    known = sizes.join(sources.select("source", "number", "source_size", "target"), sizes["source"].eqNullSafe(sources["source"])).drop(sources["source"])

    laid = running_start(known.where("size > 0"), ["number"], [key, "size"], F.col("size"), "start")
    first, last = F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block)
    pieces = laid.select(key, "number", "start", "size", F.explode(F.sequence(first, last)).alias("block"))
    slots = draw_slots(sources, block, shard_slots, seed).join(
        sources.select("number", "source_size", "in_pass", "passes", "rest"), "number"
    )
    place, whole = F.col("slot") % F.col("in_pass"), F.floor(F.col("source_size") / block)
    slots = slots.withColumn("pass", F.floor(F.col("slot") / F.col("in_pass"))).select(
        "shard",
        "number",
        "slot",
        "pass",
        F.when(place < whole, permuted(place, whole, F.lit(seed), F.col("number"), F.col("pass"))).otherwise(place).alias("block"),
        # The last slot of an unfinished pass takes only the words that are still missing.
        F.when(F.col("pass") == F.col("passes"), F.least(F.lit(block), F.col("rest") - place * block)).otherwise(block).alias("takes"),
    )
    begin = F.greatest(F.col("start"), F.col("block") * block)
    end = F.least(F.col("start") + F.col("size"), F.col("block") * block + F.col("takes"))
    mix = slots.join(pieces, ["number", "block"]).where(end > begin).select(
        "shard", "number", "slot", "pass", key, (begin - F.col("start")).alias("first_word"), (end - begin).alias("words")
    )
    return mix, known


def mixed_texts(docs: DataFrame, mix: DataFrame, key: str = "doc_id") -> DataFrame:
    """What the mix takes of ``docs``, as documents: one row for each run of words without a gap.

    Neighbouring runs of one pass are joined; words that are apart in a
    document never become one text.  ``text`` has the taken words with the
    white space after them, and is unchanged where all of it is taken;
    ``n_chars``, if there, is its length.  Documents that the mix doesn't
    take are left out.
    """
    in_order = Window.partitionBy(key, "pass").orderBy("first_word")
    before = F.sum("words").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # Words left out before a run: the same for all runs that follow each other without a gap.
    apart = mix.withColumn("_skipped", F.col("first_word") - F.coalesce(before, F.lit(0)))
    runs = apart.groupBy(key, "pass", "_skipped").agg(F.min("first_word").alias("first_word"), F.sum("words").alias("words"))
    taken = runs.groupBy(key).agg(F.collect_list(F.struct("first_word", "words")).alias("_runs"))
    words = F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), 0)

    def cut(every: Column) -> Column:
        def text_of(run: Column) -> Column:
            part = F.array_join(F.slice(every, run["first_word"] + 1, run["words"]), "")
            return F.when(run["words"] == F.size(every), F.col("text")).otherwise(part)

        return F.transform("_runs", text_of)

    texts = F.flatten(F.transform(F.array(words), cut))  # finds the words once, not for each run
    rows = docs.join(taken, key).withColumn("_text", F.explode(texts)).withColumn("text", F.col("_text"))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*docs.columns)
