"""Mixing sources to target weights.

Every source should contribute a target number of words, which asks for a
fractional number of copies of each of its documents. Whole copies are taken
outright; the fractions are rounded by pivotal duels: two documents shift words
between their fractions, in a random direction that keeps both expectations,
until one of them is 0 or 1. The words of a source then miss its target by less
than one document, where independent draws would miss it by many.

The duels run in chunks. What is left open in each chunk meets in the chunks of
the next level, up to one per source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.common import carried, word_count
from tillsight.workspace import cut_lineage

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
CHUNK = 128

# One step of a chunk's fold. a is the open document so far, b the next one; each has
# its size, its id and the probability p of one more copy. gain and loss are the words
# that a can take from b, or b from a, before either probability reaches 0 or 1.
DUEL = """
aggregate(
  units,
  named_struct('chosen', cast(array() as array<bigint>), 'a', cast(null as struct<size: bigint, id: bigint, p: double>)),
  (acc, b) -> if(acc.a is null, named_struct('chosen', acc.chosen, 'a', b), transform(array(named_struct(
      'chosen', acc.chosen, 'a', acc.a, 'b', b,
      'gain', least(acc.a.size * (1 - acc.a.p), b.size * b.p),
      'loss', least(acc.a.size * acc.a.p, b.size * (1 - b.p)),
      'draw', (xxhash64({seed}, acc.a.id, b.id) & 9007199254740991) / 9007199254740992D)),
    d -> case
      when d.draw * greatest(d.gain + d.loss, 1e-300D) < d.loss then
        if(d.a.size * (1 - d.a.p) <= d.b.size * d.b.p,
          named_struct('chosen', concat(d.chosen, array(d.a.id)), 'a', named_struct('size', d.b.size, 'id', d.b.id, 'p', d.b.p - d.gain / d.b.size)),
          named_struct('chosen', d.chosen, 'a', named_struct('size', d.a.size, 'id', d.a.id, 'p', d.a.p + d.gain / d.a.size)))
      else
        if(d.a.size * d.a.p <= d.b.size * (1 - d.b.p),
          named_struct('chosen', d.chosen, 'a', named_struct('size', d.b.size, 'id', d.b.id, 'p', d.b.p + d.loss / d.b.size)),
          named_struct('chosen', concat(d.chosen, array(d.b.id)), 'a', named_struct('size', d.a.size, 'id', d.a.id, 'p', d.a.p - d.loss / d.a.size)))
      end)[0]))
"""


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words each source should contribute: source, source_size, target.

    Sources in code point order, null last, weigh 1, 2, 3, repeating, and share
    the total of all sizes. A target stops at three times its source's size and
    the excess goes to the others by weight. Filling the sources in ascending
    order of size by weight finds those that stop in one pass.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (rank - 1) % len(WEIGHTS) + 1))
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy(F.lit(0))
    most = F.col("source_size") * MAX_COPIES
    earlier = F.coalesce(F.sum(most).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = weighed.select(
        "*",
        most.alias("most"),
        ((F.sum("source_size").over(whole) - earlier) / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))).alias("rate"),
    )
    stops = F.col("most") <= F.col("rate") * F.col("weight")
    rate = F.max(F.when(~stops, F.col("rate"))).over(whole)  # falls from the first source that does not stop
    return left.select("source", "source_size", F.when(stops, F.col("most")).otherwise(rate * F.col("weight")).cast("double").alias("target"))


def _round_fractions(open_units: DataFrame, seed: int) -> DataFrame:
    """Ids of the documents that get one more copy. ``open_units`` has source, id, size
    above 0 and a probability p between 0 and 1."""
    parts = open_units.groupBy("source").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"))
    units = open_units.join(parts.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).select(
        "source", F.pmod(F.xxhash64("id", F.lit(seed)), "chunks").alias("chunk"), F.struct((-F.col("size")).alias("_"), "size", "id", "p").alias("unit")
    )
    chunks, chosen = parts.agg(F.max("chunks")).first()[0] or 0, []
    while chunks:
        folded = cut_lineage(
            units.groupBy("source", "chunk")
            .agg(F.transform(F.array_sort(F.collect_list("unit")), lambda u: F.struct(u["size"].alias("size"), u["id"].alias("id"), u["p"].alias("p"))).alias("units"))
            .select("source", "chunk", F.expr(DUEL.format(seed=seed)).alias("duels"))
        )
        chosen.append(folded.select(F.explode("duels.chosen").alias("id")))
        rest = folded.select("source", F.floor(F.col("chunk") / CHUNK).alias("chunk"), "duels.a.*")
        if chunks == 1:
            draw = F.xxhash64(F.lit(seed), "id").bitwiseAND(F.lit(2**53 - 1)) / F.lit(2.0**53)
            chosen.append(rest.where(draw < F.col("p")).select("id"))
            break
        units = rest.select("source", "chunk", F.struct((-F.col("size")).alias("_"), "size", "id", "p").alias("unit"))
        chunks = -(-chunks // CHUNK)
    out = open_units.select("id").limit(0)
    for ids in chosen:
        out = out.unionByName(ids)
    return out


def mix_sources(docs: DataFrame, seed: int = 17) -> DataFrame:
    """Number of copies of every document that brings each source near its target.

    Returns doc_id, size (words), source_size, target, copies (0 to 3) and taken
    (size times copies). The draws depend on the seed and the ids alone, so a
    rerun takes the same copies. Null and blank texts have size 0 and get the
    whole part of their share. A null source is a source of its own. Rows that
    repeat a doc_id are rounded together. An empty table gives an empty result.
    """
    sizes = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = cut_lineage(source_targets(sizes)).withColumnRenamed("source", "_source")
    shares = sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    shares = shares.withColumn("share", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    part = F.col("share") - F.floor("share")
    fractions = shares.where((F.col("size") > 0) & (part > 0)).select("source", F.col("doc_id").alias("id"), "size", part.alias("p"))
    more = _round_fractions(fractions, seed).distinct().withColumn("more", F.lit(1))
    copies = (F.floor("share") + F.when(F.col("size") > 0, F.coalesce("more", F.lit(0))).otherwise(0)).cast("int")
    return (
        shares.join(more, F.col("doc_id").eqNullSafe(F.col("id")), "left")
        .withColumn("copies", copies)
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).cast("long").alias("taken"))
    )


def take_mix(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The rows of ``docs`` as often as :func:`mix_sources` takes them, with all columns."""
    copies = mix_sources(docs, seed).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    copies = copies.select(F.col("doc_id").alias("_id"), F.explode(F.sequence(F.lit(1), "copies")).alias("_copy"))
    return carried(docs).join(copies, F.col("_doc").eqNullSafe(F.col("_id"))).select("_row.*")
