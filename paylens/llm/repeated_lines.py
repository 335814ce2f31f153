"""Lines that recur across documents, by a tree of line templates.

Lines are parsed to a fixed depth: number of words, then the first LEAD words, where words with a digit count as
variable. Lines of a leaf that differ elsewhere are grouped by further stretches of words that they have in common, so
that a leaf can hold many templates. Each group gives one: at each position the word that most of its lines have, or
a variable field. A line that fits a template of its groups belongs to it; any other line stands for itself. Of every template that occurs in several documents, the lines stay in
the document with the smallest id and are dropped from the others.

A copy or an edited version of a document would lose all it has that way. So a document keeps the lines it shares
with one earlier document if they are most of both; such pairs are for near-duplicate detection.

Only hashes of lines and words are shuffled, and all counts are aggregated before the shuffle, so a line
that millions of documents share is no heavier than others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.llm import tokens
from paylens.llm.selection import split_by_ids
from paylens.operators.common import materialize, materialize_only

LEAD = 3
FEWEST_WORDS = 5  # Shorter lines recur by chance.
SAME = 0.6  # Share of a group's lines that a word needs at its position to be part of the template.
FEWEST_LINES = 3  # Different lines that make a template; fewer may just resemble each other.
VERSION_SHARE = 0.5  # Share of the words of both documents that common lines have in a version,
VERSION_LINES, FEW_LINES_SHARE = 3, 0.8  # and the share if there are fewer of them, as a notice may be most of a short text.
TOGETHER = 5_000  # Lines of a group that one task handles at once.
SENT = 8_000_000  # Hashes of dropped lines (8 bytes each) that are sent to all executors, so that texts stay where they are.
PER_PART = 32  # Of these hashes, those that a document's lines are compared with.
CONSTANT = 0.7  # Share of a template's positions that must not be variable.

LINES = T.ArrayType(T.StructType([
    T.StructField("number", T.IntegerType()), T.StructField("leaf", T.LongType()), T.StructField("line", T.LongType()),
    T.StructField("words", T.ArrayType(T.ShortType()))]))


def _parse_part(texts: pa.Array) -> pa.Array:
    """For every text its lines of at least FEWEST_WORDS words: number, leaf, hash, and a short hash per word."""
    split = pc.split_pattern(texts.cast(pa.large_string()).fill_null(""), "\n")
    lines, first = split.flatten(), np.append(0, np.cumsum(np.asarray(pc.list_value_length(split))))
    hashes, at = tokens.word_hashes(lines, mask_numbers=True)
    sizes = np.diff(at)
    chosen = np.flatnonzero(sizes >= FEWEST_WORDS)
    begin, sizes = at[chosen], sizes[chosen]
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    words = hashes[place + np.repeat(begin, sizes)]
    edges = np.append(0, np.cumsum(sizes))
    spread = tokens.mix(words + tokens.mix(place.astype(np.uint64)))
    whole = np.add.reduceat(spread, edges[:-1]) if len(chosen) else spread
    leaf = sizes.astype(np.uint64)
    for k in range(LEAD):
        leaf = tokens.mix(leaf * np.uint64(31) + hashes[begin + k])
    of_text = np.searchsorted(first, chosen, side="right") - 1
    values = pa.StructArray.from_arrays(
        [pa.array((chosen - first[of_text]).astype(np.int32)), pa.array(leaf.view(np.int64)),
         pa.array(tokens.mix(whole).view(np.int64)),
         pa.ListArray.from_arrays(edges.astype(np.int32), pa.array((words >> np.uint64(48)).astype(np.uint16).view(np.int16)))],
        ["number", "leaf", "line", "words"])
    return pa.ListArray.from_arrays(np.searchsorted(chosen, first).astype(np.int32), values)


@F.arrow_udf(LINES)
def _parse(texts: pa.Array) -> pa.Array:
    parts = [_parse_part(part) for _, part in tokens.slices(texts)]
    return pa.concat_arrays(parts) if parts else _parse_part(texts)


def _groups(varied: DataFrame) -> DataFrame:
    """Rows (group, line, words): every leaf's lines as a whole, and those that agree in one stretch of words.

    A template's variable fields leave at least one of the stretches alone, which has all its lines in one group.
    Groups of the same lines count once.
    """
    size, stretches = F.size("words"), F.col("stretches")
    edge = lambda k: (LEAD + F.floor(k * (size - LEAD) / stretches)).cast("int")
    stretch = lambda k: F.xxhash64("leaf", k, F.slice("words", edge(k) + 1, edge(k + 1) - edge(k)))
    full = varied.groupBy("leaf").count().filter(F.col("count") >= FEWEST_LINES).select("leaf")
    keyed = (varied.join(full, "leaf", "left_semi")
             .withColumn("stretches", F.least(size - LEAD, F.floor(size * (1 - CONSTANT) + 1e-9) + 1).cast("int"))
             .withColumn("group", F.explode(F.concat(F.array("leaf"), F.transform(F.sequence(F.lit(0), stretches - 1), stretch))))
             .select("group", "leaf", "line"))
    different = (keyed.groupBy("group").agg(F.count("*").alias("lines"), F.bit_xor("line").alias("all"), F.min("leaf").alias("leaf"))
                 .filter(F.col("lines") >= FEWEST_LINES).groupBy("leaf", "lines", "all").agg(F.min("group").alias("group")))
    # A group's lines are kept together, so that most of their words are counted before the next shuffle; large groups in parts.
    part = F.pmod("line", F.ceil(F.col("lines") / TOGETHER))
    return (keyed.select("group", "line").join(different.select("group", "lines"), "group")
            .join(varied.select("line", "words"), "line").repartition("group", part).select("group", "line", "words"))


def _templates(lines: DataFrame) -> DataFrame:
    """Rows (line, template) for the lines that belong to a template with variable fields."""
    leaves = materialize(lines.groupBy("leaf").agg(F.min("line").alias("a"), F.max("line").alias("b")).filter("a != b")
                         .select("leaf"), "varied-leaves")
    # Most leaves hold one line only; the words of these lines aren't shuffled.
    concerned, _ = split_by_ids(lines.select("leaf", "line", "words"), "leaf", leaves)
    varied = materialize(concerned.join(leaves, "leaf", "left_semi").dropDuplicates(["leaf", "line"]), "varied-lines")
    grouped = materialize(_groups(varied), "line-groups")
    at_position = (grouped.select("group", F.posexplode("words").alias("place", "word"))
                   .groupBy("group", "place", "word").agg(F.count("*").alias("n"))
                   .groupBy("group", "place").agg(F.max(F.struct("n", "word")).alias("top"), F.sum("n").alias("all")))
    template = (at_position.withColumn("word", F.when(F.col("top.n") >= SAME * F.col("all"), F.col("top.word")))
                .groupBy("group").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("places"),
                                      F.avg(F.col("word").isNotNull().cast("int")).alias("constant"), F.max("all").alias("lines"))
                .filter((F.col("constant") >= CONSTANT) & (F.col("constant") < 1))
                .select("group", "lines", F.col("places.word").alias("template")))
    fits = F.forall(F.zip_with("words", "template", lambda w, t: t.isNull() | (w == t)), lambda same: same)
    # A line may fit several groups' templates; that of the largest group has all lines that differ in its fields only.
    return (grouped.join(template, "group").filter(fits)
            .groupBy("line").agg(F.max(F.struct("lines", "group")).getField("group").alias("template")))


def _versions(repeated: DataFrame, lines: DataFrame) -> DataFrame:
    """Pairs (id, first) of documents of which the one is a version of the other."""
    size = lines.groupBy("id").agg(F.sum(F.size("words")).alias("all"))
    pairs = (repeated.groupBy("id", "first").agg(F.count("*").alias("lines"), F.sum("size").alias("common"))
             .withColumn("share", F.when(F.col("lines") >= VERSION_LINES, VERSION_SHARE).otherwise(FEW_LINES_SHARE)))
    most = F.col("common") >= F.col("share") * F.col("all")
    return (pairs.join(size, "id").filter(most).drop("all")
            .join(size.withColumnRenamed("id", "first"), "first").filter(most).select("id", "first"))


def _dropped(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Rows (id, number) of the lines that documents lose."""
    parsed = documents.select(F.col(id_column).alias("id"), F.explode(_parse(text_column)).alias("l"))
    lines = materialize(parsed.filter("id IS NOT NULL").select("id", "l.*"), "lines")
    templates = materialize_only(documents.sparkSession, lambda: _templates(lines), "templates")
    named = (lines.select("id", "number", "line", F.size("words").alias("size")).join(templates, "line", "left")
             .withColumn("template", F.coalesce("template", "line")))
    first = named.groupBy("template").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first != last")
    repeated = materialize(named.join(first.select("template", "first"), "template").filter("id != first")
                           .select("id", "first", "number", "size"), "repeated-lines")
    return repeated.join(_versions(repeated, lines), ["id", "first"], "left_anti").select("id", "number")


def _without(joined: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The documents without the lines whose hash is in ``_gone``, and the number of these lines."""
    stays = lambda _, k: ~F.coalesce(F.array_contains("_gone", F.xxhash64(id_column, k)), F.lit(False))
    split = joined.withColumn("_lines", F.split(text_column, "\n", -1)).withColumn("_kept", F.filter("_lines", stays))
    return (split.withColumn("dropped_lines", F.coalesce(F.size("_lines") - F.size("_kept"), F.lit(0)))
            .withColumn(text_column, F.when(F.col("dropped_lines") > 0, F.array_join("_kept", "\n")).otherwise(F.col(text_column)))
            .drop("_part", "_gone", "_lines", "_kept"))


def drop_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with recurring lines taken out of the text, and the column ``dropped_lines`` with their number.

    All other columns stay as they are, but for one named ``dropped_lines``. A document without recurring lines keeps
    its exact text; null texts stay null. Lines that recur only within one document, and lines of fewer than five
    words, stay. Rows that repeat an id count as one document. A document whose id is null keeps all lines.
    """
    dropped = materialize_only(documents.sparkSession, lambda: _dropped(documents, id_column, text_column), "dropped-lines")
    count = dropped.count()
    part = lambda c: F.pmod(F.xxhash64(c), F.lit(count // PER_PART + 1))
    gone = dropped.groupBy(part("id").alias("_part")).agg(F.collect_set(F.xxhash64("id", "number")).alias("_gone"))
    if count <= SENT:
        return _without(documents.join(F.broadcast(gone), part(id_column) == F.col("_part"), "left"), id_column, text_column)
    concerned, others = split_by_ids(documents, id_column, dropped.select("id"))
    return (_without(concerned.join(gone, part(id_column) == F.col("_part"), "left"), id_column, text_column)
            .unionByName(others.withColumn("dropped_lines", F.lit(0))))
