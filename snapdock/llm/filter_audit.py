"""How filters act on each other: what every order of them removes, step by step.

Documents are first counted by the set of filters that they fail, one *cell* a set, so a
corpus of any size leaves at most ``2 ** len(filters)`` cells a part. A recursive query then
extends prefixes of filters by each unused one, joins the cells, carries the bits applied so
far, and emits the step's counts at every level. Orders share their prefixes' rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdock.session import materialize

CELLS_DDL = "array<struct<mask: int, n: long, good: long, toxic: long>>"

#: Counts of one step over a part's cells: before it, the filters in ``applied`` have run.
_REMOVED = "(c.mask & p.applied) = 0 AND (c.mask & f.bit) <> 0"
_COUNTS = {
    "kept": ("n", "(c.mask & (p.applied | f.bit)) = 0"),
    "removed": ("n", _REMOVED),
    "redundant": ("n", "(c.mask & p.applied) <> 0 AND (c.mask & f.bit) <> 0"),
    "unique_fails": ("n", "c.mask = f.bit"),
    "good_lost": ("good", _REMOVED),
    "toxic_lost": ("toxic", _REMOVED),
}

STEPS_SQL = """
WITH RECURSIVE steps (part, prefix, applied, step, {names}) AS (
  SELECT part, '', 0, 0, {zeros} FROM {{cells}}
  UNION ALL
  SELECT p.part, concat(p.prefix, f.name), p.applied | f.bit, p.step + 1, {counts}
  FROM (SELECT part, prefix, applied, step,
               explode(filter(transform(sequence(0, length({{letters}}) - 1), i ->
                   struct(substring({{letters}}, i + 1, 1) AS name, shiftleft(1, i) AS bit)),
                 f -> (f.bit & applied) = 0)) AS f FROM steps) p
  JOIN {{cells}} m ON m.part = p.part
) SELECT * FROM steps WHERE step > 0
""".format(
    names=", ".join(_COUNTS), zeros=", ".join("0L" for _ in _COUNTS),
    counts=", ".join(f"aggregate(m.cells, 0L, (s, c) -> s + IF({rule}, c.{of}, 0L))"
                     for of, rule in _COUNTS.values()))


def count_cells(rows: DataFrame, part: str, filters: Sequence[str], good: str, toxic: str) -> DataFrame:
    """Each part's rows by the set of filters they fail: ``part`` and ``cells``.

    ``filters`` names boolean columns, true where a row fails; null passes. Bit i of a cell's
    mask stands for filter i. Null parts count as ''.
    """
    mask = sum((F.when(F.col(name), 1 << i).otherwise(0) for i, name in enumerate(filters)), F.lit(0))
    counted = rows.groupBy(F.coalesce(part, F.lit("")).alias("part"), mask.cast("int").alias("mask")).agg(
        F.count("*").alias("n"), F.count_if(good).alias("good"), F.count_if(toxic).alias("toxic"))
    return counted.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).cast(CELLS_DDL)
                                       .alias("cells"))


def audit_orders(cells: DataFrame, letters: str) -> DataFrame:
    """What each step of every order of the filters does, for the cells of ``count_cells``.

    ``letters`` names each filter by one letter, in the order of their bits. One row per part, order and
    step: documents ``kept`` after it and ``removed`` by it; ``redundant``, which fail its
    filter but were gone before; ``unique_fails``, which fail no other filter; good and toxic
    ones among the removed; and ``shapley``, what the step's filter removes, summed over all
    orders. Orders of one filter set number its factorial; no part gives no rows.
    """
    spark = cells.sparkSession
    # As many rows as parts times prefixes; the limit on them guards against endless recursion only.
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        steps = materialize(spark.sql(STEPS_SQL, cells=materialize(cells, "filter_cells"), letters=letters),
                            "filter_steps")
    finally:
        spark.conf.set(limit, before)
    # A prefix of k filters begins every order of the others after it.
    orders = (steps.where(F.col("step") == len(letters)).select("part", F.col("prefix").alias("filter_order"))
              .select("part", "filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
              .withColumn("prefix", F.expr("left(filter_order, step)")))
    audited = orders.join(steps.drop("applied"), ["part", "step", "prefix"])
    last = F.right("prefix", F.lit(1))
    total = audited.groupBy("part", last.alias("letter")).agg(F.sum("removed").alias("shapley"))
    return (audited.withColumn("letter", last).join(total, ["part", "letter"])
            .select("part", "filter_order", "step", *_COUNTS, "shapley"))


def repeats_earlier(docs: DataFrame, key: str, text: str, into: str) -> DataFrame:
    """``docs`` with a boolean column: is the text that of a row with a smaller key as well?

    Null texts count as empty. Rows with a null key repeat nothing, and no row repeats them.
    Each text's smallest key is found with partial sums, and compared by text and key at once,
    so copies of one text are spread over all tasks.
    """
    digest = F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))
    rows = materialize(docs.withColumn("_digest", digest).drop(text), "filter_rows")
    first = (rows.where(F.col(key).isNotNull()).groupBy("_digest").agg(F.min(key).alias("_least"))
             .withColumnRenamed("_digest", "_of"))
    later = F.col(key).isNotNull() & F.col("_least").isNull()
    return (rows.join(first, (F.col("_digest") == F.col("_of")) & (F.col(key) == F.col("_least")), "left")
            .withColumn(into, later).drop("_digest", "_of", "_least"))


def text_rules(text: Column) -> dict[str, Column]:
    """Four rules on a text, each true where it fails; null counts as empty.

    ``short``: under 200 words. ``repetitive``: fewer than half the words are different.
    ``capitals``: over 3% of the characters are A to Z. ``symbols``: holds one of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {"short": F.size(words) < 200,
            "repetitive": F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
            "capitals": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * 3,
            "symbols": text.rlike("[#$%&*|]")}


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of the four text rules (A to D) and of repeated texts (E), for each language.

    ``docs``: doc_id, text, lang; ``labels``: doc_id, quality, toxic. A document with several
    labels is good or toxic if one of them says so.
    """
    judged = docs.select("doc_id", "lang", "text", *(c.alias(n) for n, c in text_rules(F.col("text")).items()))
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = repeats_earlier(judged, "doc_id", "text", "repeated").join(marks, "doc_id", "left")
    filters = ["short", "repetitive", "capitals", "symbols", "repeated"]
    return audit_orders(count_cells(rows, "lang", filters, "good", "toxic"), "ABCDE")
