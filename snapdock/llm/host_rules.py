"""Quality rules of texts, and verdicts on the hosts they come from.

Each text is measured and fails or passes on its own. A host's failure rate is shrunk
towards the corpus with a beta prior fitted to all hosts, so a host with few texts is not
judged on chance; texts of hosts above a limit go as well.

Everything runs as DataFrame expressions. Measures are written once; the host table is
aggregated before any shuffle and joined back, so a host may hold any share of the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdock.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 8
#: Fewest words of a text, and the largest percentage of words in repeated windows.
LEAST_WORDS, MOST_REPEATED = 20, 30
#: A host goes when more than this share of its texts fails, after shrinking.
HOST_LIMIT = 0.5


def _repeated_words(rows: DataFrame, window: int) -> DataFrame:
    """Add ``n_repeat_words``: words inside windows that a text has twice or more.

    Windows are compared by a 64-bit hash. Positions of repeated ones stand in order, so
    each covers the words up to the next, ``window`` at most.
    """
    hashes = F.when(F.size("_words") >= window, F.transform(
        F.sequence(F.lit(1), F.size("_words") - (window - 1)),
        lambda i: F.xxhash64(F.slice("_words", i, window)))).otherwise(F.array().cast("array<bigint>"))
    hashed = rows.withColumn("_hashes", hashes)
    some = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    ordered = hashed.withColumn("_order", F.when(some, F.sort_array(F.transform(
        "_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = ordered.withColumn("_at", F.sort_array(F.transform(F.filter(
        "_order", lambda x, j: F.coalesce(x["h"] == F.get("_order", j - 1)["h"], F.lit(False))
        | F.coalesce(x["h"] == F.get("_order", j + 1)["h"], F.lit(False))), lambda x: x["i"])))
    covered = F.aggregate(F.transform("_at", lambda x, j: F.least(
        F.lit(window), F.coalesce(F.get("_at", j + 1) - x, F.lit(window)))), F.lit(0), lambda a, b: a + b)
    return twice.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


def measure_texts(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  host: str = "source") -> DataFrame:
    """``key``, ``host`` and the measures of every text; a null text has no words.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols`` of ``#*$%&|<>``;
    ``n_dup_lines``, lines with a word that equal an earlier one; ``n_repeat_words``;
    ``base_failed``, whether the text fails on its own.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(WORD))
    read = (docs.select(F.col(key).alias("key"), F.col(host).alias("host"), whole.alias("_text"))
            .withColumns({"_words": F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)), "_lines": lines}))
    counts = _repeated_words(read, WINDOW).select(
        F.col("key").alias(key), F.col("host").alias(host), F.size("_words").cast("long").alias("n_words"),
        (F.length("_text") - F.regexp_count("_text", F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words")
    return counts.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                             | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))


def host_rates(texts: DataFrame, host: str = "source", failed: str = "base_failed") -> DataFrame:
    """``host``, ``n_texts``, ``n_failed`` and ``failure_rate``, shrunk by a beta prior.

    The prior has the corpus's failure rate as its mean. Its weight, in texts, follows from
    how much more hosts differ than texts drawn at random would make them (the moment
    estimate of a beta-binomial). Null is a host of its own.
    """
    hosts = materialize(texts.groupBy(host).agg(
        F.count("*").alias("n_texts"), F.sum(F.col(failed).cast("long")).alias("n_failed")), "hosts")
    total = hosts.agg(F.count("*").alias("hosts"), F.sum("n_texts").alias("texts"), F.sum("n_failed").alias("failed"),
                      F.sum(F.col("n_texts").cast("double") ** 2).alias("squares"),
                      F.sum(F.col("n_failed").cast("double") ** 2 / F.col("n_texts")).alias("spread")).first()
    mean, weight = beta_prior(total["hosts"], total["texts"] or 0, total["failed"] or 0,
                              total["squares"] or 0.0, total["spread"] or 0.0)
    return hosts.withColumn("failure_rate", (F.col("n_failed") + F.lit(mean * weight))
                            / (F.col("n_texts") + F.lit(weight)))


def beta_prior(hosts: int, texts: int, failed: int, squares: float, spread: float) -> tuple[float, float]:
    """Mean and weight of the prior from sums over hosts.

    ``squares`` is the sum of squared text counts and ``spread`` that of squared failures by
    texts. Hosts that differ no more than by chance share one rate: the weight is then as
    large as the corpus. It is one text at least.
    """
    mean = failed / texts if texts else 0.0
    if hosts < 2 or not 0 < mean < 1:
        return mean, float(max(texts, 1))
    excess = (spread - texts * mean * mean) / (mean * (1 - mean)) - (hosts - 1)
    room = texts - squares / texts - (hosts - 1)
    alike = excess / room if room > 0 else 0.0
    return mean, float(min(max(1 / alike - 1, 1), texts)) if alike > 0 else float(texts)


def judge_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
                limit: float = HOST_LIMIT) -> DataFrame:
    """The measures of every text with its host's ``failure_rate`` and ``kept``.

    A text is kept when it passes on its own and its host's rate is at most ``limit``.
    """
    texts = materialize(measure_texts(docs, key, text, host), "host_rules")
    rates = host_rates(texts, host).select(F.col(host).alias("_host"), "failure_rate")
    return (texts.join(rates, F.col(host).eqNullSafe(F.col("_host"))).drop("_host")
            .withColumn("kept", ~F.col("base_failed") & (F.col("failure_rate") <= limit)))
