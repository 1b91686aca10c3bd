"""Quality rules for documents, made stricter on hosts whose documents often break them.

Everything is a built-in Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropzone.llm.words import word_list, written

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW = 8

# Least words of a document, and the most (in percent) that may repeat: broken by no kept document.
LEAST_WORDS, MOST_REPEATED = 20, 30
# What a document may show before a rule counts as broken, on most hosts and on poor ones.
LIMITS = {"symbols": (0.3, 0.1), "dup_lines": (0.5, 0.25), "long_words": (16.0, 13.0), "repeats": (0.3, 0.15)}


def _let(value: Column, then) -> Column:
    """``then`` of a value that is worked out once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside a window of 8 words that occurs twice or more in the text."""

    def covered(windows: Column) -> Column:
        # Equal windows become neighbours once sorted; what they cover is summed over their places in order.
        def places(pairs: Column) -> Column:
            same = lambda i: F.get(pairs, i)["w"]
            found = F.filter(pairs, lambda p, i: (p["w"] == same(i - 1)) | (p["w"] == same(i + 1)))
            return F.array_sort(F.transform(found, lambda p: p["i"]))

        gaps = lambda at: F.aggregate(
            F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)))), F.lit(0), lambda a, x: a + x
        )
        pairs = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        return _let(pairs, lambda p: _let(places(p), gaps))

    # The last places have no whole window; they hold their own place, which no window's hash equals.
    windows = lambda hashes: F.transform(
        hashes,
        lambda h, i: F.when(i <= F.size(hashes) - WINDOW, F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])).otherwise(i.cast("long")),
    )
    count = lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0)
    repeats = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _let(windows(hashes), count))
    return F.when(F.size(words) > WINDOW, repeats).otherwise(0)


def measure(documents: DataFrame) -> DataFrame:
    """Add MEASURES of the whole ``text``, as one struct column ``measures`` of longs.

    ``n_words``; ``word_chars``: characters in words; ``n_symbols``: characters
    of ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an earlier
    line; ``n_repeat_words``: words in an 8-word window found twice or more.
    A null text has none of any.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(" \t\x0b\f\r")) != "")

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    # Exploding the one struct keeps Spark from working it out again for each use of a field.
    return documents.withColumn("measures", F.explode(F.transform(F.array(word_list(F.col("text"))), counts)))


def _broken(strict: int) -> Column:
    """How many rules a document breaks; ``strict`` 0: the usual limits, 1: those for poor hosts."""
    m = lambda name: F.col(f"measures.{name}")
    words = F.greatest(m("n_words"), F.lit(1))
    rates = {"symbols": m("n_symbols") / words, "dup_lines": m("n_dup_lines") * 10 / words, "long_words": m("word_chars") / words, "repeats": m("n_repeat_words") / words}
    return sum(((rates[k] > F.lit(LIMITS[k][strict])).cast("int") for k in LIMITS), F.lit(0))


def _base_failed() -> Column:
    return (F.col("measures.n_words") < LEAST_WORDS) | (100 * F.col("measures.n_repeat_words") > MOST_REPEATED * F.col("measures.n_words"))


def host_verdicts(measured: DataFrame, host: str = "source", most_failures: float = 0.5) -> DataFrame:
    """One row per host: documents, failures, the shrunken failure rate, and whether the host is poor.

    A beta prior is fitted to all hosts' failure rates by their mean and
    variance.  It pulls the rates of hosts with few documents to the mean, so
    one bad page does not condemn a small host.  Hosts whose rate stays above
    ``most_failures`` are poor.  Null hosts count as one host.
    """
    failed = (_base_failed() | (_broken(0) > 0)).cast("long")
    hosts = measured.groupBy(F.col(host).alias("host")).agg(F.count(F.lit(1)).alias("documents"), F.sum(failed).alias("failures"))
    hosts = written(hosts, "hosts")
    rate = F.col("failures") / F.col("documents")
    spread = hosts.agg(
        (F.sum("failures") / F.sum("documents")).alias("mean"),
        F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("variance"),
        F.avg(1 / F.col("documents")).alias("noise"),
    )
    # Of the variance between rates, what chance alone explains is no difference between hosts.
    chance = F.col("mean") * (1 - F.col("mean"))
    real = F.greatest(F.col("variance") - chance * F.col("noise"), chance / 1000)
    # If all documents fail, or none, both are 0 and the prior counts as one document.
    strength = F.greatest(F.try_divide(chance, real) - 1, F.lit(1.0))
    prior = spread.select("mean", F.coalesce(strength, F.lit(1.0)).alias("strength")).first() or (0.0, 1.0)
    mean, strength = prior[0] or 0.0, prior[1]
    shrunk = (F.col("failures") + mean * strength) / (F.col("documents") + strength)
    return hosts.withColumn("failure_rate", shrunk).withColumn("poor", F.col("failure_rate") > most_failures)


def judge(measured: DataFrame, verdicts: DataFrame, host: str = "source") -> DataFrame:
    """Add ``base_failed``, ``host_poor`` and ``kept`` to measured documents.

    A document is kept if it passes the base rules and breaks no other rule;
    on a poor host the stricter limits apply.
    """
    poor = verdicts.where("poor").select(F.xxhash64(F.col("host")).alias("_host"))
    joined = measured.withColumn("_host", F.xxhash64(F.col(host))).join(poor.withColumn("_poor", F.lit(True)), "_host", "left")
    joined = joined.withColumn("host_poor", F.coalesce("_poor", F.lit(False))).withColumn("base_failed", _base_failed())
    broken = F.when(F.col("host_poor"), _broken(1)).otherwise(_broken(0))
    return joined.withColumn("kept", ~F.col("base_failed") & (broken == 0)).drop("_host", "_poor")


def apply_rules(documents: DataFrame, host: str = "source") -> DataFrame:
    """Measure and judge all documents.

    Keeps every row and column of ``documents`` and adds ``measures``,
    ``base_failed``, ``host_poor`` and ``kept``.  Null, empty and short texts
    fail the base rules; repeated rows get the same verdict.
    """
    measured = written(measure(documents), "measured")
    return judge(measured, written(host_verdicts(measured, host), "verdicts"), host)
