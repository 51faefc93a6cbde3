"""Quality rules for documents and for the hosts they come from.

Every document is measured against three rules: too few words, too many words in
repeated passages, too many symbol characters. Failures are counted per host, and each
host's failure rate is shrunk towards the rate of all hosts with a beta prior fitted to
the hosts themselves, so a host with three documents is not condemned for two bad ones. A
document is kept if it passes the rules and its host is not condemned. A host is condemned
only by its own documents: its shrunk failure rate must be too high and also clearly above
that of all hosts, so where most documents fail, the good ones are still kept.

Only built-in functions are used. The measures are stored once; hosts are aggregated from
the stored numbers, so a host with a third of all documents is combined per task before
the shuffle, and the join that hands its verdict back can be split by adaptive execution.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_enrich.llm.columns import has_word, let, words
from spark_enrich.operators.storage import store

SYMBOLS = "#*$%&|<>"


def words_in_repeated_windows(word_array: Column, window: int) -> Column:
    """How many words lie in a ``window``-word sequence that the array holds twice or more.

    Windows are compared by 64-bit hash. Arrays without a repeat, the usual case, cost one
    pass; for the others the window hashes are sorted, so the work stays n log n.
    """

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ordered, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda e, k: F.coalesce(F.get(s, k - 1)["h"] == e["h"], F.lit(False))
                     | F.coalesce(F.get(s, k + 1)["h"] == e["h"], F.lit(False))),
            lambda e: e["i"])))
        gaps = let(starts, lambda s: F.transform(
            s, lambda start, k: F.least(F.lit(window), F.coalesce(F.get(s, k + 1) - start, F.lit(window)))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def hash_of_next(hashes: Column, distance: int) -> Column:
        """Each hash combined with the one ``distance`` further on: twice as many words per hash."""
        return let(hashes, lambda h: F.zip_with(
            F.slice(h, 1, F.size(h) - distance), F.slice(h, distance + 1, F.size(h) - distance),
            lambda a, b: F.xxhash64(a, b)))

    def if_repeated(hashes: Column, then: Callable[[Column], Column]) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(then(hashes))

    def widened(hashes: Column, reach: int, goal: int) -> Column:
        """From hashes of ``reach`` consecutive words to hashes of ``goal``."""
        while reach < goal:
            step = min(reach, goal - reach)
            hashes, reach = hash_of_next(hashes, step), reach + step
        return hashes

    # No window repeats unless half a window does, which few texts show.
    half = (window + 1) // 2
    halves = widened(F.transform(word_array, lambda w: F.xxhash64(w)), 1, half)
    return F.when(F.size(word_array) <= window, F.lit(0).cast("long")).otherwise(
        let(halves, lambda h: if_repeated(h, lambda h: let(widened(h, half, window), lambda w: if_repeated(w, covered)))))


def measures(text: Column, *, window: int = 8) -> Column:
    """Struct of ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of a text (null: all 0)."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), has_word)
    counted = let(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n"),
                                                  F.aggregate(w, F.lit(0), lambda n, x: n + F.length(x)).alias("chars"),
                                                  words_in_repeated_windows(w, window).alias("repeated")))
    return let(counted, lambda c: F.struct(
        c["n"].alias("n_words"),
        c["chars"].cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
        c["repeated"].alias("n_repeat_words"),
    ))


def host_failure_rates(failures: DataFrame) -> DataFrame:
    """``host, n_docs, n_failed, failure_rate, above_all`` from ``host, failed``, rates shrunk by a beta prior.

    The prior's mean is the share of failures over all documents; its strength comes from
    the spread of the hosts' own rates (method of moments). Hosts that do not differ more
    than chance explains share one rate. ``above_all`` tells whether a host's rate exceeds
    the prior's mean by more than two standard deviations of what is known about the rate.
    """
    hosts = failures.groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed"))
    hosts = store(hosts, "hosts")
    total = hosts.agg(F.count("*").alias("k"), F.sum("n_docs").alias("n"), F.sum("n_failed").alias("x"),
                      F.sum(F.col("n_docs").cast("double") ** 2).alias("n2")).first()
    if not total["n"]:
        return hosts.withColumns({"failure_rate": F.lit(0.0), "above_all": F.lit(False)})
    mean = total["x"] / total["n"]
    spread = hosts.agg(F.sum(F.col("n_docs") * (F.col("n_failed") / F.col("n_docs") - mean) ** 2).alias("s")).first()["s"]
    chance = mean * (1 - mean)
    scale = total["n"] - total["n2"] / total["n"]
    between = (spread - (total["k"] - 1) * chance) / scale if scale > 0 else 0.0
    strength = min(max(chance / between - 1, 1.0), 1e9) if between > 0 else 1e9
    rate = F.col("failure_rate")
    deviation = F.sqrt(rate * (1 - rate) / (F.col("n_docs") + strength + 1))
    return hosts.withColumn("failure_rate", (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)).withColumn(
        "above_all", (F.col("n_failed") > mean * F.col("n_docs")) & (rate - mean > 2 * deviation))


def judge(
    docs: DataFrame,
    *,
    text_col: str = "text",
    host_col: str = "source",
    keep_text: bool = True,
    min_words: int = 20,
    max_repeated_percent: int = 30,
    max_symbol_percent: int = 10,
    max_host_failure_rate: float = 0.5,
) -> DataFrame:
    """``doc`` (the row as a struct), ``measures``, ``base_failed``, ``host_failure_rate`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated_percent``
    per cent of them in repeated windows. ``kept`` also asks for at most
    ``max_symbol_percent`` symbols per 100 word characters and for a host whose shrunk
    failure rate is at most ``max_host_failure_rate`` or not clearly above that of all hosts.

    A null text counts as empty and fails; documents with a null host form one host.
    Repeated rows are judged each. With ``keep_text=False`` the text is left out of ``doc``.
    """
    rest = docs if keep_text else docs.drop(text_col)
    kept_columns = F.struct(*[F.col(f"`{c}`") for c in rest.columns]).alias("doc")
    measured = docs.select(kept_columns, F.col(f"`{host_col}`").alias("host"),
                           measures(F.col(f"`{text_col}`")).alias("measures"))
    m = F.col("measures")
    measured = store(measured, "measured-documents").withColumn(
        "base_failed",
        (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeated_percent * m["n_words"]),
    ).withColumn("failed", F.col("base_failed") | (100 * m["n_symbols"] > max_symbol_percent * m["word_chars"]))
    hosts = store(host_failure_rates(measured.select("host", "failed")), "host-rates").select(
        F.col("host").alias("judged_host"), F.col("failure_rate").alias("host_failure_rate"), "above_all")
    return measured.join(hosts, F.col("host").eqNullSafe(F.col("judged_host")), "left").select(
        "doc", "measures", "base_failed", "host_failure_rate",
        (~F.col("failed") & ((F.col("host_failure_rate") <= max_host_failure_rate) | ~F.col("above_all"))).alias("kept"))


def keep_good_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with their columns."""
    return judge(docs, **options).where("kept").select("doc.*")
