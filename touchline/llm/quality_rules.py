"""Quality rules per document, and host verdicts from their failure rates.

A document that fails a rule is dropped.  A host most of whose documents fail
is dropped whole, with the documents that slipped through.  Small hosts have
noisy rates, so each rate is shrunk towards the corpus by a beta prior fitted
to all hosts.  Everything is a column expression; texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.graph import attach, staged

_BLANKS = r"[\x20\x09-\x0D]+"
_BLANK_CHARACTERS = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A host is dropped when its shrunk failure rate exceeds this.
MAX_HOST_FAILURES = 0.5


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def with_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Append the counts that the rules need; a null text counts as empty.

    n_words: runs of non-blanks; word_chars: characters in them; n_symbols:
    characters that are one of `#*$%&|<>`; n_dup_lines: lines with a word that
    equal an earlier line; n_repeat_words: words inside three-word windows that
    occur twice or more in the text, the first time included.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    # Each step is a projection of its own, so that arrays are made once per row.
    out = docs.withColumn("_words", F.array_remove(F.split(text, _BLANKS), ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(_without(line, _BLANK_CHARACTERS)) > 0)
    out = out.withColumns({
        "_lines": lines,
        "_windows": F.when(F.size("_words") >= 3, F.transform(
            F.sequence(F.lit(0), F.size("_words") - 3),
            lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))))
        .otherwise(F.array().cast("array<bigint>"))})
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    out = out.withColumn("_placed", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))
    same = lambda x, i: F.coalesce(F.get("_placed", i)["h"] == x["h"], F.lit(False))
    repeated = F.filter("_placed", lambda x, i: same(x, i - 1) | same(x, i + 1))
    out = out.withColumn("_starts", F.sort_array(F.transform(repeated, lambda x: x["i"])))
    covered = F.transform("_starts", lambda p, i: F.least(
        F.lit(3), F.coalesce(F.get("_starts", i + 1) - p, F.lit(3))))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(_without(text, _BLANK_CHARACTERS)),
        "n_symbols": F.length(text) - F.length(_without(text, _SYMBOLS)),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)),
    }
    return (out.withColumns({k: v.cast("long") for k, v in counts.items()})
            .drop("_words", "_lines", "_windows", "_placed", "_starts"))


def base_failed(min_words: int = MIN_WORDS, max_repeated: int = MAX_REPEATED_PERCENT) -> Column:
    """True for a document that is too short or repeats itself too much."""
    return ((F.col("n_words") < min_words)
            | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated))


def host_failures(judged: DataFrame, host: str = "source") -> DataFrame:
    """Failure rate per host, shrunk by a beta prior: (host, documents, failures, failure_rate).

    The prior has the mean of all documents and the spread between hosts that
    remains after the noise of finite hosts.  Rows without a host are left out.
    """
    hosts = (judged.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host"))
             .agg(F.count("*").alias("documents"), F.sum(F.col("base_failed").cast("long")).alias("failures")))
    rate = F.col("failures") / F.col("documents")
    total = hosts.agg((F.sum("failures") / F.sum("documents")).alias("mean"),
                      F.var_pop(rate).alias("spread"), F.avg(1 / F.col("documents")).alias("noise")).first()
    mean = min(max(total["mean"] or 0.0, 1e-6), 1 - 1e-6)
    within = mean * (1 - mean)
    between = max((total["spread"] or 0.0) - within * (total["noise"] or 0.0), within * 1e-6)
    strength = max(within / between - 1, 1.0)
    return hosts.withColumn("failure_rate", (F.col("failures") + mean * strength)
                            / (F.col("documents") + strength))


def judge(documents: DataFrame, host: str = "source", max_host_failures: float = MAX_HOST_FAILURES,
          row_id: str = "doc_id") -> DataFrame:
    """Append base_failed and kept to rows that have the statistics.

    kept is false for a document that fails a rule or whose host is dropped.  A
    document without a host is judged by its own rules.  Existing columns with
    the names of appended ones are replaced.  Rows of a very large host are
    spread over tasks by `row_id`.
    """
    judged = documents.withColumn("base_failed", base_failed())
    hosts = host_failures(judged, host).select(
        F.col("host").alias(host), (F.col("failure_rate") > max_host_failures).alias("_dropped"),
        F.col("documents").alias("n"))
    return (attach(judged.drop("kept"), host, hosts, "_dropped", judged.count(), row_id)
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce("_dropped", F.lit(False)))
            .drop("_dropped"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every document.  The texts are read once."""
    counts = staged(with_statistics(docs.select("doc_id", "source", "text")).drop("text"), "statistics")
    return judge(counts).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                "n_repeat_words", "base_failed", "kept")
