"""URL filtering by written rules and by mined token combinations.

Written rules decide the URLs they fit.  Combinations of URL tokens judge the
others: those that go with pages of poor content.  What a page holds is judged
by the quality rules for texts; where only URLs are known, the verdicts of the
written rules stand in for it.  Combinations are matched through an inverted
index: each is filed under its rarest token, and only URLs with that token are
compared with it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm import quality_rules
from touchline.llm.graph import attach, staged

#: Unwanted pages that a combination needs, however many pages there are.
MIN_PAGES = 5
#: Share of unwanted pages among those that hold a combination.
MIN_CONFIDENCE = 0.9


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"),
         Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))

# what a reader doesn't see; an element or comment that is never closed runs to the end
_MARKUP = (r"(?is)<(script|style|head|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Append host (A-Z lower-cased) and path; both empty for a null url or one without ://."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(F.col(url), F.instr(url, "://") + 3, F.length(url)))
    part = lambda n: F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", n), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), _UPPER, _LOWER), "path": part(2)})


def written_rule(rules: tuple[Rule, ...]) -> Column:
    """(rule, verdict) of the longest fitting rule, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
                ) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def url_tokens(url: str = "url") -> Column:
    """Sorted distinct words of a URL behind its scheme, without numbers."""
    words = F.split(F.translate(F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"^[^:]*://", ""),
                                _UPPER, _LOWER), r"[^\p{L}\p{N}_]+")
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: w.rlike(r"[^\d]"))))


def content_labels(pages: DataFrame) -> DataFrame:
    """(tokens, source, blocked) of every page with html; blocked if its text fails the quality rules."""
    texts = pages.where("html is not null").select(
        url_tokens().alias("tokens"), F.regexp_replace("html", _MARKUP, " ").alias("text"))
    return quality_rules.with_statistics(texts).select(
        "tokens", F.lit("content").alias("source"), quality_rules.base_failed().alias("blocked"))


def mine_combinations(labelled: DataFrame, min_pages: int = MIN_PAGES, min_confidence: float = MIN_CONFIDENCE,
                      min_sources: int = 1) -> DataFrame:
    """Token combinations that go with a block: (antecedent, anchor), anchor being the rarest token.

    `labelled` has tokens, source and blocked.  URLs of at least `min_sources`
    sources must hold a combination.  Combinations grow by one token at a time
    for as long as any is left.  One isn't extended when it is a result itself,
    when too few blocked pages hold it, or when a part of it is held by just the
    same pages: whatever contains it then adds nothing.
    """
    sets = staged(labelled.groupBy("tokens", "source").agg(
        F.count("*").alias("pages"), F.sum(F.col("blocked").cast("long")).alias("blocked"))
        .withColumn("id", F.xxhash64("tokens", "source")), "sets")
    everything = sets.agg(F.coalesce(F.sum("pages"), F.lit(0))).first()[0]
    held = sets.select("id", "source", "pages", "blocked",
                       F.explode(F.transform("tokens", lambda t: F.array(t))).alias("combination"))
    tokens = parts = results = None
    while True:
        held = staged(held, "held")
        counts = held.groupBy("combination").agg(
            F.sum("pages").alias("pages"), F.sum("blocked").alias("blocked"),
            F.size(F.collect_set("source")).alias("sources"), F.count("*").alias("n"))
        if parts is None:
            tokens = counts = staged(counts, "counts")
            least = F.lit(everything)
        else:
            shorter = counts.select("combination", F.explode(F.transform(
                "combination", lambda t: F.array_remove("combination", t))).alias("part")).join(
                parts, "part", "left").groupBy("combination").agg(
                F.min(F.coalesce("part_pages", F.lit(0))).alias("least"))
            counts = counts.join(shorter, "combination")
            least = F.col("least")
        # a part that isn't open any more counts as zero pages, which closes the combination too
        kept = staged(counts.where((F.col("blocked") >= min_pages) & (F.col("sources") >= min_sources)
                                   & (F.col("pages") < least)).select(
            "combination", "pages", "n", (F.col("blocked") >= min_confidence * F.col("pages")).alias("found")), "kept")
        found = kept.where("found").select(F.col("combination").alias("antecedent"))
        results = found if results is None else results.unionByName(found)
        open_ones = kept.where("not found")
        if open_ones.isEmpty():
            break
        parts = open_ones.select(F.col("combination").alias("part"), F.col("pages").alias("part_pages"))
        still = attach(held, "combination", open_ones.select("combination", F.lit(True).alias("open"), "n"),
                       "open", held.count(), "id").where("open")
        # two combinations of a URL that differ in their last token only make a longer one
        head = lambda c: F.slice(c, 1, F.size(c) - 1)
        longer = lambda x: F.transform(
            F.filter("all", lambda y: (head(y) == head(x)) & (F.element_at(y, -1) > F.element_at(x, -1))),
            lambda y: F.array_append(x, F.element_at(y, -1)))
        held = (still.groupBy("id", "source", "pages", "blocked").agg(F.collect_list("combination").alias("all"))
                .select("id", "source", "pages", "blocked",
                        F.explode(F.flatten(F.transform("all", longer))).alias("combination")))
    rarity = tokens.select(F.col("combination")[0].alias("token"), "pages")
    return staged(results.select("antecedent", F.explode("antecedent").alias("token")).join(rarity, "token")
                  .groupBy("antecedent").agg(F.min_by("token", F.struct("pages", "token")).alias("anchor")), "anchors")


def matches(sets: DataFrame, combinations: DataFrame) -> DataFrame:
    """Rows of `sets`, each with every combination that its tokens hold."""
    return (sets.withColumn("anchor", F.explode("tokens")).join(combinations, "anchor")
            .where(F.size(F.array_except("antecedent", "tokens")) == 0).drop("anchor"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, min_pages: int = MIN_PAGES,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Append host, path, rule and verdict (allow or block) to every row with a url.

    The longest fitting rule decides; rule is null where none fits.  Then mined
    combinations decide, and a URL that holds none is allowed, as is a null or
    empty one.  They are mined from the content of all pages if there is a
    column html.  Otherwise they are mined from what the rules decide, and must
    be backed by two rules, as they would restate a single one.  Appended
    columns replace columns of the same name.
    """
    judged = with_host_and_path(pages.drop("rule", "verdict")).withColumn("_found", written_rule(rules))
    judged = judged.withColumns({"rule": F.col("_found.rule"), "_tokens": url_tokens()})
    if "html" in pages.columns:
        combinations = mine_combinations(content_labels(pages), min_pages, min_confidence)
    else:
        labelled = judged.where("_found is not null").select(
            F.col("_tokens").alias("tokens"), F.col("_found.rule").alias("source"),
            (F.col("_found.verdict") == "block").alias("blocked"))
        combinations = mine_combinations(labelled, min_pages, min_confidence, min_sources=2)
    open_sets = judged.where("_found is null").select(F.col("_tokens").alias("tokens")).distinct()
    blocked = matches(open_sets, combinations).select(F.col("tokens").alias("_blocked")).distinct()
    judged = judged.join(blocked, F.col("_tokens") == F.col("_blocked"), "left")
    verdict = F.coalesce("_found.verdict", F.when(F.col("_blocked").isNotNull(), "block").otherwise("allow"))
    return judged.withColumn("verdict", verdict).drop("_found", "_tokens", "_blocked")


def page_verdicts(pages: DataFrame) -> DataFrame:
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
