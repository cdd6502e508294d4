"""URL filter: host and path rules first, then the likelihood ratio of two character language models.

URLs that a rule allows teach one model how good URLs read, blocked ones teach the other. Both are Markov
models of variable order: the probability of a character follows the longest context seen, smoothed with all shorter
ones. A URL without a rule is blocked if its log-likelihood difference, divided by its length, is below a threshold.
The threshold is set on rule-judged URLs that the models haven't seen. The models read all that follows
the scheme, query and fragment included.

Everything is an aggregation or a join on character runs, so the models may grow with the corpus.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import stored
from strata.operators.joins import hot_key_join
from strata.sources.tables import table_path

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
CONTEXT = 4  # characters before the predicted one
SMOOTHING = 2.0  # weight of the next shorter context, in occurrences
CALIBRATE_ON = 4  # one in so many rule-judged URLs sets the threshold instead of teaching the models
BROADCAST_RUNS = 500_000  # scores of character runs, some 50 MB
START = "\u0002"  # stands for what is before the first character

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL, without query and fragment; empty for a null or without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def without_scheme(url: Column, host: Column) -> Column:
    """A URL from its ``host`` on, as ``host_and_path`` gives it, to the end; all of it without ``://``, empty for null."""
    at = F.instr(url, "://")
    lowered = F.concat(host, url.substr(at + 3 + F.length(host), F.length(url)))
    return F.coalesce(F.when(at > 0, lowered).otherwise(url), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, such as ``example.net/en/``, that fits the host or a parent domain and the path's start."""

    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)

    longest_first = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in longest_first], F.lit(None).cast("string"))


def _runs(urls: DataFrame, context: int) -> DataFrame:
    """(key, ..., run): each character of ``read`` with the ``context`` characters before it."""
    padded = F.concat(F.lit(START * context), F.col("read"))
    places = F.when(F.length("read") > 0, F.sequence(F.lit(1), F.length("read")))
    return urls.select("*", F.explode(places).alias("at")).withColumn("run", padded.substr(F.col("at"), F.lit(context + 1))).drop("at", "read")


def run_scores(runs: DataFrame, context: int = CONTEXT, smoothing: float = SMOOTHING) -> DataFrame:
    """(run, ratio): log of how much likelier good URLs are than bad ones to end ``run`` with its last character.

    ``runs`` (run, good, bad) has each run once, with how often both kinds of training URL hold it. Runs that no
    training URL holds are scored by the shorter contexts that they share.
    """
    ending = F.explode(F.sequence(F.lit(1), F.lit(context + 1)))
    parts = runs.select("run", "good", "bad", ending.alias("n")).withColumn("part", F.right("run", F.col("n")))
    seen = parts.groupBy("n", "part").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    before = F.col("part").substr(F.lit(1), F.col("n") - 1)
    contexts = seen.groupBy("n", before.alias("before")).agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
    known = seen.withColumn("before", before).join(contexts, ["n", "before"]).select(
        "n", "part", F.struct("n", "good", "bad", "all_good", "all_bad").alias("seen")
    )
    by_run = parts.select("run", "n", "part").join(known, ["n", "part"]).groupBy("run").agg(F.sort_array(F.collect_list("seen")).alias("seen"))

    def probability(kind: str) -> Column:
        # From the empty context to the longest: counts plus the shorter context's estimate. 1/256 before any count.
        return F.aggregate(
            "seen", F.lit(1 / 256), lambda shorter, s: (s[kind] + smoothing * shorter) / (s[f"all_{kind}"] + smoothing)
        )

    return by_run.select("run", (F.log(probability("good")) - F.log(probability("bad"))).alias("ratio"))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, score), one row for each row of ``pages`` (page_id, url).

    ``verdict`` is the rule's where one fits, else it is ``block`` for a ``score`` below the threshold and ``allow``
    otherwise. ``score`` is the mean log-likelihood ratio by character, null where nothing follows the
    scheme, which is allowed. Repeated rows stay, other columns are ignored. If the rules give no examples of one kind, no score blocks.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"), without_scheme(F.col("url"), host).alias("read")).withColumn(
        "rule", matching_rule(F.col("host"), F.col("path"), rules)
    )
    # Equal addresses are read once: a site behind a large share of the pages costs no more than its different URLs.
    good = reduce(lambda found, rule: found | (F.col("rule") == rule), [r for r, v in rules.items() if v == "allow"], F.lit(False))
    address = (
        urls.groupBy("host", "path", "rule", "read").agg(F.count("*").alias("pages"))
        .withColumn("good", F.when(F.col("rule").isNotNull(), good))
        .withColumn("teaches", F.col("good").isNotNull() & (F.pmod(F.xxhash64(F.concat("host", "path")), F.lit(CALIBRATE_ON)) != 0))
    )
    address = stored(address.withColumn("address", F.xxhash64("read")), "addresses")
    runs = _runs(address.select("address", "pages", "good", "teaches", "read"), CONTEXT)
    count = lambda kind: F.coalesce(F.sum(F.when(F.col("teaches") & kind, F.col("pages"))), F.lit(0))
    ratios = stored(run_scores(runs.groupBy("run").agg(count(F.col("good")).alias("good"), count(~F.col("good")).alias("bad"))), "run-scores")
    read = runs.select("address", "run")
    # Some runs are in most URLs. Few different runs are broadcast; of many, only the frequent ones.
    rated = read.join(F.broadcast(ratios), "run") if ratios.count() <= BROADCAST_RUNS else hot_key_join(read, ratios, "run")
    scores = rated.groupBy("address").agg(F.avg("ratio").alias("score"))
    scored = stored(address.join(scores, "address", "left").select("host", "path", "read", "pages", "good", "teaches", "score"), "scores")
    threshold = best_threshold(scored.where(F.col("good").isNotNull() & ~F.col("teaches") & F.col("score").isNotNull())).scalar()
    verdict = (
        F.when(F.coalesce(good, F.lit(False)), "allow").when(F.col("rule").isNotNull(), "block")
        .when(F.col("score") < threshold, "block").otherwise("allow")
    )
    # Host and path tell URLs apart that read the same with and without a scheme.
    return urls.join(scored.select("host", "path", "read", "score"), ["host", "path", "read"]).select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def best_threshold(scored: DataFrame) -> DataFrame:
    """One row (threshold): the score that best separates good URLs from bad ones, both kinds counting the same.

    Scores are counted in steps of 0.01 from -5 to 5, so there are at most 1,001 rows to compare. Null without
    examples of both kinds.
    """
    step = F.round(F.greatest(F.least("score", F.lit(5.0)), F.lit(-5.0)) * 100).cast("int")
    counted = scored.groupBy(step.alias("step")).agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    steps = F.sort_array(F.collect_list(F.struct("step", "good", "bad")))
    split = F.transform(
        "steps",
        lambda s: F.struct(
            # Bad URLs below the step and good ones from it on are told right.
            (
                F.aggregate("steps", F.lit(0.0), lambda n, o: n + F.when(o["step"] < s["step"], o["bad"]).otherwise(0)) / F.col("bad")
                + F.aggregate("steps", F.lit(0.0), lambda n, o: n + F.when(o["step"] >= s["step"], o["good"]).otherwise(0)) / F.col("good")
            ).alias("right"),
            (-s["step"]).alias("lowest_first"),
        ),
    )
    best = F.when((F.col("good") > 0) & (F.col("bad") > 0), -F.array_max(split)["lowest_first"] / 100 - 0.005)
    totals = counted.agg(steps.alias("steps"), F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    return totals.select(best.alias("threshold"))


def url_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url"))
