"""Mixes documents to target shares of soft domains.

Few documents carry labels, so a classifier learned from the labelled ones gives each document its chance of belonging
to each domain. Then every document gets a rate, how often to use it, such that the expected tokens of each domain meet
the target. That is a least-squares problem with nonnegative rates, solved by projected gradient steps. A step needs
one number for each domain from all documents, which one aggregation over the stored table delivers.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import documents, held_out, stored
from strata.llm.words import PIECES, word_hashes
from strata.sources.tables import table_path

_log = logging.getLogger(__name__)

# Domains by label, and the share of all tokens that each should get.
DOMAINS = ["clean", "toxic", "poor"]
TARGETS = {"clean": 0.94, "toxic": 0.03, "poor": 0.03}
USES = 1.05  # how often the domain with the largest target is used: over once, so that no such document is lost

LEARN_FROM = 6_000  # most labelled documents that the classifier learns from
BUCKETS = 1 << 15
STEM = 5  # bytes of a word that the classifier sees
TRAITS = 100  # traits that are looked at for each domain
STEPS = 20
STEADY = 0.02  # weight of staying near a rate of one, against meeting the targets
CLOSE = 0.001  # share of all tokens by which the fit may still change
MISSED = 0.01  # difference from a target share that is reported as a warning


def traits(text: str | None) -> np.ndarray:
    """Buckets of the different word beginnings and symbols in a text; bucket 0 if words follow themselves often."""
    words = word_hashes(text, PIECES, first=STEM)
    found = np.unique(1 + words % np.uint64(BUCKETS - 1)).astype(np.int32)
    stutters = len(words) > 1 and (words[1:] == words[:-1]).mean() > 0.02
    return np.concatenate([np.zeros(int(stutters), np.int32), found])


class DomainModel:
    """Softmax regression on the ``traits`` that tell the domains apart best, fitted on a bounded sample."""

    def __init__(self, samples: list[np.ndarray], domains: np.ndarray, passes: int = 400):
        kinds = len(DOMAINS)
        self.weights, self.constant = np.zeros((BUCKETS, kinds)), np.zeros(kinds)
        if not len(samples):
            return
        sizes = np.bincount(domains, minlength=kinds)
        self.constant = np.log((sizes + 0.5) / (sizes + 0.5).sum())
        rows, items = np.repeat(np.arange(len(samples)), [len(own) for own in samples]), np.concatenate(samples)
        uses = np.column_stack([np.bincount(items[domains[rows] == k], minlength=BUCKETS) for k in range(kinds)])
        everywhere = (uses.sum(axis=1) + 1) / (len(samples) + 2)
        telling = [
            np.abs(uses[:, k] / max(sizes[k], 1) - everywhere) * np.sqrt(sizes[k] / (everywhere * (1 - everywhere))) for k in range(kinds)
        ]
        chosen = np.unique([np.argsort(-score, kind="stable")[:TRAITS] for score in telling])
        column = np.full(BUCKETS, -1)
        column[chosen] = np.arange(len(chosen))
        inputs = np.zeros((len(samples), len(chosen)))
        inputs[rows[column[items] >= 0], column[items[column[items] >= 0]]] = 1
        weights, mean, square = np.zeros((len(chosen), kinds)), 0.0, 0.0
        for step in range(1, passes + 1):
            error = _softmax(inputs @ weights + self.constant) - np.eye(kinds)[domains]
            slope = inputs.T @ error / len(samples) + 1e-4 * weights
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        self.weights[chosen] = weights

    def posterior(self, text: str | None) -> np.ndarray:
        return _softmax(self.weights[traits(text)].sum(axis=0) + self.constant)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def domain_model(docs: DataFrame, labels: DataFrame, learn_from: int = LEARN_FROM) -> DomainModel:
    """Classifier learned from at most ``learn_from`` documents that ``labels`` (doc_id, quality, toxic) marks.

    Toxic documents are one domain, those of low quality another, the rest is clean. Without labels, all
    domains are equally likely.
    """

    @F.arrow_udf("array<int>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([traits(value.as_py()) for value in texts], pa.list_(pa.int32()))

    domain = F.when(F.col("toxic") == 1, DOMAINS.index("toxic")).when(F.col("quality") == 0, DOMAINS.index("poor")).otherwise(0)
    known = labels.where(F.col("toxic").isNotNull() & F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
    picked = known.select("doc_id", domain.alias("domain")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(learn_from)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("domain", found("text").alias("traits")).collect()
    return DomainModel([np.array(row.traits, np.int32) for row in rows], np.array([row.domain for row in rows], np.int64))


def _rate(chances: list[Column], slopes: np.ndarray) -> Column:
    """A document's rate: one, less what the domains it may belong to have too much of, but never below zero."""
    return F.greatest(F.lit(0.0), 1.0 - sum(chance * float(slope) for chance, slope in zip(chances, slopes)))


def fit_rates(
    members: DataFrame, targets: dict[str, float] = TARGETS, uses: float = USES, most_steps: int = STEPS
) -> tuple[np.ndarray, dict[str, float]]:
    """What ``_rate`` needs to know of each domain, and the share of the tokens that each ends up with.

    ``members`` has a document's ``tokens`` and one column of chances for each domain. Each step follows the gradient of
    the squared errors, with a small weight on staying near a rate of one, and projects the rates. It is scaled by the
    curvature of the documents whose rate isn't zero.
    The domain with the largest target is used ``uses`` times; documents of domains that are too scarce for their targets
    are used as often as it takes. A domain that isn't the likeliest one of any document has no tokens to raise, only doubts
    about the documents of others. It is left as it is, and the others keep the proportions of their targets.
    """
    chances = [F.col(name) for name in DOMAINS]
    likeliest = [F.sum(F.when(chance == F.greatest(*chances), F.col("tokens"))) for chance in chances]
    pairs = [(i, k) for i in range(len(DOMAINS)) for k in range(i, len(DOMAINS))]
    slopes, total, wanted, steady = np.zeros(len(DOMAINS)), None, None, None
    for step in range(most_steps + 1):
        rate = _rate(chances, slopes)
        sums = [F.sum(F.col("tokens") * rate * chance) for chance in chances]
        sums += [F.sum(F.when(rate > 0, F.col("tokens") * chances[i] * chances[k])) for i, k in pairs] + likeliest
        found = np.array([value or 0.0 for value in members.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()])
        now, curve = found[: len(DOMAINS)], np.zeros((len(DOMAINS), len(DOMAINS)))
        own = found[len(sums) - len(DOMAINS) :]
        for (i, k), value in zip(pairs, found[len(DOMAINS) :]):
            curve[i, k] = curve[k, i] = value
        if total is None:
            shares = np.array([targets[name] for name in DOMAINS])
            largest = int(np.argmax(np.where(own > 0, shares, 0)))
            total = uses * now[largest] / max(shares[largest], 1e-9)
            wanted = np.where(own > 0, shares * total, np.minimum(shares * total, uses * now))
            steady = STEADY * np.minimum(now, wanted) + 1e-9
        slope = now - wanted - steady * slopes
        if np.abs(slope).max() <= CLOSE * total or step == most_steps:
            break
        slopes = slopes + np.linalg.solve(curve + np.diag(steady), slope)
    return slopes, dict(zip(DOMAINS, (now / max(now.sum(), 1e-9)).tolist()))


def mix(docs: DataFrame, labels: DataFrame, result: str, targets: dict[str, float] = TARGETS, uses: float = USES) -> DataFrame:
    """``docs`` with a struct column ``result``: tokens, the chance of each domain, rate and copies.

    ``rate`` is how often to use the document on average. ``copies`` is the whole number to use now: the rate rounded up
    or down by a draw that depends on the doc_id alone. Null and empty texts have no tokens; they get a rate like any other
    and don't weigh on the targets. Repeated rows get equal results. A column already called ``result`` is replaced.
    """
    model = domain_model(docs, labels)

    @F.arrow_udf("tokens double, " + ", ".join(f"{name} double" for name in DOMAINS))
    def member(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        chances = np.round([model.posterior(text) for text in texts], 6).reshape(len(texts), len(DOMAINS))
        tokens = [float(len((text or "").split())) for text in texts]
        return pa.StructArray.from_arrays([pa.array(c, pa.float64()) for c in (tokens, *chances.T)], ["tokens", *DOMAINS])

    # Texts are classified once: the steps of the fit and the result read the stored chances.
    members = stored(docs.withColumn(result, member("text")), "domain-members")
    slopes, shares = fit_rates(members.select(f"{result}.*"), targets, uses)
    missed = any(abs(shares[name] - targets[name]) > MISSED for name in DOMAINS)
    reached = ", ".join(f"{name} {shares[name]:.1%} of {targets[name]:.1%}" for name in DOMAINS)
    _log.log(logging.WARNING if missed else logging.INFO, "Shares of the tokens reached, of those wanted: %s", reached)
    rate = _rate([F.col(result)[name] for name in DOMAINS], slopes)
    draw = F.pmod(F.xxhash64(F.lit("copies"), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    return members.withColumn(result, F.col(result).withField("rate", rate).withField("copies", F.floor(rate + draw)))


def mixing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domain chances, rate and copies of every document."""
    mixed = mix(documents(spark, tables_dir, "doc_id", "text"), spark.read.parquet(table_path(tables_dir, "labels")), "mix")
    return mixed.select("doc_id", "mix.*")
