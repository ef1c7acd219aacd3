"""Allowing or blocking web addresses by rules, and by learned trees where no rule fits.

A rule names a host and the beginning of a path. Addresses that a rule decides
are labelled addresses, too: gradient-boosted trees learn from them what
allowed and blocked ones look like, and judge the rest. They see length,
depth, digits, entropy, parameters, and how often labelled addresses with the
same host suffix are blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import materialize
from tidewater.sources.tables import table_path

ALLOW, BLOCK = "allow", "block"
# Verdict and where it holds: a host with its subdomains, then the beginning of a path.
RULES = ((ALLOW, "com/"), (BLOCK, "example.com/en/"), (ALLOW, "www.example.com/en/"),
         (BLOCK, "net/es/"), (BLOCK, "net/fr/"))
# Labelled addresses that the trees learn from, at most about this many.
LEARNED_URLS = 20_000
TREES, DEPTH = 15, 4
# Host suffixes share this many counters, so the statistics stay small for any number of hosts.
SUFFIX_SLOTS = 4096
# How many average addresses are added to each suffix, so that rare ones tell little.
SUFFIX_PRIOR = 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both are empty without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
                  for i in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def find_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        name, start = rule[:rule.index("/")], rule[rule.index("/"):]
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(start),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    return F.coalesce(*fits, none)


def lexical_features(urls: pa.Array) -> pa.Array:
    """Length, depth, share of digits, entropy, parameters, hyphens and dots of each address."""
    data = pc.fill_null(urls.cast(pa.large_binary()), b"")
    sizes = pc.binary_length(data).to_numpy()
    text = np.frombuffer(b"".join(data.to_pylist()), np.uint8)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    pairs, counts = np.unique(owner * 256 + text, return_counts=True)
    owners, letters = pairs // 256, pairs % 256
    length = np.maximum(sizes, 1)

    def number(characters: bytes) -> np.ndarray:
        wanted = np.isin(letters, list(characters))
        return np.bincount(owners[wanted], counts[wanted], len(sizes))

    entropy = np.log2(length) - np.bincount(owners, counts * np.log2(counts), len(sizes)) / length
    columns = np.stack([sizes, number(b"/"), number(b"0123456789") / length, entropy,
                        number(b"=&"), number(b"-_"), number(b".")], axis=1).astype(np.float64)
    return pa.FixedSizeListArray.from_arrays(pa.array(columns.ravel()), columns.shape[1]).cast(
        pa.list_(pa.float64()))


def _slots(host: Column) -> list[Column]:
    """Counters of a host's last label and of its last two."""
    return [F.pmod(F.xxhash64(F.lit(n), F.substring_index(host, ".", -n)), F.lit(SUFFIX_SLOTS))
            .cast("int") for n in (1, 2)]


def _suffix_shares(labelled: DataFrame, blocked: float) -> list[Column]:
    """For each suffix length, the blocked share by counter, as an array of SUFFIX_SLOTS."""
    shares = []
    for slot in _slots(F.col("host")):
        seen = labelled.groupBy(slot.alias("slot")).agg(
            F.count(F.lit(1)).alias("n"), F.sum("label").alias("blocked")).collect()
        share = np.full(SUFFIX_SLOTS, blocked)
        for row in seen:
            share[row["slot"]] = ((row["blocked"] + SUFFIX_PRIOR * blocked)
                                  / (row["n"] + SUFFIX_PRIOR))
        shares.append(F.lit(share.tolist()))
    return shares


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
               page_id: str = "page_id", url: str = "url",
               learned: int = LEARNED_URLS) -> DataFrame:
    """A verdict on every address: page_id, host, path, rule and verdict.

    ``rule`` is the longest one that fits, or null; ``verdict`` is the rule's,
    else the trees'. A null or malformed address has an empty host and path and
    is judged by the trees. Where the rules label nothing, all is allowed;
    where they label everything alike, the rest gets the same verdict. Equal
    addresses get equal verdicts, and repeated rows stay.
    """
    host, path = split_url(F.col("url"))
    judged = (pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"))
              .withColumns({"host": host, "path": path})
              .withColumn("found", find_rule(F.col("host"), F.col("path"), rules)))
    columns = ["page_id", "host", "path", F.col("found.rule").alias("rule")]
    labelled = judged.where("found is not null").select(
        "url", "host", (F.col("found.verdict") == BLOCK).cast("double").alias("label"))
    count, blocked = labelled.agg(F.count(F.lit(1)), F.avg("label")).first()
    if not count or blocked in (0.0, 1.0):
        rest = BLOCK if count and blocked else ALLOW
        return judged.select(*columns, F.coalesce("found.verdict", F.lit(rest)).alias("verdict"))

    shares = _suffix_shares(labelled, blocked)
    lexical = F.arrow_udf(lexical_features, "array<double>")(F.col("url"))
    suffixes = F.array(*(F.get(share, slot) for share, slot in zip(shares, _slots(F.col("host")))))
    features = array_to_vector(F.concat(lexical, suffixes))
    drawn = F.pmod(F.xxhash64("url"), F.lit(1 << 40)) < min(1.0, learned / count) * float(1 << 40)
    # Equal addresses are drawn together, so one that fills the table is kept as a weight.
    sample = materialize(labelled.where(drawn).groupBy("url", "host", "label")
                         .agg(F.count(F.lit(1)).cast("double").alias("weight"))
                         .select(features.alias("features"), "label", "weight").coalesce(8))
    if sample.select("label").distinct().count() < 2:
        rest = BLOCK if blocked > 0.5 else ALLOW
        return judged.select(*columns, F.coalesce("found.verdict", F.lit(rest)).alias("verdict"))
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1,
                          weightCol="weight").fit(sample)
    verdict = F.when(F.col("prediction") == 1.0, BLOCK).otherwise(ALLOW)
    return (model.transform(judged.withColumn("features", features))
            .select(*columns, F.coalesce("found.verdict", verdict).alias("verdict")))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every stored page's address."""
    return judge_urls(spark.read.parquet(table_path(tables_dir, "pages")))
