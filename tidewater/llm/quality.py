"""Quality rules: text statistics and a decision list learned from labelled documents.

Everything runs as Spark expressions. Fixed limits turn away texts that are
too short or repeat themselves; for the rest, sequential covering learns an
ordered list of rules, each a few thresholds that must all hold, and returns
it as one conditional expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import materialize
from tidewater.sources.tables import table_path

LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of words
CUTS = 20
MOST_RULES, MOST_CONDITIONS = 8, 3
LEAST_PRECISION = 0.9
_BLANKS = "\t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
# What the learned rules may test, as ratios that do not depend on a text's length.
FEATURES = {
    "symbols_per_word": "n_symbols / n_words",
    "mean_word_length": "word_chars / n_words",
    "duplicate_lines_per_word": "n_dup_lines / n_words",
    "repeated_share": "n_repeat_words / n_words",
    "n_words": "double(n_words)",
}

Condition = tuple[str, str, float]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words inside a run of three words that occurs at least twice in the array."""

    def covered(runs: Column) -> Column:
        ordered = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(s: Column) -> Column:
            twin = F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"])
                            | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))
            return F.array_sort(F.transform(twin, lambda x: x["i"]))

        return _let(_let(ordered, positions), lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x,
                                                                     F.lit(3)))),
            F.lit(0), lambda total, x: total + x))

    def of_runs(runs: Column) -> Column:
        distinct = F.size(F.array_distinct(runs))
        return F.when(distinct == F.size(runs), F.lit(0)).otherwise(covered(runs))

    # The second and third word of a run are read by their place in the array.
    runs = _let(words, lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
        lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))))
    return _let(runs, of_runs)


def text_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts over each whole text; a null text has none of anything."""
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(F.translate(body, _BLANKS, " " * len(_BLANKS)), " "), "")
    counted = _let(words, lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("r")))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    repeated_lines = _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    length = F.char_length(body)
    return docs.select(
        F.col(doc_id).alias("doc_id"), counted.alias("_w"),
        F.char_length(F.translate(body, _BLANKS + " ", "")).cast("long").alias("word_chars"),
        (length - F.char_length(F.translate(body, _SYMBOLS, ""))).cast("long").alias("n_symbols"),
        repeated_lines.cast("long").alias("n_dup_lines"),
    ).select("doc_id", F.col("_w.n").cast("long").alias("n_words"), "word_chars", "n_symbols",
             "n_dup_lines", F.col("_w.r").cast("long").alias("n_repeat_words"))


def holds(rule: list[Condition]) -> Column:
    """True where all of a rule's thresholds hold; an empty rule always does."""
    out = F.lit(True)
    for feature, side, cut in rule:
        value = F.expr(FEATURES[feature])
        out = out & ((value > cut) if side == ">" else (value <= cut))
    return F.coalesce(out, F.lit(False))


def as_expression(rules: list[list[Condition]]) -> Column:
    """False for rows that any rule turns away, tested in order; true for the rest."""
    out = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        out = out.when(holds(rule), F.lit(False))
    return out.otherwise(F.lit(True))


def _counts(rows: DataFrame, cuts: dict[str, list[float]]) -> dict[Condition, tuple[int, int]]:
    """Poor and good rows that each threshold admits, from one pass over the rows."""
    bins = [F.struct(F.lit(name).alias("f"), sum((F.expr(FEATURES[name]) > c).cast("int")
                                                 for c in values).alias("b"))
            for name, values in cuts.items() if values]
    table = (rows.select("poor", F.explode(F.array(*bins)).alias("x")).groupBy("x.f", "x.b")
             .agg(F.sum("poor").alias("poor"), F.sum(1 - F.col("poor")).alias("good")).collect())
    out = {}
    for name, values in cuts.items():
        own = [r for r in table if r["f"] == name]
        for i, cut in enumerate(values):
            for side, part in ((">", [r for r in own if r["b"] > i]),
                               ("<=", [r for r in own if r["b"] <= i])):
                out[name, side, cut] = (sum(r["poor"] for r in part), sum(r["good"] for r in part))
    return out


def _grow(rows: DataFrame, cuts: dict[str, list[float]]) -> list[Condition]:
    """Add the threshold that gains most information until no good row is left."""
    rule: list[Condition] = []
    before = None
    while len(rule) < MOST_CONDITIONS:
        counts = _counts(rows.where(holds(rule)), cuts)
        if before is None:
            before = next(((a[0] + b[0], a[1] + b[1]) for (n, s, c), a in counts.items()
                           if s == ">" for b in [counts[n, "<=", c]]), (0, 0))
        if not before[0] or not before[1]:
            break
        prior = math.log2(before[0] / sum(before))
        gain = {c: p * (math.log2(p / (p + g)) - prior) for c, (p, g) in counts.items() if p}
        best = max(gain, key=lambda c: (gain[c], c), default=None)
        if best is None or gain[best] <= 1e-9:
            break
        rule.append(best)
        before = counts[best]
    return rule


def learn_rules(labelled: DataFrame) -> list[list[Condition]]:
    """Learn rules from statistics with a column ``poor`` (1 poor, 0 good).

    Two thirds of the rows grow a rule, the rest prune its last thresholds and
    decide whether it is precise enough to stay. Rows that a rule covers leave
    before the next one is learned. Only counts per threshold reach the
    driver, so all labelled rows are used at any size.
    """
    names = list(FEATURES)
    points = [i / CUTS for i in range(CUTS)]
    found = labelled.agg(*(F.percentile_approx(F.expr(FEATURES[n]), points, 10_000).alias(n)
                           for n in names), *(F.percentile_approx(F.when(
                               F.col("poor") == 1, F.expr(FEATURES[n])), points, 10_000)
                               .alias(f"{n}_poor") for n in names)).first()
    cuts = {n: sorted({*(found[n] or []), *(found[f"{n}_poor"] or [])}) for n in names}
    grows = F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0
    rules: list[list[Condition]] = []
    while any(cuts.values()) and len(rules) < MOST_RULES:
        left = labelled.where(as_expression(rules))
        rule = _grow(left.where(grows), cuts)
        if not rule:
            break
        parts = [rule[:i + 1] for i in range(len(rule))]
        tested = left.where(~grows).agg(*(F.sum(F.when(holds(p), x)).alias(f"{n}{i}")
                                          for i, p in enumerate(parts)
                                          for n, x in (("poor", F.col("poor")),
                                                       ("all", F.lit(1))))).first()
        worth = [((2 * (tested[f"poor{i}"] or 0) / n - 1) if (n := tested[f"all{i}"]) else -1, -i)
                 for i in range(len(parts))]
        value, place = max(worth)
        if (value + 1) / 2 < LEAST_PRECISION:
            break
        rules.append(parts[-place])
    return rules


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of each document.

    ``labels`` holds doc_id and quality (0 poor, 1 good); rows without either
    teach nothing. Without labels, only the fixed limits decide.
    """
    base = ((F.col("n_words") < LEAST_WORDS)
            | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    measured = materialize(text_statistics(docs).withColumn("base_failed", base))
    known = labels.select("doc_id", (1 - F.col("quality")).cast("int").alias("poor")) \
        .where("doc_id is not null and poor is not null")
    labelled = materialize(measured.where(~F.col("base_failed")).join(known, "doc_id"))
    verdict = as_expression(learn_rules(labelled))
    return measured.withColumn("kept", ~F.col("base_failed") & verdict)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document, with rules learned from the labels."""
    return judge_quality(spark.read.parquet(table_path(tables_dir, "documents")),
                         spark.read.parquet(table_path(tables_dir, "labels")))
