"""Quality rules whose thresholds keep false rejection under control.

Each language gets one rule: a measure and a cutoff at which documents are rejected. A
cutoff may be used only if labelled good documents prove, by an exact binomial test, that it
rejects at most a set share of good documents in that language. All cutoffs of all languages
are tested together, with Holm's correction, so every rule in use keeps its promise at once
with the confidence asked for. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaxcover.runtime import broadcast_if_small, scratch_dir

#: Highest share of good documents that a language's rule may reject.
FALSE_REJECTION = 0.05

#: Chance that any rule in use breaks that limit.
ERROR_RATE = 0.05

#: Bad documents that a rule must catch for every good one it rejects.
WORTH = 10

#: Cutoffs that are tested, by measure.
CUTOFFS = {
    "symbols_per_word": [0.05, 0.1, 0.2, 0.3, 0.5, 1.0, 2.0],
    "repeated_lines_per_word": [0.005, 0.01, 0.02, 0.05, 0.1],
    "repeated_words_share": [0.1, 0.2, 0.3, 0.4],
}

_GAP = r"[\\x20\\x09-\\x0D]+"

# Nested transforms over one-element arrays give a value a name, so it is computed once.
_REPEATED = f"""
transform(array(transform(w, (x, i) -> if(i < size(w) - 2, xxhash64(x, w[i + 1], w[i + 2]), null))), h ->
  if(size(w) < 4 or size(array_distinct(h)) = size(w) - 1, 0,
    transform(array(sort_array(transform(slice(h, 1, size(w) - 2), (x, i) -> struct(x as k, i as i)))), s ->
      size(array_distinct(flatten(transform(
        filter(s, (x, i) -> (i > 0 and s[greatest(i - 1, 0)].k = x.k) or (i < size(s) - 1 and s[least(i + 1, size(s) - 1)].k = x.k)),
        x -> array(x.i, x.i + 1, x.i + 2)))))
    )[0]
  ))[0]"""


def text_measures(documents: DataFrame) -> DataFrame:
    """Counts over whole texts: words, their characters, symbols, repeated lines and words.

    A word is a run without ASCII white space. ``n_repeat_words`` counts the words in
    3-word windows that the text has more than once. A null text has none of these.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = F.expr(f"""transform(array(filter(split(coalesce(text, ''), '{_GAP}'), x -> x <> '')), w -> struct(
        size(w) as n_words, aggregate(w, 0L, (n, x) -> n + length(x)) as word_chars, {_REPEATED} as n_repeat_words))[0]""")
    repeated = F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0]
    rows = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), counts.alias("c"), repeated.alias("n_dup_lines"),
                            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"))
    columns = {"n_words": "c.n_words", "word_chars": "c.word_chars", "n_symbols": "n_symbols", "n_dup_lines": "n_dup_lines",
               "n_repeat_words": "c.n_repeat_words"}
    return rows.select("doc_id", "stratum", *(F.col(c).cast("long").alias(name) for name, c in columns.items()))


def _measure(name: str) -> F.Column:
    words = F.greatest("n_words", F.lit(1))
    return F.col({"symbols_per_word": "n_symbols", "repeated_lines_per_word": "n_dup_lines",
                  "repeated_words_share": "n_repeat_words"}[name]) / words


def binomial_tail(n: str, k: str, share: float) -> F.Column:
    """Chance of at most ``k`` hits in ``n`` trials that each hit with probability ``share``.

    Terms are summed relative to the largest so far, so none underflows.
    """
    return F.expr(f"""transform(array(aggregate(sequence(0, cast({k} as int)),
        named_struct('term', cast({n} as double) * ln(1 - {share}D), 'top', double('-infinity'), 'sum', 0D),
        (a, i) -> transform(array(if(i = 0, a.term, a.term + ln(({n} - i + 1D) / i) + ln({share}D / (1 - {share}D)))), t ->
            named_struct('term', t, 'top', greatest(a.top, t),
                         'sum', a.sum * exp(a.top - greatest(a.top, t)) + exp(t - greatest(a.top, t))))[0])),
        r -> least(1D, exp(r.top) * r.sum))[0]""")


def certified_rules(labelled: DataFrame, false_rejection: float = FALSE_REJECTION, error_rate: float = ERROR_RATE) -> DataFrame:
    """One rule for each language that has enough labels to prove one.

    ``labelled`` has the measures of documents that pass the basic checks, and ``quality``
    (1 good, 0 bad). Returns ``stratum``, ``measure`` and ``cutoff``. Among the proven
    cutoffs the one that catches most bad documents wins; of equals the mildest.
    """
    tests = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.lit(c).alias("cutoff"), (_measure(m) >= c).alias("hit"))
                                for m, cuts in CUTOFFS.items() for c in cuts)))
    counts = (labelled.where("quality in (0, 1)").select("stratum", "quality", tests.alias("t"))
              .groupBy("stratum", "t.measure", "t.cutoff")
              .agg(F.count_if(F.expr("quality = 1")).alias("good"), F.count_if(F.expr("t.hit and quality = 1")).alias("lost"),
                   F.count_if(F.expr("t.hit and quality = 0")).alias("caught")))
    # one row for each language and cutoff: these windows stay small
    order = Window.orderBy("chance", "stratum", "measure", "cutoff")
    everything = Window.partitionBy()
    tested = (counts.withColumn("chance", binomial_tail("good", "lost", false_rejection))
              .withColumn("limit", error_rate / (F.count("*").over(everything) - F.row_number().over(order) + 1))
              .withColumn("failed", F.max(F.col("chance") > F.col("limit")).over(order)))
    gain = F.col("caught") - WORTH * F.col("lost")
    best = F.max_by(F.struct("measure", "cutoff"), F.struct(gain, F.col("cutoff"), F.col("measure")))
    return (tested.where(~F.col("failed") & (gain > 0)).groupBy("stratum").agg(best.alias("rule"))
            .select("stratum", "rule.measure", "rule.cutoff"))


def quality_verdicts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Decide for every document whether its quality is good enough.

    ``documents`` needs ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id`` and
    ``quality``, and may hold nulls and repeated rows; other columns are ignored. Returns
    ``doc_id``, the five counts of ``text_measures``, ``base_failed`` (fewer than 50 words,
    or more than half of them in repeated windows) and ``kept``. A language without enough
    labels, a null one included, has no rule of its own: all that pass the basic checks are
    kept. Null and empty texts fail those. An empty table gives none.
    """
    spark = documents.sparkSession
    folder = scratch_dir(spark, "text-measures")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    text_measures(documents).withColumn("base_failed", failed).write.parquet(folder)
    measures = spark.read.parquet(folder)
    marks = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rules = certified_rules(measures.where("not base_failed").join(marks, "doc_id"))
    value = F.coalesce(*(F.when(F.col("measure") == m, _measure(m)) for m in CUTOFFS))
    rejected = F.coalesce(value >= F.col("cutoff"), F.lit(False))
    return (measures.join(broadcast_if_small(rules), "stratum", "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & ~rejected).alias("kept")))
