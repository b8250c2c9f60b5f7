"""Quality rules: fixed limits, then multivariate outliers.

A document fails the fixed limits with fewer than 50 words, or when more than
half of its words stand in three-word runs that its text repeats.  The others
are described by four statistics (word length, symbols per word, share of
repeated lines, share of repeated words).  Per language and source, the centre
and covariance of the densest three quarters of the documents are found by
concentration steps, which never raise the covariance determinant, and
documents far from that centre are rejected by their Mahalanobis distance.

Everything is column expressions and grouped sums.  Documents of a source with
few usable documents are held against their whole language, those of a language
with few against all documents.  Nulls in
``lang`` or ``source`` form groups of their own.  A null or empty text has no
words and fails.  Rows keep their number, also with equal ids.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkaudit.sources.stored import StoredTables
from linkaudit.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
#: Usable documents that a group needs for an estimate of its own.
MIN_GROUP = 200
#: Share of a group's documents that its estimate rests on.
CORE = 0.75
STEPS = 4
#: Squared distance that one in a thousand normal documents exceeds.
CUTOFF = 18.47
#: Least standard deviation of each statistic, so that a rare symbol or a
#: repeated line is no outlier where most documents have none.
LEAST = {"word_length": 0.1, "symbols": 0.08, "dup_lines": 0.15, "repeats": 0.15}

_STATS = list(LEAST)
_SPACE = r"[ \t-\r]+"


def _repeated(words: Column) -> Column:
    """Words in three-word runs that occur twice or more, each word once."""
    runs = F.slice(F.transform(words, lambda w, i: F.struct(
        F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("run"), i.alias("at"))),
        1, F.greatest(F.size(words) - 2, F.lit(0)))
    return F.sort_array(runs)


def _covered(runs: Column) -> Column:
    """From sorted runs: how many words the repeated ones cover."""
    same = lambda run, i: F.coalesce(F.get(runs, i)["run"] == run["run"], F.lit(False))
    starts = F.sort_array(F.transform(F.filter(runs, lambda run, i: same(run, i + 1) | ((i > 0) & same(run, i - 1))),
                                      lambda run: run["at"]))
    return F.aggregate(starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda found, at: F.struct(
        (at + 3).alias("end"), (found["n"] + at + 3 - F.greatest(at, found["end"])).alias("n")), lambda found: found["n"])


def text_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source) with the word, symbol, line and repeat counts."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", "lang", "source", text.alias("text"),
                        F.filter(F.split(text, _SPACE), lambda w: w != "").alias("words"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"))
    counted = split.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated(F.col("words")).alias("runs"))
    return counted.withColumn("n_repeat_words", _covered(F.col("runs")).cast("long")).drop("runs")


def _parts() -> list[Column]:
    """Groups a document belongs to, the finest first."""
    return [F.xxhash64(F.lit(2), "lang", "source"), F.xxhash64(F.lit(1), "lang"), F.xxhash64(F.lit(0))]


def _with_part(docs: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add ``part``: the finest group of each document that has an estimate."""
    known = estimates.select(F.col("part").alias("known"))
    for k, part in enumerate(_parts()):
        docs = docs.withColumn("own", part).join(known, F.col("own") == F.col("known"), "left") \
            .withColumnRenamed("known", f"part_{k}").drop("own")
    return docs.withColumn("part", F.coalesce(*(f"part_{k}" for k in range(len(_parts())))))


def _core_factor() -> float:
    """Makes the covariance of the core that of all normal documents; for four
    statistics the distribution functions have a closed form."""
    low, high = 0.0, 100.0
    while high - low > 1e-9:
        half = (low + high) / 4
        if 1 - math.exp(-half) * (1 + half) < CORE:
            low = half * 2
        else:
            high = half * 2
    return CORE / (1 - math.exp(-half) * (1 + half + half * half / 2))


def _pairs() -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(_STATS)) for j in range(i + 1)]


def _factored(estimates: DataFrame) -> DataFrame:
    """Replace covariances c_i_j by the entries l_i_j of their triangular root."""
    for i, j in _pairs():
        rest = F.col(f"c_{i}_{j}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
        estimates = estimates.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(LEAST[_STATS[i]] ** 2 / 4)))
                                         if i == j else rest / F.col(f"l_{j}_{j}"))
    return estimates.drop(*(f"c_{i}_{j}" for i, j in _pairs()))


def _start(docs: DataFrame) -> DataFrame:
    """Medians and quartile distances."""
    found = docs.groupBy("part").agg(F.count(F.lit(1)).alias("size"), *(F.percentile_approx(s, [0.25, 0.5, 0.75], 1000).alias(s) for s in _STATS))
    found = found.where((F.col("size") >= MIN_GROUP) | (F.col("part") == _parts()[-1]))
    spread = lambda i: F.pow((F.col(_STATS[i])[2] - F.col(_STATS[i])[0]) / 1.349, 2) + LEAST[_STATS[i]] ** 2
    return _factored(found.select("part", *(F.col(s)[1].alias(f"m_{i}") for i, s in enumerate(_STATS)), *(
        (spread(i) if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i, j in _pairs())))


def _distances(docs: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance."""
    columns = docs.columns
    docs = docs.join(estimates, "part", "left")
    for i, stat in enumerate(_STATS):
        rest = F.col(stat) - F.col(f"m_{i}") - sum((F.col(f"l_{i}_{k}") * F.col(f"y_{k}") for k in range(i)), F.lit(0.0))
        docs = docs.withColumn(f"y_{i}", rest / F.col(f"l_{i}_{i}"))
    return docs.select(*columns, sum((F.pow(f"y_{i}", F.lit(2)) for i in range(len(_STATS))), F.lit(0.0)).alias("distance"))


def _step(docs: DataFrame, estimates: DataFrame) -> DataFrame:
    """Centre and covariance of the documents nearest to the last estimate."""
    measured = _distances(docs, estimates)
    limits = measured.groupBy("part").agg(F.percentile_approx("distance", CORE, 1000).alias("limit"))
    core = measured.join(limits, "part").where(F.col("distance") <= F.col("limit"))
    found = core.groupBy("part").agg(*(F.avg(s).alias(f"m_{i}") for i, s in enumerate(_STATS)), *(
        F.covar_pop(_STATS[i], _STATS[j]).alias(f"v_{i}_{j}") for i, j in _pairs()))
    factor = _core_factor()
    return _factored(found.select("part", *(f"m_{i}" for i in range(len(_STATS))), *(
        (F.col(f"v_{i}_{j}") * factor + (LEAST[_STATS[i]] ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}")
        for i, j in _pairs())))


def judge(docs: DataFrame) -> DataFrame:
    """One row per document with its counts, ``base_failed``, ``distance``
    (null if the fixed limits failed) and ``kept``."""
    store = StoredTables(docs.sparkSession, "quality")
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    counted = text_statistics(docs).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words")))
    counted = store.save(counted.withColumns({
        "word_length": F.log(F.greatest(share("word_chars", "n_words"), F.lit(1.0))),
        "symbols": F.log1p(share("n_symbols", "n_words")), "dup_lines": share("n_dup_lines", "n_lines"),
        "repeats": share("n_repeat_words", "n_words")}), "counts")
    usable = store.save(counted.where(~F.col("base_failed")).select(F.explode(F.array(*_parts())).alias("part"), *_STATS),
                        "usable")
    estimates = store.save(_start(usable), "estimates-0")
    for k in range(1, STEPS + 1):
        estimates = store.save(_step(usable, estimates), f"estimates-{k}")
    judged = _distances(_with_part(counted, estimates), estimates)
    distance = F.when(~F.col("base_failed"), F.col("distance"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         F.coalesce(distance <= CUTOFF, F.lit(False)).alias("kept"), distance.alias("distance"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every document."""
    return judge(read_table(spark, folder, "documents"))
