"""Quality rules: repetition limits, and divergence from the usual text of a language.

Fixed limits reject texts that are very short or mostly repeated passages.  The others are compared with
their language: how a document's characters spread over classes (letters, digits, marks ...) and how often
it uses the language's commonest words are two histograms, and each has a Jensen-Shannon distance (0 alike,
1 disjoint) from the mean histogram of all documents of that language.  Documents beyond ``LIMITS`` are
rejected.  The histogram of a short text is partly chance, so its limit is wider by the distance that chance
alone is expected to make.  Each language's commonest words are found in its own documents.

All work is done by Spark's own expressions, on whole texts.  Null and empty texts have no words and are
rejected.  A null language is a language of its own.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.rows import digest, is_row
from sectorscope.operators.sizing import broadcast_if_small
from sectorscope.session import scratch_path
from sectorscope.sources.tables import write_and_reload

SPACE = r"\x20\x09-\x0D"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED = 30  # percent
LIMITS = {"classes": 0.35, "words": 0.27}
COMMON_WORDS = 10
TRACKED_WORDS = 10000  # by the sketch that finds the commonest: its counts are off by a few thousandths of a percent of all words
SIZES = {"classes": "word_chars", "words": "n_words"}  # what each histogram counts
BINS = {"classes": 5, "words": COMMON_WORDS + 1}
ENOUGH = 100  # the limits hold as they are from this size on


def after(values: str, steps: int) -> Column:
    """The array without its first ``steps`` elements."""
    return F.slice(values, F.lit(steps + 1), F.greatest(F.size(values) - steps, F.lit(0)))


def joined_hashes(values: str, steps: int) -> Column:
    """Hash of each element with the one ``steps`` later, as far as there is one."""
    pairs = F.zip_with(values, after(values, steps), lambda a, b: F.xxhash64(a, b))
    return F.slice(pairs, F.lit(1), F.greatest(F.size(values) - steps, F.lit(0)))


def with_repeated_words(texts: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words inside a window of eight words that the text holds twice or more.

    The steps are columns of their own, so that each array is made once.  Only texts in which a window
    repeats are sorted.
    """
    windows = texts.withColumn("_one", F.transform("_words", lambda w: F.xxhash64(w)))
    for width, (last, name) in zip((1, 2, 4), (("_one", "_two"), ("_two", "_four"), ("_four", "_eight"))):
        windows = windows.withColumn(name, joined_hashes(last, width))
    repeats = F.size(F.array_distinct("_eight")) < F.size("_eight")
    placed = F.array_sort(F.transform("_eight", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    windows = windows.withColumn("_placed", F.when(repeats, placed))
    twins = F.zip_with("_placed", after("_placed", 1), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    windows = windows.withColumn(
        "_starts", F.array_sort(F.array_distinct(F.flatten(F.filter(twins, lambda t: t.isNotNull()))))
    )
    covered = F.zip_with("_starts", after("_starts", 1), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.aggregate(covered, F.lit(0).cast("bigint"), lambda n, c: n + c)
    return windows.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("bigint")))


def chars_of(text: Column, klass: str) -> Column:
    """Number of code points in ``text`` that belong to a character class."""
    return F.length(F.regexp_replace(text, f"[^{klass}]+", "")).cast("long")


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{SPACE}]+"), "")


def common_words(docs: DataFrame) -> DataFrame:
    """``_lang, _common``: hashes of the commonest words of each language."""
    words = docs.select("lang", F.explode(words_of(F.col("text"))).alias("word"))
    top = words.groupBy(F.col("lang").alias("_lang")).agg(F.expr(f"approx_top_k(word, {COMMON_WORDS}, {TRACKED_WORDS})").alias("top"))
    return top.select("_lang", F.transform("top", lambda t: F.xxhash64(t["item"])).alias("_common"))


def measured(docs: DataFrame) -> DataFrame:
    """Counts and both histograms of every document."""
    text = F.col("_rare")
    texts = docs.select("doc_id", "lang", F.coalesce(docs["text"], F.lit("")).alias("_text"))
    texts = texts.withColumn("_words", words_of(F.col("_text")))
    texts = texts.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike(f"[^{SPACE}]")))
    # Marks, capitals and digits are few: they are counted in what is left without all else.
    texts = texts.withColumn("_rare", F.regexp_replace("_text", rf"[a-z{SPACE}\x{{80}}-\x{{10FFFF}}]+", ""))
    common = broadcast_if_small(write_and_reload(common_words(docs), scratch_path(docs.sparkSession, "words")))
    texts = texts.join(common, texts["lang"].eqNullSafe(common["_lang"]), "left")
    counts = with_repeated_words(texts).select(
        "doc_id",
        "lang",
        digest(F.col("_text")).alias("digest"),
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        chars_of(text, "#*$%&|<>").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        chars_of(text, "0-9").alias("_digits"),
        chars_of(text, "A-Z").alias("_capitals"),
        chars_of(text, r".,;:!?'\"()\[\]{}=_/\\@+-").alias("_marks"),
        *[
            F.coalesce(F.size("_one") - F.size(F.array_remove("_one", F.get("_common", F.lit(k)))), F.lit(0)).alias(f"_w{k}")
            for k in range(COMMON_WORDS)
        ],
    )
    rest = F.col("word_chars") - F.col("n_symbols") - F.col("_digits") - F.col("_capitals") - F.col("_marks")
    named = sum((F.col(f"_w{k}") for k in range(1, COMMON_WORDS)), F.col("_w0"))
    return counts.select(
        "doc_id", "lang", "digest", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        shares(F.array("n_symbols", "_digits", "_capitals", "_marks", rest), F.col("word_chars")).alias("classes"),
        shares(F.array(*[f"_w{k}" for k in range(COMMON_WORDS)], F.col("n_words") - named), F.col("n_words")).alias("words"),
    )


def shares(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda n: n / F.greatest(total, F.lit(1)))


def distance(p: str, q: str) -> Column:
    """Jensen-Shannon distance of two histograms."""

    def term(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    total = F.aggregate(F.zip_with(p, q, lambda a, b: term(a, b) + term(b, a)), F.lit(0.0), lambda s, t: s + t)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def mean_histogram(name: str) -> Column:
    return F.array(*[F.avg(F.get(name, F.lit(i))) for i in range(BINS[name])]).alias(f"usual_{name}")


def limit_for(name: str) -> Column:
    """The limit of a distance.  ``n`` draws from a histogram are expected at a squared distance of (bins - 1) / (8 n ln 2) from it."""
    chance = F.greatest(1 / F.greatest(F.col(SIZES[name]), F.lit(1)) - 1 / ENOUGH, F.lit(0.0))
    return F.sqrt(LIMITS[name] ** 2 + (BINS[name] - 1) / (8 * log(2)) * chance)


def judged_rows(docs: DataFrame) -> DataFrame:
    """What ``judge`` gives, with the language and the text's digest, which tell rows of one ``doc_id`` apart.

    The measures are written once to the shared scratch folder, as the languages' means need them all.
    """
    found = write_and_reload(measured(docs), scratch_path(docs.sparkSession, "quality"))
    usual = found.where(F.col("n_words") >= MIN_WORDS).groupBy("lang").agg(*map(mean_histogram, LIMITS))
    usual = broadcast_if_small(usual.withColumnRenamed("lang", "_lang"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    judged = found.join(usual, found["lang"].eqNullSafe(usual["_lang"]), "left").select(
        "lang", "digest", "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        *[F.when(F.col("n_words") >= MIN_WORDS, distance(n, f"usual_{n}")).alias(f"{n}_distance") for n in LIMITS],
    )
    unusual = [F.coalesce(F.col(f"{n}_distance") > limit_for(n), F.lit(False)) for n in LIMITS]
    return judged.select("*", (~F.col("base_failed") & ~unusual[0] & ~unusual[1]).alias("kept"))


def judge(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, whether the fixed limits reject it, its distances, and the verdict ``kept``."""
    return judged_rows(docs).drop("lang", "digest")


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that the rules reject; all columns stay as they are."""
    rejected = judged_rows(docs).where(~F.col("kept")).select(
        F.col("doc_id").alias("_doc_id"), F.col("digest").alias("_digest"), F.col("lang").alias("_lang")
    )
    rejected = broadcast_if_small(write_and_reload(rejected, scratch_path(docs.sparkSession, "rejected")))
    return docs.join(rejected, is_row(docs, rejected) & docs["lang"].eqNullSafe(rejected["_lang"]), "left_anti")
