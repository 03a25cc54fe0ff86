"""Dictionary matching: whole-word phrases in free text, and email domains by longest suffix.

Phrase matching is an equi-join, never a regex alternation or a ``contains`` theta join: the words of
each text are joined to the first words of the dictionary's phrases, and only where one starts are
windows of those phrases' lengths cut and joined to the normalized dictionary on the phrase text.  The cost is linear in the text and does
not grow with the dictionary; a dictionary of proven small size is broadcast, a larger one is
joined by a shuffle on the phrase without any change here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.functions.text import domain_suffixes, email_domain, normalized_domain, tokens
from sectorscope.operators.sizing import broadcast_if_small


def normalize_dictionary(dictionary: DataFrame, phrase: str = "phrase", values: list[str] | None = None) -> DataFrame:
    """Dictionary rows as ``(phrase, n_tokens, *values)`` with normalized, de-duplicated phrases.

    Phrases without any token are dropped; rows equal after normalization count once.
    """
    values = values if values is not None else [c for c in dictionary.columns if c != phrase]
    toks = tokens(phrase)
    return (
        dictionary.select(toks.alias("_toks"), *values)
        .where(F.size("_toks") > 0)
        .select(F.array_join("_toks", " ").alias("phrase"), F.size("_toks").alias("n_tokens"), *values)
        .distinct()
    )


def phrase_lengths(norm_dictionary: DataFrame) -> list[int]:
    """Distinct phrase lengths (in tokens) of a normalized dictionary: a handful of small ints."""
    return sorted(r[0] for r in norm_dictionary.select("n_tokens").distinct().collect())


def word_windows(toks: Column, lengths: list[int]) -> Column:
    """Array of struct(pos, n_tokens, phrase) for every run of ``lengths`` consecutive tokens.

    ``toks`` must be a column reference (not an expression), so the tokenizer runs once per text
    rather than once per window.  ``pos`` is the 0-based position of the run's first token.
    """
    n = F.size(toks)
    lens = F.array(*[F.lit(k) for k in lengths])
    per_start = F.transform(
        F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
        lambda p: F.transform(
            F.filter(lens, lambda k: p + k <= n),
            lambda k: F.struct(
                p.alias("pos"),
                k.alias("n_tokens"),
                F.array_join(F.slice(toks, p + 1, k), " ").alias("phrase"),
            ),
        ),
    )
    return F.when(n > 0, F.flatten(per_start))


def first_words(norm_dictionary: DataFrame) -> DataFrame:
    """``(first, n_tokens)``: the words that phrases start with, and how long those phrases are."""
    return norm_dictionary.select(F.substring_index("phrase", " ", 1).alias("first"), "n_tokens").distinct()


def match_phrases(
    df: DataFrame,
    text: str | Column,
    dictionary: DataFrame,
    keep: list[str] | None = None,
    lengths: list[int] | None = None,
) -> DataFrame:
    """Every dictionary phrase found as whole words in ``text``.

    ``dictionary`` must be normalized (``normalize_dictionary``).  Returns one row per match and
    dictionary row: ``keep`` columns of ``df``, then ``pos``, ``phrase``, ``n_tokens`` and the
    dictionary's value columns.  Nested and overlapping matches are all kept.
    """
    keep = keep if keep is not None else ["login"]
    text_col = F.col(text) if isinstance(text, str) else text
    lengths = lengths if lengths is not None else phrase_lengths(dictionary)
    if not lengths:
        lengths = [1]
    starts = (
        df.select(*keep, tokens(text_col).alias("_toks"))
        .select(*keep, "_toks", F.posexplode("_toks").alias("pos", "first"))
        .select(*keep, "pos", "first", F.slice("_toks", F.col("pos") + 1, max(lengths)).alias("_next"))
    )
    windows = (
        starts.join(broadcast_if_small(first_words(dictionary)), "first")
        .where(F.col("n_tokens").isin(lengths) & (F.size("_next") >= F.col("n_tokens")))
        .select(*keep, "pos", "n_tokens", F.array_join(F.slice("_next", F.lit(1), F.col("n_tokens")), " ").alias("phrase"))
    )
    lookup = broadcast_if_small(dictionary)
    return windows.join(lookup, on=["phrase", "n_tokens"], how="inner").select(
        *keep, "pos", "phrase", "n_tokens", *[c for c in dictionary.columns if c not in ("phrase", "n_tokens")]
    )


def keep_longest(matches: DataFrame, group: list[str], pos: str = "pos", n_tokens: str = "n_tokens") -> DataFrame:
    """Drop matches whose token span lies inside a strictly longer match of the same group.

    Matches with equal spans are all kept.  Works per group on the list of its spans (a group's
    spans are those of one text), so there is no join and no pair of matches is emitted.
    """
    span = F.struct(F.col(pos).alias("s"), F.col(n_tokens).alias("n"))
    with_spans = matches.withColumn("_spans", F.collect_set(span).over(Window.partitionBy(*group)))
    covered = F.exists(
        "_spans",
        lambda o: (o["n"] > F.col(n_tokens))
        & (o["s"] <= F.col(pos))
        & (o["s"] + o["n"] >= F.col(pos) + F.col(n_tokens)),
    )
    return with_spans.where(~covered).drop("_spans")


def normalize_domains(domains: DataFrame, values: list[str] | None = None) -> DataFrame:
    """Email-domain dictionary as ``(domain, *values)`` with trimmed, lower-cased domains."""
    values = values if values is not None else [c for c in domains.columns if c != "domain"]
    return (
        domains.select(normalized_domain("domain").alias("domain"), *values)
        .where(F.length("domain") > 0)
        .distinct()
    )


def match_domains(
    df: DataFrame,
    email: str | Column,
    domains: DataFrame,
    key: str = "login",
    keep: list[str] | None = None,
) -> DataFrame:
    """Dictionary rows of the longest dictionary domain that the address's domain equals or ends in.

    ``domains`` must be normalized (``normalize_domains``).  One row per ``key`` and distinct value
    tuple of that longest domain; unusable, null and unmatched addresses give no row.  The only
    shuffle is on the matched rows (at most one per domain label per address).
    """
    keep = keep if keep is not None else []
    email_col = F.col(email) if isinstance(email, str) else email
    suffixes = df.select(key, *keep, F.posexplode(domain_suffixes(email_domain(email_col))).alias("_depth", "domain"))
    lookup = broadcast_if_small(domains)
    values = [c for c in domains.columns if c != "domain"]
    hits = suffixes.join(lookup, on="domain", how="inner")
    # The longest matching dictionary domain is the one found at the smallest suffix depth.
    best = hits.withColumn("_best", F.min("_depth").over(Window.partitionBy(key)))
    return best.where(F.col("_depth") == F.col("_best")).select(key, *keep, "domain", *values).distinct()

