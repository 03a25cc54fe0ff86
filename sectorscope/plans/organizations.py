"""Organization-level views over free company texts: alias groups of logins, spelling variants of
company names, and fuzzy resolution of unmatched company texts to dictionary organizations.

None of these emits all pairs of a group.  Alias groups are connected components over the small
graph of distinct company keys and email domains; spelling variants pair texts only through keys
whose group size is bounded by the text length; fuzzy resolution compares slices of the texts with
blocks of the dictionary, each pair of them in one task that gives one phrase per text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.functions.text import BLANK_WORD, as_col, email_domain, normalized_phrase, trim_space
from sectorscope.operators.components import connected_components
from sectorscope.operators.matching import match_phrases, normalize_dictionary
from sectorscope.operators.sizing import broadcast_if_small
from sectorscope.session import ensure_checkpoint_dir

# Email domains used by this many of the most common addresses are shared mail providers, not
# organizations, and never link two logins.
COMMON_DOMAINS = 20


def company_key(company: str | Column) -> Column:
    """Company text as compared for aliases: lower-cased, trimmed, one leading '@' removed.

    Null when the result is '' or 'nothing' (or the input is null): such texts never link logins.
    """
    key = F.regexp_replace(trim_space(F.lower(as_col(company))), r"^@", "")
    return F.when((key != "") & (key != BLANK_WORD), key)


def common_domains(domains: DataFrame, top: int = COMMON_DOMAINS) -> DataFrame:
    """The ``top`` domains by number of logins (ties by domain text): at most ``top`` rows."""
    counts = domains.groupBy("domain").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("domain")).limit(top).select("domain")


def alias_groups(profiles: DataFrame, top_domains: int = COMMON_DOMAINS) -> DataFrame:
    """One row per login: ``login, group_id, group_size``.

    Logins are linked by an equal company key or an equal email domain (outside the ``top_domains``
    most common); a group is a connected component of these links, named by its smallest login.
    The component search runs on the graph of distinct keys, whose edges are the distinct
    (company, domain) pairs seen on one login, so its size is that of the vocabularies, not of the
    profiles.
    """
    base = profiles.select(
        "login",
        company_key("company").alias("company_key"),
        email_domain("author_email").alias("domain"),
    )
    common = F.broadcast(
        common_domains(base.where(F.col("domain").isNotNull()).select("domain"), top_domains)
        .withColumn("common", F.lit(True))
    )
    # One pass over the profiles; the narrow keyed table feeds the graph, the memberships and the
    # logins without keys, so it is checkpointed rather than recomputed three times.
    ensure_checkpoint_dir(profiles.sparkSession)
    keyed = (
        base.join(common, "domain", "left")
        .select(
            "login",
            F.concat(F.lit("c:"), "company_key").alias("ckey"),
            F.when(F.col("common").isNull(), F.concat(F.lit("d:"), "domain")).alias("dkey"),
        )
        .checkpoint(eager=True)
    )
    linkable = keyed.where(F.col("ckey").isNotNull() | F.col("dkey").isNotNull())
    # Key graph: a self-loop for every key, an edge for every (company, domain) pair of one login.
    edges = linkable.select(F.coalesce("ckey", "dkey").alias("src"), F.coalesce("dkey", "ckey").alias("dst")).distinct()
    components = broadcast_if_small(connected_components(edges))
    login_component = linkable.select("login", F.coalesce("ckey", "dkey").alias("node")).join(components, "node").select(
        "login", "component"
    )
    stats = login_component.groupBy("component").agg(
        F.min("login").alias("group_id"), F.count(F.lit(1)).alias("group_size")
    )
    # A component holding a third of all logins is one row here: broadcast when the number of
    # components is proven small, else AQE splits the skewed side of the shuffled join.
    linked = login_component.join(broadcast_if_small(stats), "component").select("login", "group_id", "group_size")
    alone = keyed.where(F.col("ckey").isNull() & F.col("dkey").isNull()).select(
        "login", F.col("login").alias("group_id"), F.lit(1).cast("bigint").alias("group_size")
    )
    return linked.unionByName(alone)


# Separators between several organizations in one company text, and the career words around them
# ("Ex-A, now B").
ORGANIZATION_SEPARATOR = r"\s*,\s*|\s+[|&/]\s+"
CAREER_PREFIX = r"^(?:ex-|ex |now |formerly |former )"
# Small words left out of initials ("Institute of Technology" -> "it").
INITIALS_STOPWORDS = ["of", "the", "and", "for", "at", "in", "de", "du", "des", "del", "la", "le", "y", "et", "und", "der"]
# Texts shorter than this (without spaces) are too short to tell a typo from another name.
MIN_TYPO_LENGTH = 4


def organization_mentions(profiles: DataFrame) -> DataFrame:
    """``(login, raw, text, dotted)``: each organization named in a company field.

    A company field may name several organizations joined by ',' or a spaced '|', '&' or '/'; each
    piece is a mention.  ``raw`` is the piece as written (trimmed, without a leading career word
    such as "Ex-" or "now"), ``text`` its normalized phrase (lower-case
    word tokens joined by one space) ``dotted`` the lower-cased
    words written with a full stop after them ("Univ."), i.e. marked as shortened.  Mentions without
    any token are dropped.
    """
    return as_mentions(profiles.select(F.explode(F.split(F.col("company"), ORGANIZATION_SEPARATOR)).alias("raw"), "login"))


def as_mentions(pieces: DataFrame, keep_empty: bool = False) -> DataFrame:
    """``raw`` texts that each name one organization, with all other columns, as ``organization_mentions`` gives them."""
    written = F.regexp_replace(trim_space("raw"), "(?i)" + CAREER_PREFIX, "")
    lowered = F.lower(written)
    return pieces.select(
        *[c for c in pieces.columns if c != "raw"],
        written.alias("raw"),
        normalized_phrase(lowered).alias("text"),
        F.regexp_extract_all(lowered, F.lit(r"([\p{L}\p{N}_]+)\."), 1).alias("dotted"),
    ).where(F.lit(keep_empty) | (F.col("text") != ""))


def _ranked_pairs(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Orient each (x, y) pair as (company, variant): the more used text is the company."""
    cx = counts.select(F.col("text").alias("x"), F.col("n").alias("nx"))
    cy = counts.select(F.col("text").alias("y"), F.col("n").alias("ny"))
    j = pairs.join(cx, "x").join(cy, "y")
    x_first = (F.col("nx") > F.col("ny")) | ((F.col("nx") == F.col("ny")) & (F.col("x") < F.col("y")))
    return j.select(
        F.when(x_first, F.col("x")).otherwise(F.col("y")).alias("company"),
        F.when(x_first, F.col("y")).otherwise(F.col("x")).alias("variant"),
        "kind",
        F.when(x_first, F.col("nx")).otherwise(F.col("ny")).alias("n_company"),
        F.when(x_first, F.col("ny")).otherwise(F.col("nx")).alias("n_variant"),
    )


def _star_pairs(texts: DataFrame, group: str, kind: str) -> DataFrame:
    """Within each ``group``, pair every text with the group's most used text (one pair per text).

    A star, not a clique: a group of k texts gives k-1 pairs however large it is.
    """
    best = texts.groupBy(group).agg(
        F.max_by("text", F.struct(F.col("n"), F.lit(0) - F.length("text"), F.col("text"))).alias("hub")
    )
    return (
        texts.join(best, group)
        .where(F.col("text") != F.col("hub"))
        .select(F.col("hub").alias("x"), F.col("text").alias("y"), F.lit(kind).alias("kind"))
    )


def letters(text: str) -> Column:
    """The text's letters in order of the alphabet, equal for texts with the same letters."""
    return F.array_sort(F.split(text, ""))


def near_duplicate_companies(profiles: DataFrame) -> DataFrame:
    """Pairs of company texts that look like spellings of one organization.

    Columns ``company, variant, kind, edit_distance, n_company, n_variant``: ``company`` is the more
    used text of the pair, ``n_*`` count the profiles naming each text.  Kinds:

    * ``same_normalized`` -- raw texts equal after normalization (case, padding, punctuation,
      career words); each raw text is paired with its group's most used spelling.
    * ``spacing`` -- normalized texts equal once spaces are removed ("data dog" / "datadog").
    * ``typo`` -- normalized texts of at least MIN_TYPO_LENGTH letters that differ by one letter
      changed, left out, added or moved, found through single-deletion keys: a key of length m is
      shared by at most (m + 1) x alphabet texts, so no key group grows with the data.
    * ``short_word`` -- texts equal but for one word that is written shortened with a full stop in
      one and whole in the other ("Univ. of X", "Dept. of X"): its letters, two or more, occur in
      the whole word in the same order, the first one first.
    * ``first_word`` -- a one-word text (often an @handle) and the most used longer text that
      starts with this word.
    * ``initials`` -- a one-word text equal to the initials of a longer text's main words.

    Pairs are distinct; a pair found by several kinds keeps the first kind in the order above.
    """
    return company_variants(organization_mentions(profiles))


def company_variants(mentions: DataFrame) -> DataFrame:
    """``near_duplicate_companies`` over any ``mentions`` (``raw, text, dotted``)."""
    ensure_checkpoint_dir(mentions.sparkSession)
    counts = mentions.groupBy("text").agg(
        F.count(F.lit(1)).alias("n"), F.array_distinct(F.flatten(F.collect_set("dotted"))).alias("dotted")
    ).checkpoint(eager=True)

    raw_counts = mentions.groupBy("raw", "text").agg(F.count(F.lit(1)).alias("n"))
    raw_hub = raw_counts.groupBy("text").agg(
        F.min_by("raw", F.struct(F.lit(0) - F.col("n"), F.col("raw"))).alias("hub"), F.max("n").alias("n_hub")
    )
    case_pairs = raw_counts.join(raw_hub, "text").where(F.col("raw") != F.col("hub")).select(
        F.col("hub").alias("company"),
        F.col("raw").alias("variant"),
        F.lit("same_normalized").alias("kind"),
        F.lit(0).alias("edit_distance"),
        F.col("n_hub").alias("n_company"),
        F.col("n").alias("n_variant"),
    )

    joined = counts.withColumn("squashed", squashed(F.col("text")))
    spacing = _star_pairs(joined, "squashed", "spacing")

    # Single-deletion keys: the text itself and each text with one letter left out.
    long_texts = joined.where(F.length("squashed") >= MIN_TYPO_LENGTH)
    keys = long_texts.select(
        "text",
        "squashed",
        F.explode(
            F.array_union(
                F.array("squashed"),
                F.transform(
                    F.sequence(F.lit(1), F.length("squashed")),
                    lambda i: F.concat(F.substr(F.col("squashed"), F.lit(1), i - 1), F.substr(F.col("squashed"), i + 1)),
                ),
            )
        ).alias("key"),
    )
    a, b = keys.alias("a"), keys.alias("b")
    typo = (
        a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.squashed") < F.col("b.squashed")))
        .select(F.col("a.text").alias("x"), F.col("b.text").alias("y"), F.col("a.squashed").alias("sx"),
                F.col("b.squashed").alias("sy"))
        .distinct()
        .where((F.levenshtein("sx", "sy") <= 1) | (letters("sx") == letters("sy")))
        .select("x", "y", F.lit("typo").alias("kind"))
    )

    words = counts.select("text", "dotted", F.split("text", " ").alias("w"))
    multi = words.where(F.size("w") >= 2)
    # One key per word position: the text with that word cut to its first letter.  Only words marked as shortened look
    # for whole ones, so whole words are never compared among themselves.
    positioned = multi.select("text", "w", "dotted", F.posexplode("w").alias("i", "word"))
    cut_key = F.array_join(
        F.transform("w", lambda word, j: F.when(j == F.col("i"), F.concat(F.substring(word, 1, 1), F.lit("*"))).otherwise(word)), " "
    )
    cut = positioned.select("text", "word", "dotted", "i", cut_key.alias("key"))
    short = cut.where(F.array_contains("dotted", F.col("word")) & (F.length("word") >= 2)).select(
        "key", "i", F.col("text").alias("y"), F.col("word").alias("short")
    )
    in_order = F.concat(F.lit("^"), F.array_join(F.split("short", ""), ".*"))
    short_word = (
        cut.join(broadcast_if_small(short), ["key", "i"])
        .where((F.length("short") < F.length("word")) & F.rlike("word", in_order))
        .select(F.col("text").alias("x"), "y", F.lit("short_word").alias("kind"))
    )

    single = words.where(F.size("w") == 1).select(F.col("text").alias("word"))
    led = multi.join(counts.select("text", "n"), "text").groupBy(F.element_at("w", 1).alias("word")).agg(
        F.max_by("text", F.struct(F.col("n"), F.lit(0) - F.length("text"), F.col("text"))).alias("text")
    )
    first_word = led.join(single, "word").select(F.col("text").alias("x"), F.col("word").alias("y"), F.lit("first_word").alias("kind"))
    stop = F.array(*[F.lit(s) for s in INITIALS_STOPWORDS])
    initials = (
        multi.select("text", F.array_join(F.transform(F.array_except("w", stop), lambda t: F.substring(t, 1, 1)), "")
                     .alias("word"))
        .where(F.length("word") >= 2)
        .join(single, "word")
        .select(F.col("text").alias("x"), F.col("word").alias("y"), F.lit("initials").alias("kind"))
    )

    order = F.create_map(*[x for i, k in enumerate(["spacing", "typo", "short_word", "first_word", "initials"])
                           for x in (F.lit(k), F.lit(i))])
    found = spacing.unionByName(typo).unionByName(short_word).unionByName(first_word).unionByName(initials)
    canonical = found.select(
        F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"), "kind", order[F.col("kind")].alias("_rank")
    )
    first_kind = canonical.groupBy("x", "y").agg(F.min_by("kind", "_rank").alias("kind"))
    text_pairs = _ranked_pairs(first_kind, counts).withColumn(
        "edit_distance", F.levenshtein("company", "variant")
    )
    return case_pairs.unionByName(text_pairs.select(*case_pairs.columns))


def judged_pairs(pairs: DataFrame) -> DataFrame:
    """``(a, b, same)``: each unordered pair of company texts once, with its latest judgement."""
    ends = [F.least("company_a", "company_b").alias("a"), F.greatest("company_a", "company_b").alias("b")]
    return pairs.groupBy(*ends).agg(F.max_by("same", F.struct("reviewed_at", "pair_id")).alias("same"))


def variant_quality(profiles: DataFrame, pairs: DataFrame) -> DataFrame:
    """Precision and recall of the variant finder on judged ``pairs`` of company texts, as one row.

    The finder sees the companies of the profiles and all texts of the pairs, never the judgements.  Texts that
    differ only in case, white space or punctuation are always held for variants.
    """
    judged = judged_pairs(pairs)
    texts = judged.select(F.explode(F.array("a", "b")).alias("raw")).distinct()
    named = as_mentions(texts.withColumn("company", F.col("raw"))).checkpoint(eager=True)
    mentions = organization_mentions(profiles).select("raw", "text", "dotted").unionByName(named.select("raw", "text", "dotted"))
    variants = company_variants(mentions).where("kind <> 'same_normalized'").select(
        F.least("company", "variant").alias("x"), F.greatest("company", "variant").alias("y"), F.lit(True).alias("found")
    )
    ends = [named.select(F.col("company").alias(c), F.col("text").alias(f"text_{c}")) for c in ("a", "b")]
    rows = judged.join(broadcast_if_small(ends[0]), "a", "left").join(broadcast_if_small(ends[1]), "b", "left").select(
        "same", F.least("text_a", "text_b").alias("x"), F.greatest("text_a", "text_b").alias("y"),
        (squashed(F.coalesce("text_a", F.lit(""))) == squashed(F.coalesce("text_b", F.lit("")))).alias("equal"),
    )
    found = F.col("equal") | F.coalesce("found", F.lit(False))
    counts = rows.join(variants, ["x", "y"], "left").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count_if("same").alias("n_same"), F.count_if(found).alias("n_found"),
        F.count_if(found & F.col("same")).alias("n_correct"),
    )
    return counts.select(
        "*", F.try_divide("n_correct", "n_found").cast("double").alias("precision"), F.try_divide("n_correct", "n_same").cast("double").alias("recall")
    )


def squashed(text: Column) -> Column:
    return F.regexp_replace(text, " ", "")


# Character n-gram length of the fuzzy index, and the least Dice similarity of two n-gram sets
# that still counts as the same organization.
GRAM = 3
MIN_SIMILARITY = 0.6
# Texts and dictionary phrases that one task compares, about.
SLICE_TEXTS = 5_000
BLOCK_PHRASES = 20_000
CLOSEST_SCHEMA = pa.schema({"text": pa.string(), "phrase": pa.string(), "similarity": pa.float64()})


def char_grams(text: str | Column, n: int = GRAM) -> Column:
    """Distinct character n-grams of the text padded by one space each side ('ab' -> ' ab', 'ab ')."""
    padded = F.concat(F.lit(" "), as_col(text), F.lit(" "))
    return F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(padded) - n + 1, F.lit(1))), lambda i: F.substr(padded, i, F.lit(n)))
    )


def closest_phrases(texts: pa.Table, phrases: pa.Table) -> pa.Table:
    """Each text's most similar phrase, the smallest of equals, through the lists of phrases that hold a trigram.

    Both tables hold the distinct trigrams of each text.  Texts that share none with any phrase are left out.
    """
    if not texts.num_rows or not phrases.num_rows:
        return pa.table({"text": [], "phrase": [], "similarity": []}, CLOSEST_SCHEMA)
    phrases = phrases.sort_by("phrase").combine_chunks()
    held = pc.list_flatten(phrases["grams"]).combine_chunks()
    known = held.unique()
    ids = pc.index_in(held, value_set=known).to_numpy(zero_copy_only=False)
    sizes = pc.list_value_length(phrases["grams"]).to_numpy()
    holders = np.split(np.repeat(np.arange(len(sizes)), sizes)[np.argsort(ids, kind="stable")], np.cumsum(np.bincount(ids))[:-1])

    wanted = pc.fill_null(pc.index_in(pc.list_flatten(texts["grams"]), value_set=known), -1).to_numpy()
    lengths = pc.list_value_length(texts["grams"]).to_numpy()
    found, chosen, similarities = [], [], []
    for i, grams in enumerate(np.split(wanted, np.cumsum(lengths)[:-1])):
        lists = [holders[g] for g in grams.tolist() if g >= 0]
        if lists:
            similarity = 2.0 * np.bincount(np.concatenate(lists), minlength=len(sizes)) / (lengths[i] + sizes)
            best = int(similarity.argmax())
            found.append(i)
            chosen.append(best)
            similarities.append(similarity[best])
    columns = [texts["text"].take(pa.array(found, pa.int64())), phrases["phrase"].take(pa.array(chosen, pa.int64())), similarities]
    return pa.table(dict(zip(CLOSEST_SCHEMA.names, columns)), CLOSEST_SCHEMA)


def fuzzy_resolve(texts: DataFrame, dictionary: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Closest dictionary phrase of each text by Dice similarity of character trigram sets.

    ``texts`` holds ``text`` (normalized) and any other columns to keep; ``dictionary`` is a
    normalized dictionary (``phrase`` plus value columns).  The search is exact at any threshold.
    Texts are cut into slices and phrases into blocks of bounded size; a task compares one slice
    with one block and gives one phrase per text, so pairs of texts and phrases are never moved.
    One row per text whose best similarity is at least ``min_similarity``: the text's columns,
    ``phrase``, the value columns and ``similarity``; ties go to the smaller phrase.
    """
    values = [c for c in dictionary.columns if c not in ("phrase", "n_tokens")]
    ensure_checkpoint_dir(dictionary.sparkSession)
    phrases = dictionary.select("phrase").where("phrase IS NOT NULL").distinct().checkpoint(eager=True)
    probe = texts.select("text").where("text IS NOT NULL").distinct().checkpoint(eager=True)
    blocks, slices = phrases.count() // BLOCK_PHRASES + 1, probe.count() // SLICE_TEXTS + 1

    def dealt(side: DataFrame, key: str, own: str, parts: int, other: str, copies: int) -> DataFrame:
        """Each row in one part of its own side, once for every part of the other."""
        part, each = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        return side.select(key, part.alias(own), each.alias(other)).withColumn("grams", char_grams(key))

    best = (
        dealt(probe, "text", "slice", slices, "block", blocks).groupBy("slice", "block")
        .cogroup(dealt(phrases, "phrase", "block", blocks, "slice", slices).groupBy("slice", "block"))
        .applyInArrow(closest_phrases, "text string, phrase string, similarity double")
        .where(F.col("similarity") >= min_similarity)
        .groupBy("text").agg(
            F.min_by("phrase", F.struct(F.lit(0.0) - F.col("similarity"), F.col("phrase"))).alias("phrase"),
            F.max("similarity").alias("similarity"),
        )
    )
    entry = dictionary.groupBy("phrase").agg(F.min(F.struct(*values)).alias("_v"))
    return (
        texts.join(best, "text")
        .join(broadcast_if_small(entry), "phrase")
        .select(*texts.columns, "phrase", *[F.col(f"_v.{v}").alias(v) for v in values], "similarity")
    )


def fuzzy_organizations(profiles: DataFrame, organizations: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Organization mentions that no dictionary phrase matches as whole words, resolved fuzzily.

    Columns ``company, n_profiles, phrase, organization, sector, similarity``: ``company`` is the
    normalized mention, ``n_profiles`` the profiles naming it.
    """
    dictionary = normalize_dictionary(organizations, values=["organization", "sector"])
    mentions = organization_mentions(profiles)
    counts = mentions.groupBy("text").agg(F.count(F.lit(1)).alias("n_profiles"))
    matched = match_phrases(counts.select("text"), "text", dictionary, keep=["text"]).select("text").distinct()
    unmatched = counts.join(matched, "text", "left_anti")
    resolved = fuzzy_resolve(unmatched, dictionary, min_similarity)
    return resolved.select(
        F.col("text").alias("company"), "n_profiles", "phrase", "organization", "sector", "similarity"
    )


def resolver_quality(organizations: DataFrame, resolutions: DataFrame) -> DataFrame:
    """How the resolver would do at each similarity threshold from 0 to 100 percent, on texts resolved by hand.

    Every text gets its closest organization once, whatever the similarity; the thresholds are then counted from that
    one pass.  ``chosen`` marks the threshold with the best balance of precision and recall.
    """
    spark = organizations.sparkSession
    dictionary = normalize_dictionary(organizations, values=["organization"])
    labelled = resolutions.groupBy(F.col("company").alias("raw")).agg(
        F.max_by("organization", F.struct("reviewed_at", "resolution_id")).alias("label")
    )
    exact = match_phrases(labelled.select("raw"), "raw", dictionary, keep=["raw"]).select("raw").distinct()
    ensure_checkpoint_dir(spark)
    labelled = as_mentions(labelled.join(exact, "raw", "left_anti").withColumn("company", F.col("raw")), keep_empty=True)
    labelled = labelled.select("company", "text", "label").checkpoint(eager=True)
    resolved = fuzzy_resolve(labelled.select("text").distinct(), dictionary, 0.0).select("text", "organization", "similarity")
    scored = labelled.join(resolved, "text", "left").select(
        (F.col("organization") == F.col("label")).alias("correct"), F.col("label").isNotNull().alias("known"),
        F.floor(F.coalesce("similarity", F.lit(0.0)) * 20 + F.lit(1e-9)).cast("int").alias("step"),
    )
    totals = scored.agg(F.count(F.lit(1)).alias("n_labelled"), F.count_if("known").alias("n_known"))
    reached = scored.select("correct", F.explode(F.sequence(F.lit(0), F.col("step"))).alias("step")).groupBy("step").agg(
        F.count(F.lit(1)).alias("n_resolved"), F.count_if("correct").alias("n_correct")
    )
    rows = spark.range(21).select(F.col("id").cast("int").alias("step")).join(reached, "step", "left").join(F.broadcast(totals)).select(
        (F.col("step") * 5).alias("threshold"), "n_labelled", "n_known",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_resolved", "n_correct")],
    )
    # 21 rows from here on.
    balance = F.coalesce(F.try_divide("n_correct", F.col("n_resolved") + F.col("n_known")).cast("double"), F.lit(0.0))
    best = F.max(F.struct(balance, F.col("threshold"))).over(Window.partitionBy(F.lit(1)))
    return rows.select(
        "*", F.try_divide("n_correct", "n_resolved").cast("double").alias("precision"),
        F.try_divide("n_correct", "n_known").cast("double").alias("recall"), (best["threshold"] == F.col("threshold")).alias("chosen"),
    )
