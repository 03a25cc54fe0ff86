import collections
import os
import re

import pytest
from pyspark.sql import functions as F

from sectorscope.operators.components import connected_components
from sectorscope.operators.matching import normalize_dictionary
from sectorscope.plans import organizations
from sectorscope.plans.organizations import (
    alias_groups,
    char_grams,
    fuzzy_resolve,
    near_duplicate_companies,
    organization_mentions,
    resolver_quality,
    variant_quality,
)
from sectorscope.sources.tables import read_profiles, read_table

PROFILE_DDL = "login string, company string, author_email string"


def union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    groups = collections.defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return {x: min(members) for members in groups.values() for x in members}


def test_components_match_union_find_on_chains_and_stars(spark):
    # A long chain (needs pointer jumping), a star, two isolated nodes (self-loops) and a repeat.
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    edges += [("hub", f"leaf{i}") for i in range(20)]
    edges += [("solo", "solo"), ("zz", "zz"), ("n010", "n009")]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == union_find_components(edges)


def test_components_ignore_null_endpoints(spark):
    df = spark.createDataFrame([("a", None), ("b", "c")], "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == {"b": "b", "c": "b"}


def brute_alias_groups(rows, top=20):
    def company_key(c):
        if c is None:
            return None
        k = re.sub(r"^\s+|\s+$", "", c.lower())
        k = k[1:] if k.startswith("@") else k
        return None if k in ("", "nothing") else k

    def domain(e):
        if e is None:
            return None
        t = re.sub(r"^\s+|\s+$", "", e)
        if "@" not in t:
            return None
        d = t.rsplit("@", 1)[1].lower()
        if not d:
            return None
        return d[:-1] if d.endswith(".") else d

    counts = collections.Counter(domain(e) for _, _, e in rows if domain(e) is not None)
    common = {d for d, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:top]}
    edges = []
    for login, company, email in rows:
        edges.append((("l", login), ("l", login)))
        if company_key(company) is not None:
            edges.append((("l", login), ("c", company_key(company))))
        d = domain(email)
        if d is not None and d not in common:
            edges.append((("l", login), ("d", d)))
    comp = union_find_components(edges)
    members = collections.defaultdict(list)
    for login, _, _ in rows:
        members[comp[("l", login)]].append(login)
    return {lg: (min(ms), len(ms)) for ms in members.values() for lg in ms}


def test_alias_groups_small_cases(spark):
    # Made-up profiles for the test.
    rows = [
        ("amy", "@Acme", "amy@acme.example"),
        ("bob", "  acme ", None),
        ("cat", "Other Co", "cat@ACME.example."),
        ("dan", "nothing", "dan@mail.example"),
        ("eve", "NOTHING", "eve@mail.example"),
        ("fay", "", None),
        ("gus", None, "not-an-email"),
        ("hal", "@", "x@"),
    ]
    df = spark.createDataFrame(rows, PROFILE_DDL)
    got = {r["login"]: (r["group_id"], r["group_size"]) for r in alias_groups(df, top_domains=0).collect()}
    assert got == brute_alias_groups(rows, top=0)
    assert got["cat"] == ("amy", 3) and got["dan"] == ("dan", 2) and got["fay"] == ("fay", 1)
    # With the most common domain left out, dan and eve no longer link.
    got = {r["login"]: (r["group_id"], r["group_size"]) for r in alias_groups(df, top_domains=1).collect()}
    assert got == brute_alias_groups(rows, top=1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alias_groups_equal_union_find_on_tables(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    profiles = read_profiles(spark, tables)
    rows = [tuple(r) for r in profiles.select("login", "company", "author_email").collect()]
    got = {r["login"]: (r["group_id"], r["group_size"]) for r in alias_groups(profiles).collect()}
    assert got == brute_alias_groups(rows)


def test_near_duplicate_kinds(spark):
    # Made-up company texts for the test.
    companies = [
        "Acme Labs", "  ACME LABS  ", "acme labs", "Data Dog", "DataDog", "Kelorimar Works", "Kelorimer Works",
        "University of Falxamar", "Univ. of Falxamar", "@zedgo", "Zedgo Institute of Technology",
        "MIT", "Massachusetts Institute of Technology", "Ex-Vinta Labs, now Acme Labs",
        "@department", "Department of Energy of A", "Department of Energy of B", "Agency of Falxamar", "Agcy. of Falxamar",
        "Qorvel", "Qovrel",
    ]
    df = spark.createDataFrame([(f"u{i}", c, None) for i, c in enumerate(companies)], PROFILE_DDL)
    got = {(r["company"], r["variant"], r["kind"]) for r in near_duplicate_companies(df).collect()}
    # Raw spellings of one normalized text form a star around the most used one ("now Acme Labs"
    # counts as a second "Acme Labs" once the career word is removed).
    same = {(c, v) for c, v, k in got if k == "same_normalized"}
    assert same == {("Acme Labs", "ACME LABS"), ("Acme Labs", "acme labs")}
    assert ("data dog", "datadog", "spacing") in got or ("datadog", "data dog", "spacing") in got
    assert any(k == "typo" and {c, v} == {"kelorimar works", "kelorimer works"} for c, v, k in got)
    assert ("university of falxamar", "univ of falxamar", "short_word") in got or (
        "univ of falxamar", "university of falxamar", "short_word") in got
    assert any(k == "first_word" and {c, v} == {"zedgo", "zedgo institute of technology"} for c, v, k in got)
    assert any(k == "initials" and {c, v} == {"mit", "massachusetts institute of technology"} for c, v, k in got)
    # A word that starts several texts is paired with one of them, the most used.
    assert [{c, v} for c, v, k in got if "department" in (c, v)] == [{"department", "department of energy of b"}]
    pairs = {frozenset((c, v)): k for c, v, k in got}
    assert pairs[frozenset(("agency of falxamar", "agcy of falxamar"))] == "short_word"
    assert pairs[frozenset(("qorvel", "qovrel"))] == "typo"


def test_near_duplicates_pair_each_variant_once_not_all_pairs(spark):
    # Made-up: one organization under 30 spellings equal after normalization.
    spellings = [" " * (i % 3) + ("ACME LABS" if i % 2 else "acme labs") + "." * (i // 6) for i in range(30)]
    df = spark.createDataFrame([(f"u{i}", c, None) for i, c in enumerate(spellings)], PROFILE_DDL)
    rows = near_duplicate_companies(df).collect()
    distinct_raw = {s.strip() for s in spellings}
    assert len(rows) == len(distinct_raw) - 1


def trigram_set(text):
    padded = f" {text} "
    return {padded[i:i + 3] for i in range(max(len(padded) - 2, 1))}


def test_char_grams_match_python(spark):
    texts = ["a", "ab", "abc", "école x", ""]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(char_grams("t").alias("g")).collect()
    assert [set(r["g"]) for r in got] == [trigram_set(t) for t in texts]


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.6, 0.8])
def test_fuzzy_resolution_equals_brute_force(spark, tiny, threshold):
    orgs = normalize_dictionary(read_table(spark, tiny, "organizations"), values=["organization", "sector"])
    phrases = sorted({r["phrase"] for r in orgs.select("phrase").collect()})
    mentions = sorted({r["text"] for r in organization_mentions(read_profiles(spark, tiny)).select("text").collect()})
    # Made-up misspellings plus a text that resembles nothing, next to every mention of the table.
    texts = ["univ of gozedyor", "zedgo inst of technology", "qqqq", "kelorimar work"] + [p[:-1] for p in phrases[:40]]
    texts = sorted(set(texts + mentions))
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r["text"]: (r["phrase"], round(r["similarity"], 9)) for r in fuzzy_resolve(df, orgs, threshold).collect()}
    grams = {p: trigram_set(p) for p in phrases}
    expected = {}
    for t in texts:
        a = trigram_set(t)
        scored = [(2 * len(a & g) / (len(a) + len(g)), p) for p, g in grams.items()]
        best = max(s for s, _ in scored)
        if best >= threshold:
            expected[t] = (min(p for s, p in scored if s == best), round(best, 9))
    assert got == expected
    assert "qqqq" not in got


def test_fuzzy_resolution_moves_one_row_per_text_and_block(spark, monkeypatch):
    monkeypatch.setattr(organizations, "SLICE_TEXTS", 20)
    monkeypatch.setattr(organizations, "BLOCK_PHRASES", 50)
    # Made-up names that all share trigrams, so that every text resembles every phrase a little.
    phrases = [f"institute of science {i * 7919 % 1000:03}" for i in range(100)]
    texts = [f"institute of sciense {i * 7919 % 1000:03}" for i in range(0, 100, 2)]
    dictionary = spark.createDataFrame([(p, p.upper()) for p in phrases], "phrase string, organization string")
    compared = spark.sparkContext.accumulator(0)
    one_block = organizations.closest_phrases

    def counted(left, right):
        out = one_block(left, right)
        compared.add(out.num_rows)
        return out

    monkeypatch.setattr(organizations, "closest_phrases", counted)
    found = fuzzy_resolve(spark.createDataFrame([(t,) for t in texts], "text string"), dictionary, 0.0).collect()
    expected = {}
    for t in texts:
        a = trigram_set(t)
        expected[t] = min((-2 * len(a & trigram_set(p)) / (len(a) + len(trigram_set(p))), p) for p in phrases)[1].upper()
    assert {r["text"]: r["organization"] for r in found} == expected
    assert compared.value == 3 * len(texts)


def test_fuzzy_resolution_plan_has_no_cross_join(spark, tiny):
    orgs = normalize_dictionary(read_table(spark, tiny, "organizations"), values=["organization", "sector"])
    df = spark.createDataFrame([("univ of gozedyor",)], "text string")
    plan = fuzzy_resolve(df, orgs)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "BroadcastHashJoin" in plan


def test_alias_groups_cover_every_profile_once(spark, tiny):
    profiles = read_profiles(spark, tiny)
    out = alias_groups(profiles)
    assert out.count() == profiles.count() == out.select("login").distinct().count()
    assert out.where(F.col("group_id") > F.col("login")).count() == 0


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def one_letter_moved(a, b):
    def without_one(text):
        return {text[:i] + text[i + 1:] for i in range(len(text))}

    return sorted(a) == sorted(b) and bool(without_one(a) & without_one(b))


def brute_force_variants(counts):
    """All-pairs form of the variant rules over normalized texts: {text: (n, dotted)}."""
    from itertools import combinations

    from sectorscope.plans.organizations import INITIALS_STOPWORDS

    kinds = ["spacing", "typo", "short_word", "first_word", "initials"]
    found = {}

    def add(x, y, kind):
        key = (min(x, y), max(x, y))
        if key not in found or kinds.index(kind) < kinds.index(found[key]):
            found[key] = kind

    groups = collections.defaultdict(list)
    for t in counts:
        groups[t.replace(" ", "")].append(t)
    for members in groups.values():
        hub = max(members, key=lambda t: (counts[t][0], -len(t), t))
        for t in members:
            if t != hub:
                add(hub, t, "spacing")
    for a, b in combinations(sorted(counts), 2):
        sa, sb = a.replace(" ", ""), b.replace(" ", "")
        if sa != sb and min(len(sa), len(sb)) >= 4 and (levenshtein(sa, sb) <= 1 or one_letter_moved(sa, sb)):
            add(a, b, "typo")
        wa, wb = a.split(" "), b.split(" ")
        if len(wa) == len(wb) >= 2:
            diff = [i for i in range(len(wa)) if wa[i] != wb[i]]
            if len(diff) == 1:
                i = diff[0]
                for short, full, st, ft in ((wa[i], wb[i], a, b), (wb[i], wa[i], b, a)):
                    if 2 <= len(short) < len(full) and re.match(".*".join(short), full) and short in counts[st][1]:
                        add(ft, st, "short_word")
    multi = [t for t in counts if len(t.split(" ")) >= 2]
    single = {t for t in counts if len(t.split(" ")) == 1}
    for word in single:
        led = [t for t in multi if t.split(" ")[0] == word]
        if led:
            add(max(led, key=lambda t: (counts[t][0], -len(t), t)), word, "first_word")
    for t in multi:
        words = t.split(" ")
        kept = [w for i, w in enumerate(words) if w not in words[:i] and w not in INITIALS_STOPWORDS]
        initials = "".join(w[0] for w in kept)
        if len(initials) >= 2 and initials in single:
            add(t, initials, "initials")
    out = set()
    for (x, y), kind in found.items():
        first = counts[x][0] > counts[y][0] or (counts[x][0] == counts[y][0] and x < y)
        company, variant = (x, y) if first else (y, x)
        out.add((company, variant, kind, levenshtein(company, variant), counts[company][0], counts[variant][0]))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_near_duplicates_equal_all_pairs_brute_force(spark, data_root, folder):
    profiles = read_profiles(spark, os.path.join(data_root, folder))
    mentions = organization_mentions(profiles).collect()
    counts = {}
    for m in mentions:
        n, dotted = counts.get(m["text"], (0, set()))
        counts[m["text"]] = (n + 1, dotted | set(m["dotted"]))
    got = {tuple(r) for r in near_duplicate_companies(profiles).where(F.col("kind") != "same_normalized").collect()}
    assert got == brute_force_variants(counts)


def test_components_of_long_paths_in_any_order(spark):
    import random

    names = list(range(300))
    random.Random(4).shuffle(names)
    inward = [x for pair in zip(range(150), range(299, 149, -1)) for x in pair]
    for path in (names, inward):
        edges = spark.createDataFrame(list(zip(path, path[1:])), "src long, dst long")
        assert {r["component"] for r in connected_components(edges).collect()} == {0}


def test_judged_pairs_measure_the_finder(spark):
    # Made-up texts and judgements; the second judgement of the first pair counts.
    pairs = spark.createDataFrame(
        [(1, "Kelorimar Works", "Kelorimer Works", False, "2026-01-01"), (2, "Kelorimer Works", "Kelorimar Works", True, "2026-01-02"),
         (3, "ACME  Labs", "acme-labs", True, "2026-01-01"), (4, "Vinta", "Zedgo", True, "2026-01-01"), (5, "Univ. of A", "University of A", False, "2026-01-01")],
        "pair_id long, company_a string, company_b string, same boolean, reviewed_at string",
    )
    profiles = spark.createDataFrame([("u", "Other", None)], PROFILE_DDL)
    assert tuple(variant_quality(profiles, pairs).first()) == (4, 3, 3, 2, 2 / 3, 2 / 3)
    assert tuple(variant_quality(profiles, pairs.limit(0)).first()) == (0, 0, 0, 0, None, None)


def test_resolver_thresholds_from_one_pass(spark):
    # Made-up dictionary and resolutions.
    organizations = spark.createDataFrame([("acme labs", "Acme"), ("zedgo institute", "Zedgo")], "phrase string, organization string")
    resolutions = spark.createDataFrame(
        [(1, "Acme Lab", "Acme", 1), (2, "Acme Lab", None, 0), (3, "Zedgo Inst", "Acme", 1), (4, "qqq", None, 1), (5, "at Acme Labs", "Acme", 1), (6, "?", None, 1)],
        "resolution_id long, company string, organization string, reviewed_at long",
    )
    rows = {r["threshold"]: r for r in resolver_quality(organizations, resolutions).collect()}
    assert sorted(rows) == list(range(0, 101, 5))
    assert tuple(rows[0])[1:5] == (4, 2, 4, 1) and rows[100]["n_resolved"] == 0 and rows[100]["precision"] is None
    similar = 2 * len(trigram_set("acme lab") & trigram_set("acme labs")) / (len(trigram_set("acme lab")) + len(trigram_set("acme labs")))
    assert [t for t in sorted(rows) if rows[t]["chosen"]] == [int(similar * 20) * 5]
