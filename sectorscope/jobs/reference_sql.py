"""Reference SQL (DuckDB dialect) stating what the exactly-defined jobs return.

Each constant is an independent formulation over the raw tables, registered as views under their
table names; the tests run it in DuckDB and compare with the Spark job, order-insensitively.
"""

# Lower-cased tokens of a text: runs of letters, digits and underscore.
_TOKENS = "list_filter(regexp_split_to_array(lower({x}), '[^\\p{{L}}\\p{{N}}_]+'), lambda t: t <> '')"


def tokens_sql(x: str) -> str:
    return _TOKENS.format(x=x)


RECORD_COUNTS_SQL = """
SELECT 'profiles' AS table_name, count(*) AS n_rows,
       count(DISTINCT login) + max(CASE WHEN login IS NULL THEN 1 ELSE 0 END) AS n_logins FROM profiles
UNION ALL
SELECT 'sector_assignments', count(*), count(DISTINCT login) + max(CASE WHEN login IS NULL THEN 1 ELSE 0 END)
FROM sector_assignments
UNION ALL
SELECT 'geo_assignments', count(*), count(DISTINCT login) + max(CASE WHEN login IS NULL THEN 1 ELSE 0 END)
FROM geo_assignments
"""

SECTOR_ROWS_SQL = """
SELECT login, isemployee, academic, organization_company_academic, country_academic, business, country_business,
       government, country_government, nonprofit, country_nonprofit FROM sector_assignments
"""

SELECTED_COUNTRY_COLUMNS_SQL = """
SELECT login, country_location, country_bio, country_socialaccounts, country_email FROM geo_assignments
"""

NULLED_PLACEHOLDERS_SQL = """
SELECT login,
  CASE WHEN regexp_matches(organization_company_academic, '^(NA|\\|)+\\n?\\z') THEN NULL ELSE organization_company_academic END
    AS organization_company_academic,
  CASE WHEN regexp_matches(organization_email_academic, '^(NA|\\|)+\\n?\\z') THEN NULL ELSE organization_email_academic END
    AS organization_email_academic,
  CASE WHEN regexp_matches(country_academic, '^(NA|\\|)+\\n?\\z') THEN NULL ELSE country_academic END AS country_academic,
  academic,
  CASE WHEN regexp_matches(country_business, '^(NA|\\|)+\\n?\\z') THEN NULL ELSE country_business END AS country_business,
  CASE WHEN regexp_matches(country_government, '^(NA|\\|)+\\n?\\z') THEN NULL ELSE country_government END AS country_government,
  CASE WHEN regexp_matches(country_nonprofit, '^(NA|\\|)+\\n?\\z') THEN NULL ELSE country_nonprofit END AS country_nonprofit
FROM sector_assignments
"""

EMPLOYEE_OVERRIDE_SQL = """
SELECT login, isemployee,
  CASE WHEN isemployee THEN 1 WHEN NOT isemployee THEN business END AS business,
  CASE WHEN isemployee THEN 'GitHub' WHEN NOT isemployee THEN organization_company_business END
    AS organization_company_business,
  CASE WHEN isemployee THEN 'United States' WHEN NOT isemployee THEN country_business END AS country_business
FROM sector_assignments
"""

RECODED_COUNTRIES_SQL = """
SELECT login,
  CASE country_academic WHEN 'Czech Republic' THEN 'Czechia' WHEN 'Hong Kong' THEN 'China' ELSE country_academic END
    AS country_academic,
  CASE country_business WHEN 'Czech Republic' THEN 'Czechia' WHEN 'Hong Kong' THEN 'China' ELSE country_business END
    AS country_business,
  CASE country_government WHEN 'Czech Republic' THEN 'Czechia' WHEN 'Hong Kong' THEN 'China' ELSE country_government END
    AS country_government,
  CASE country_nonprofit WHEN 'Czech Republic' THEN 'Czechia' WHEN 'Hong Kong' THEN 'China' ELSE country_nonprofit END
    AS country_nonprofit
FROM sector_assignments
"""

COLLAPSED_COUNTRIES_SQL = """
SELECT login,
  coalesce(string_agg(DISTINCT country_location, ' | ' ORDER BY country_location)
           FILTER (WHERE country_location <> 'NA'), '') AS country_location,
  coalesce(string_agg(DISTINCT country_bio, ' | ' ORDER BY country_bio) FILTER (WHERE country_bio <> 'NA'), '')
    AS country_bio,
  coalesce(string_agg(DISTINCT country_socialaccounts, ' | ' ORDER BY country_socialaccounts)
           FILTER (WHERE country_socialaccounts <> 'NA'), '') AS country_socialaccounts,
  coalesce(string_agg(DISTINCT country_email, ' | ' ORDER BY country_email) FILTER (WHERE country_email <> 'NA'), '')
    AS country_email
FROM geo_assignments GROUP BY login
"""

COLLAPSED_COUNTRIES_NULL_SQL = """
SELECT login,
  string_agg(DISTINCT country_location, ' | ' ORDER BY country_location) FILTER (WHERE country_location <> 'NA')
    AS country_location,
  string_agg(DISTINCT country_bio, ' | ' ORDER BY country_bio) FILTER (WHERE country_bio <> 'NA') AS country_bio,
  string_agg(DISTINCT country_socialaccounts, ' | ' ORDER BY country_socialaccounts)
    FILTER (WHERE country_socialaccounts <> 'NA') AS country_socialaccounts,
  string_agg(DISTINCT country_email, ' | ' ORDER BY country_email) FILTER (WHERE country_email <> 'NA') AS country_email
FROM geo_assignments GROUP BY login
"""

FIRST_SECTOR_ROW_SQL = """
SELECT login, isemployee, academic, organization_company_academic, business, government, nonprofit FROM (
  SELECT *, row_number() OVER (PARTITION BY login ORDER BY
    isemployee NULLS FIRST, academic NULLS FIRST, organization_company_academic NULLS FIRST,
    organization_email_academic NULLS FIRST, country_academic NULLS FIRST, business NULLS FIRST,
    organization_company_business NULLS FIRST, organization_email_business NULLS FIRST, country_business NULLS FIRST,
    government NULLS FIRST, organization_company_government NULLS FIRST, organization_email_government NULLS FIRST,
    country_government NULLS FIRST, nonprofit NULLS FIRST, organization_company_nonprofit NULLS FIRST,
    organization_email_nonprofit NULLS FIRST, country_nonprofit NULLS FIRST) AS rn
  FROM sector_assignments) WHERE rn = 1
"""

DUPLICATE_SECTOR_LOGINS_SQL = """
SELECT login, count(*) AS n_rows FROM sector_assignments GROUP BY login HAVING count(*) > 1
"""

UNMATCHED_GEO_LOGINS_SQL = """
SELECT g.login, count(*) AS n_rows FROM geo_assignments g
WHERE g.login IS NULL OR g.login NOT IN (SELECT login FROM profiles)
GROUP BY g.login
"""

GEO_ROWS_WITHOUT_US_LOCATION_SQL = """
SELECT * FROM geo_assignments g
WHERE NOT EXISTS (SELECT 1 FROM geo_assignments u
                  WHERE u.login IS NOT DISTINCT FROM g.login AND u.country_location = 'United States')
"""

US_KEYWORD_COUNTRY_SQL = """
SELECT login, location,
  CASE WHEN regexp_matches(lower(location),
    'new jersey|new mexico|(^|[^\\p{L}\\p{N}_])(usa|nyc|sfo|hou|atl)([^\\p{L}\\p{N}_]|$)')
  THEN 'United States' END AS country
FROM profiles
"""

GEO_ROWS_WITH_US_SUPPLEMENT_SQL = """
WITH kept AS (
  SELECT g.* FROM geo_assignments g JOIN profiles p ON p.login = g.login
  WHERE regexp_matches(lower(p.location),
          'new jersey|new mexico|(^|[^\\p{L}\\p{N}_])(usa|nyc|sfo|hou|atl)([^\\p{L}\\p{N}_]|$)')
    AND NOT EXISTS (SELECT 1 FROM geo_assignments u
                    WHERE u.login = g.login AND u.country_location = 'United States'))
SELECT login, part_no, country_location, country_bio, country_socialaccounts, country_email, false AS added
FROM geo_assignments
UNION ALL
SELECT login, part_no, 'United States', country_bio, country_socialaccounts, country_email, true FROM kept
"""

STRINGIFIED_PROFILES_SQL = """
SELECT login, CAST(user_id AS VARCHAR) AS user_id,
  CASE WHEN isemployee THEN 'TRUE' WHEN NOT isemployee THEN 'FALSE' END AS isemployee,
  CAST(followers AS VARCHAR) AS followers,
  CASE WHEN socialaccounts IS NULL THEN NULL WHEN len(socialaccounts) = 0 THEN 'character(0)'
       ELSE 'c(' || array_to_string(list_transform(socialaccounts, lambda e: '"' || e || '"'), ', ') || ')' END
    AS socialaccounts,
  CASE WHEN microsecond(created_at) % 1000000 = 0 THEN strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
       ELSE strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') END AS created_at,
  company
FROM profiles
"""

ASSIGNED_PARTS_SQL = """
WITH r AS (SELECT login, row_number() OVER (ORDER BY login) AS rank, count(*) OVER () AS n FROM profiles)
SELECT login, rank, CAST(floor((rank - 1) / ceil(n / 100.0)) + 1 AS INTEGER) AS part FROM r
"""

MATCHED_DOMAINS_SQL = """
WITH d AS (
  SELECT DISTINCT regexp_replace(lower(trim(domain, ' \t\n\r')), '\\.$', '') AS domain, organization, sector, country
  FROM email_domains),
e AS (
  SELECT login, trim(author_email, ' \t\n\r') AS e FROM profiles WHERE author_email IS NOT NULL),
dom AS (
  SELECT login, regexp_replace(lower(split_part(e, '@', -1)), '\\.$', '') AS domain FROM e
  WHERE contains(e, '@') AND split_part(e, '@', -1) <> ''),
hits AS (
  SELECT dom.login, d.* FROM dom JOIN d ON dom.domain = d.domain OR dom.domain LIKE '%.' || d.domain),
best AS (SELECT login, max(length(domain)) AS l FROM hits GROUP BY login)
SELECT DISTINCT h.login, h.domain, h.organization, h.sector, h.country
FROM hits h JOIN best b ON h.login = b.login AND length(h.domain) = b.l
"""

MATCHED_PLACE_PHRASES_SQL = f"""
WITH d AS (
  SELECT DISTINCT array_to_string(toks, ' ') AS phrase, len(toks) AS n_tokens, country
  FROM (SELECT {tokens_sql('phrase')} AS toks, country FROM places) WHERE len(toks) > 0),
t AS (SELECT login, {tokens_sql('location')} AS toks FROM profiles WHERE location IS NOT NULL),
w AS (
  SELECT login, pos, l.n_tokens, array_to_string(toks[pos + 1 : pos + l.n_tokens], ' ') AS phrase
  FROM (SELECT login, toks, unnest(range(len(toks))) AS pos FROM t)
  JOIN (SELECT DISTINCT n_tokens FROM d) l ON pos + l.n_tokens <= len(toks))
SELECT DISTINCT w.login, CAST(w.pos AS INTEGER) AS pos, d.phrase, CAST(d.n_tokens AS INTEGER) AS n_tokens, d.country
FROM w JOIN d ON w.phrase = d.phrase AND w.n_tokens = d.n_tokens
"""


# ---- composed statements: sectors, countries, merge and report ---------------------------------

SECTOR_NAMES = ["academic", "business", "government", "nonprofit"]
_US_PATTERN = "new jersey|new mexico|(^|[^\\p{L}\\p{N}_])(usa|nyc|sfo|hou|atl)([^\\p{L}\\p{N}_]|$)"
_PLACEHOLDER = "^(NA|\\|)+\\n?\\z"


def _phrase_matches(dict_name: str, dict_select: str, text_sql: str) -> str:
    """CTEs <dict_name>_d (normalized dictionary) and <dict_name>_m (matches of text_sql rows)."""
    return f"""
{dict_name}_d AS (
  SELECT DISTINCT array_to_string(toks, ' ') AS phrase, len(toks) AS n_tokens, * EXCLUDE (toks)
  FROM (SELECT {tokens_sql('phrase')} AS toks, {dict_select}) WHERE len(toks) > 0),
{dict_name}_t AS (SELECT * EXCLUDE (text), {tokens_sql('text')} AS toks FROM ({text_sql}) WHERE text IS NOT NULL),
{dict_name}_w AS (
  SELECT * EXCLUDE (toks, n_tokens), l.n_tokens, array_to_string(toks[pos + 1 : pos + l.n_tokens], ' ') AS phrase
  FROM (SELECT *, unnest(range(len(toks))) AS pos FROM {dict_name}_t)
  JOIN (SELECT DISTINCT n_tokens FROM {dict_name}_d) l ON pos + l.n_tokens <= len(toks)),
{dict_name}_m AS (
  SELECT w.* EXCLUDE (phrase, n_tokens), d.* FROM {dict_name}_w w
  JOIN {dict_name}_d d ON w.phrase = d.phrase AND w.n_tokens = d.n_tokens)"""


_DOMAIN_MATCHES = """
dd AS (
  SELECT DISTINCT regexp_replace(lower(trim(domain, ' \t\n\r')), '\\.$', '') AS domain, organization, sector, country
  FROM email_domains),
de AS (SELECT login, trim(author_email, ' \t\n\r') AS e FROM profiles WHERE author_email IS NOT NULL),
ddom AS (
  SELECT login, regexp_replace(lower(split_part(e, '@', -1)), '\\.$', '') AS domain FROM de
  WHERE contains(e, '@') AND split_part(e, '@', -1) <> ''),
dhits AS (SELECT ddom.login, dd.* FROM ddom JOIN dd ON ddom.domain = dd.domain OR ddom.domain LIKE '%.' || dd.domain),
dbest AS (SELECT login, max(length(domain)) AS l FROM dhits GROUP BY login),
dm AS (SELECT DISTINCT h.login, h.domain, h.organization, h.sector, h.country
       FROM dhits h JOIN dbest b ON h.login = b.login AND length(h.domain) = b.l)"""


def sector_sql(sectors: list[str] = SECTOR_NAMES) -> str:
    """attribute_sectors (or a subset of sectors) as one statement."""
    parts = [
        "WITH" + _phrase_matches("org", "organization, sector, country FROM organizations",
                                 "SELECT login, company AS text FROM profiles") + ",",
        _DOMAIN_MATCHES + ",",
        """
co AS (SELECT login, sector, string_agg(organization, '|' ORDER BY p, organization) AS cell
       FROM (SELECT login, sector, organization, min(pos) AS p FROM org_m GROUP BY ALL) GROUP BY login, sector),
eo AS (SELECT login, sector, string_agg(DISTINCT organization, '|' ORDER BY organization) AS cell
       FROM dm WHERE organization IS NOT NULL AND sector IS NOT NULL GROUP BY login, sector),
cc AS (SELECT login, sector, string_agg(DISTINCT country, '|' ORDER BY country) AS cell
       FROM (SELECT login, sector, country FROM org_m
             UNION ALL SELECT login, sector, country FROM dm WHERE organization IS NOT NULL AND sector IS NOT NULL)
       WHERE country IS NOT NULL GROUP BY login, sector)""",
    ]
    cols, joins = [], []
    for s in sectors:
        cols.append(f"CASE WHEN co_{s}.cell IS NOT NULL OR eo_{s}.cell IS NOT NULL THEN 1 ELSE 0 END AS {s}")
        cols.append(f"co_{s}.cell AS organization_company_{s}")
        cols.append(f"eo_{s}.cell AS organization_email_{s}")
        cols.append(f"cc_{s}.cell AS country_{s}")
        for t in ("co", "eo", "cc"):
            joins.append(f"LEFT JOIN {t} {t}_{s} ON {t}_{s}.login = p.login AND {t}_{s}.sector = '{s}'")
    parts.append("SELECT p.login, " + ", ".join(cols) + " FROM profiles p " + " ".join(joins))
    return "\n".join(parts)


ATTRIBUTED_SECTORS_SQL = sector_sql()
ACADEMIC_SECTOR_SQL = sector_sql(["academic"])
BUSINESS_SECTOR_SQL = sector_sql(["business"])
GOVERNMENT_SECTOR_SQL = sector_sql(["government"])
NONPROFIT_SECTOR_SQL = sector_sql(["nonprofit"])

_PLACE_LONG_CTES = (
    "WITH"
    + _phrase_matches(
        "pl", "country FROM places",
        "SELECT login, 'location' AS source, location AS text FROM profiles "
        "UNION ALL SELECT login, 'bio', bio FROM profiles "
        "UNION ALL SELECT login, 'socialaccounts', array_to_string(socialaccounts, ' ') FROM profiles",
    )
    + ","
    + _DOMAIN_MATCHES
    + """,
long AS (
  SELECT login, source, country, CAST(min(pos) AS INTEGER) AS first_pos,
         CAST(count(DISTINCT pos) AS INTEGER) AS n_matches
  FROM (SELECT login, source, country, pos FROM pl_m
        UNION ALL SELECT login, 'email', country, 0 FROM dm WHERE country IS NOT NULL)
  GROUP BY login, source, country),
supp AS (
  SELECT login, source, country, first_pos, false AS supplemented FROM long
  UNION ALL
  SELECT p.login, 'location', 'United States', CAST(NULL AS INTEGER), true FROM profiles p
  WHERE regexp_matches(lower(p.location), '""" + _US_PATTERN + """')
    AND NOT EXISTS (SELECT 1 FROM long l WHERE l.login = p.login AND l.source = 'location'
                    AND l.country = 'United States'))"""
)

PLACES_LONG_SQL = _PLACE_LONG_CTES + "\nSELECT * FROM long"
COUNTRY_ROWS_SQL = _PLACE_LONG_CTES + "\nSELECT * FROM supp"
PLACES_WIDE_SQL = _PLACE_LONG_CTES + """
, firsts AS (SELECT login, source, country, min(supplemented::INT) AS s, min(first_pos) AS f FROM supp GROUP BY ALL)
SELECT p.login,
""" + ",\n".join(
    f"  (SELECT string_agg(country, ' | ' ORDER BY s, f NULLS LAST, country) FROM firsts x "
    f"WHERE x.login = p.login AND x.source = '{s}') AS country_{s}"
    for s in ["location", "bio", "socialaccounts", "email"]
) + "\nFROM profiles p"

_SECTOR_COLUMNS = ["isemployee"] + [
    c for s in SECTOR_NAMES for c in (s, f"organization_company_{s}", f"organization_email_{s}", f"country_{s}")
]


def _clean(c: str) -> str:
    if c == "isemployee" or c in SECTOR_NAMES:
        inner = c
    else:
        inner = f"CASE WHEN regexp_matches({c}, '{_PLACEHOLDER}') THEN NULL ELSE {c} END"
    override = {"business": "1", "organization_company_business": "'GitHub'", "country_business": "'United States'"}
    if c in override:
        return f"CASE WHEN isemployee THEN {override[c]} WHEN NOT isemployee THEN {inner} END AS {c}"
    return f"{inner} AS {c}"


def _recode(c: str) -> str:
    return f"CASE {c} WHEN 'Czech Republic' THEN 'Czechia' WHEN 'Hong Kong' THEN 'China' ELSE {c} END"


_GEO = ["country_location", "country_bio", "country_socialaccounts", "country_email"]
_MERGED_CTES = (
    "WITH s0 AS (SELECT login, " + ", ".join(_clean(c) for c in _SECTOR_COLUMNS) + " FROM sector_assignments),\n"
    "s1 AS (SELECT * FROM s0 QUALIFY row_number() OVER (PARTITION BY login ORDER BY "
    + ", ".join(f"{c} NULLS FIRST" for c in _SECTOR_COLUMNS)
    + ") = 1),\n"
    "g AS (SELECT login, "
    + ", ".join(
        f"coalesce(string_agg(DISTINCT {c}, ' | ' ORDER BY {c}) FILTER (WHERE {c} <> 'NA'), '') AS {c}" for c in _GEO
    )
    + " FROM geo_assignments WHERE login IS NOT NULL GROUP BY login),\n"
    "m AS (SELECT p.* EXCLUDE (isemployee), "
    + ", ".join(_recode(f"s1.{c}") + f" AS {c}" if c.startswith("country_") else f"s1.{c}" for c in _SECTOR_COLUMNS)
    + ", "
    + ", ".join(
        _recode(f"g.{c}") + f" AS {c}" for c in ["country_location", "country_email", "country_bio", "country_socialaccounts"]
    )
    + " FROM profiles p LEFT JOIN s1 ON s1.login = p.login LEFT JOIN g ON g.login = p.login)"
)

MERGED_SQL = _MERGED_CTES + "\nSELECT * FROM m"

_US = "coalesce(contains(country_location, 'United States') OR contains(country_email, 'United States') " \
      "OR contains(country_academic, 'United States') OR contains(country_government, 'United States'), false)"


def _metric_rows() -> list[tuple[str, str]]:
    n = "count(*)"
    cl, ce, ca, cg = "country_location", "country_email", "country_academic", "country_government"
    wf = [f"{cl} IS NOT NULL", f"{cl} IS NULL AND {ce} IS NOT NULL",
          f"{cl} IS NULL AND {ce} IS NULL AND {ca} IS NOT NULL",
          f"{cl} IS NULL AND {ce} IS NULL AND {ca} IS NULL AND {cg} IS NOT NULL"]
    us = [f"contains({cl}, 'United States')", f"{cl} IS NULL AND contains({ce}, 'United States')",
          f"{cl} IS NULL AND {ce} IS NULL AND contains({ca}, 'United States')",
          f"{cl} IS NULL AND {ce} IS NULL AND {ca} IS NULL AND contains({cg}, 'United States')"]
    steps = ["location", "email", "academic", "government"]

    def pct(cond: str, denom: str = n) -> str:
        return f"100.0 * count(*) FILTER (WHERE {cond}) / nullif({denom}, 0)"

    def cum(conds: list[str], i: int) -> str:
        return pct(" OR ".join(f"({c})" for c in conds[: i + 1]))

    rows = [("any_country", pct(f"coalesce({cl}, {ce}, {ca}, {cg}) IS NOT NULL"))]
    rows += [(f"waterfall_{s}", cum(wf, i)) for i, s in enumerate(steps)]
    rows += [(f"added_{s}", pct(wf[i])) for i, s in enumerate(steps) if i > 0]
    rows.append(("no_company", pct("company IS NULL OR company = '' OR lower(company) = 'nothing'")))
    rows += [(f"sector_{s}", pct(f"{s} = 1")) for s in SECTOR_NAMES]
    rows += [(f"country_from_{s}", pct(f"country_{s} IS NOT NULL"))
             for s in ["location", "email", "bio", "socialaccounts"] + SECTOR_NAMES]
    rows += [(f"us_cumulative_{s}", cum(us, i)) for i, s in enumerate(steps)]
    rows += [(f"us_added_{s}", pct(us[i])) for i, s in enumerate(steps) if i > 0]
    rows.append(("us_users", pct(_US)))
    rows += [(f"us_sector_{s}", pct(f"{_US} AND {s} = 1", f"count(*) FILTER (WHERE {_US})")) for s in SECTOR_NAMES]
    rows.append(("no_location", pct("location IS NULL OR location = '' OR lower(location) = 'nothing'")))
    return rows


def metrics_sql(names: list[str] | None = None) -> str:
    rows = [(m, e) for m, e in _metric_rows() if names is None or m in names]
    body = "\nUNION ALL ".join(f"SELECT '{m}' AS metric, CAST({e} AS DOUBLE) AS value FROM m" for m, e in rows)
    return _MERGED_CTES + "\n" + body


def waterfall_sql(us: bool) -> str:
    cl, ce, ca, cg = "country_location", "country_email", "country_academic", "country_government"
    test = (lambda c: f"contains({c}, 'United States')") if us else (lambda c: f"{c} IS NOT NULL")
    conds = [test(cl), f"{cl} IS NULL AND {test(ce)}", f"{cl} IS NULL AND {ce} IS NULL AND {test(ca)}",
             f"{cl} IS NULL AND {ce} IS NULL AND {ca} IS NULL AND {test(cg)}"]
    steps = ["location", "email", "academic", "government"]
    return _MERGED_CTES + "\n" + "\nUNION ALL ".join(
        f"SELECT '{s}' AS step, count(*) FILTER (WHERE {c}) AS n_users FROM m" for s, c in zip(steps, conds)
    )


FLAGGED_US_SQL = _MERGED_CTES + f"\nSELECT login, {_US} AS is_us FROM m"
FIRST_SIX_MERGED_SQL = _MERGED_CTES + (
    "\nSELECT login, company, location, country_location, academic, business FROM m ORDER BY login LIMIT 6"
)
TOP_US_GOVERNMENT_ORGS_SQL = _MERGED_CTES + """
SELECT organization_company_government, count(*) AS n_users,
  CAST(row_number() OVER (ORDER BY count(*) DESC, organization_company_government ASC NULLS LAST) AS INTEGER) AS rank
FROM m WHERE country_location = 'United States' GROUP BY organization_company_government
"""
USERS_BY_COUNTRY_SQL = _MERGED_CTES + """
, c AS (SELECT DISTINCT login, unnest(string_split(country_location, ' | ')) AS country FROM m
        WHERE country_location IS NOT NULL AND country_location <> '')
SELECT country, count(*) AS n_users, 100.0 * count(*) / (SELECT count(*) FROM m) AS share FROM c GROUP BY country
"""
COUNTRY_SECTOR_MATRIX_SQL = _MERGED_CTES + """
, c AS (SELECT DISTINCT login, academic, business, government, nonprofit,
          unnest(CASE WHEN country_location IS NULL OR country_location = '' THEN [NULL]
                      ELSE string_split(country_location, ' | ') END) AS country FROM m),
l AS (SELECT country, 'academic' AS sector FROM c WHERE academic = 1
      UNION ALL SELECT country, 'business' FROM c WHERE business = 1
      UNION ALL SELECT country, 'government' FROM c WHERE government = 1
      UNION ALL SELECT country, 'nonprofit' FROM c WHERE nonprofit = 1
      UNION ALL SELECT country, 'none' FROM c WHERE coalesce(academic = 1, false) = false
        AND coalesce(business = 1, false) = false AND coalesce(government = 1, false) = false
        AND coalesce(nonprofit = 1, false) = false)
SELECT country, sector, count(*) AS n_users FROM l GROUP BY country, sector
"""
ROW_COUNT_CHECK_SQL = _MERGED_CTES + """
SELECT (SELECT count(*) FROM profiles) AS n_profiles, (SELECT count(*) FROM m) AS n_merged,
       (SELECT count(*) FROM profiles) = (SELECT count(*) FROM m) AS ok
"""

_MERGE_FULL_CTES = (
    "WITH s0 AS (SELECT login, " + ", ".join(_clean(c) for c in _SECTOR_COLUMNS) + " FROM sector_assignments),\n"
    "s1 AS (SELECT * FROM s0 QUALIFY row_number() OVER (PARTITION BY login ORDER BY "
    + ", ".join(f"{c} NULLS FIRST" for c in _SECTOR_COLUMNS)
    + ") = 1),\n"
    "gc AS (SELECT login, "
    + ", ".join(
        f"coalesce(string_agg(DISTINCT {c}, ' | ' ORDER BY {c}) FILTER (WHERE {c} <> 'NA'), '') AS {c}" for c in _GEO
    )
    + " FROM geo_assignments GROUP BY login),\n"
    "mf AS (SELECT coalesce(s1.login, gc.login) AS login, s1.* EXCLUDE (login), "
    "gc.country_location, gc.country_email, gc.country_bio, gc.country_socialaccounts "
    "FROM s1 FULL OUTER JOIN gc ON s1.login IS NOT DISTINCT FROM gc.login)"
)
MERGE_FULL_SQL = _MERGE_FULL_CTES + """
SELECT login, isemployee, academic, business, government, nonprofit, country_business,
       country_location, country_email, country_bio, country_socialaccounts FROM mf
"""
MERGE_LEFT_SQL = _MERGE_FULL_CTES + """
SELECT p.login, p.company, p.location, mf.isemployee, mf.academic, mf.country_location, mf.country_email
FROM profiles p LEFT JOIN mf ON mf.login = p.login
"""


# ---- change feed ------------------------------------------------------------------------------


def applied_profiles_cte(as_of: str | None = None) -> str:
    """CTE ``applied``: profiles after the change feed (revisions up to ``as_of`` when given)."""
    cond = f"WHERE changed_at <= TIMESTAMPTZ '{as_of}'" if as_of else ""
    return f"""applied AS (
  WITH r AS (SELECT DISTINCT * FROM profile_revisions {cond}),
  w AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY login ORDER BY changed_at DESC, revision_id DESC) = 1),
  f AS (SELECT login, min(changed_at) AS first_at FROM r GROUP BY login)
  SELECT coalesce(p.login, w.login) AS login,
    CASE WHEN p.login IS NOT NULL THEN p.user_id ELSE w.user_id END AS user_id,
    p.name,
    CASE WHEN w.login IS NOT NULL THEN w.company ELSE p.company END AS company,
    CASE WHEN w.login IS NOT NULL THEN w.location ELSE p.location END AS location,
    CASE WHEN w.login IS NOT NULL THEN w.bio ELSE p.bio END AS bio,
    p.socialaccounts,
    CASE WHEN w.login IS NOT NULL THEN w.author_email ELSE p.author_email END AS author_email,
    CASE WHEN w.login IS NOT NULL THEN w.isemployee ELSE p.isemployee END AS isemployee,
    CASE WHEN p.login IS NOT NULL THEN p.followers ELSE 0 END AS followers,
    CASE WHEN p.login IS NOT NULL THEN p.public_repos ELSE 0 END AS public_repos,
    CASE WHEN p.login IS NOT NULL THEN p.created_at ELSE f.first_at END AS created_at,
    CASE WHEN w.login IS NOT NULL THEN w.changed_at ELSE p.updated_at END AS updated_at
  FROM profiles p FULL OUTER JOIN w ON p.login = w.login LEFT JOIN f ON f.login = w.login
  WHERE w.change IS DISTINCT FROM 'delete')"""


APPLIED_PROFILES_SQL = "WITH " + applied_profiles_cte() + "\nSELECT * FROM applied"
PROFILES_AS_OF_SQL = (
    "WITH " + applied_profiles_cte("2026-06-01 00:00:00+00")
    + "\nSELECT login, company, location, bio, author_email, isemployee, updated_at FROM applied"
)
DEDUPED_REVISIONS_SQL = """
SELECT revision_id, any_value(login) AS login, any_value(user_id) AS user_id, any_value(change) AS change,
  any_value(changed_at) AS changed_at, any_value(received_at) AS received_at, any_value(company) AS company,
  any_value(location) AS location, any_value(bio) AS bio, any_value(author_email) AS author_email,
  any_value(isemployee) AS isemployee, CAST(count(*) AS INTEGER) AS n_copies
FROM profile_revisions GROUP BY revision_id
"""
LATE_REVISIONS_BY_DAY_SQL = """
WITH r AS (SELECT DISTINCT revision_id, changed_at, received_at FROM profile_revisions),
d AS (SELECT CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS day,
             epoch_us(received_at) - epoch_us(changed_at) AS us FROM r)
SELECT day, count(*) AS n_revisions, count(*) FILTER (WHERE us > 3600000000) AS n_late,
  CAST(floor(max(us) / 1000000) AS BIGINT) AS max_delay_seconds,
  count(*) FILTER (WHERE us > 3600000000) / count(*) AS share_late
FROM d GROUP BY day
"""


def sector_sql_on(source_cte: str, sectors: list[str] = SECTOR_NAMES) -> str:
    """attribute_sectors over the rows of CTE ``applied`` instead of the profiles table."""
    body = sector_sql(sectors).replace("FROM profiles", "FROM applied")
    return "WITH " + source_cte + ",\n" + body[len("WITH"):]


REATTRIBUTED_SECTORS_SQL = sector_sql_on(applied_profiles_cte())

SECTOR_DRIFT_SQL = (
    "WITH old AS (" + ATTRIBUTED_SECTORS_SQL + "),\nnew AS (" + REATTRIBUTED_SECTORS_SQL + """),
o AS (SELECT login, concat_ws(',', CASE WHEN academic = 1 THEN 'academic' END, CASE WHEN business = 1 THEN 'business' END,
        CASE WHEN government = 1 THEN 'government' END, CASE WHEN nonprofit = 1 THEN 'nonprofit' END) AS s FROM old),
n AS (SELECT login, concat_ws(',', CASE WHEN academic = 1 THEN 'academic' END, CASE WHEN business = 1 THEN 'business' END,
        CASE WHEN government = 1 THEN 'government' END, CASE WHEN nonprofit = 1 THEN 'nonprofit' END) AS s FROM new)
SELECT o.login, o.s AS old_sectors, n.s AS new_sectors FROM o JOIN n ON o.login = n.login WHERE o.s <> n.s
"""
)


def built_profiles_sql(source_cte: str | None = None) -> str:
    """The merged table built from profiles (or from CTE ``applied``) and the dictionaries alone."""
    cells = ", ".join(
        f"coalesce(string_agg(DISTINCT country, ' | ' ORDER BY country) FILTER (WHERE source = '{s}'), '') AS country_{s}"
        for s in ["location", "email", "bio", "socialaccounts"]
    )
    text = (
        f"WITH a AS ({ATTRIBUTED_SECTORS_SQL}), k AS ({COUNTRY_ROWS_SQL}), g AS (SELECT login, {cells} FROM k GROUP BY login),\n"
        "s0 AS (SELECT a.*, p.isemployee FROM a JOIN profiles p USING (login)),\n"
        "s1 AS (SELECT login, " + ", ".join(_clean(c) for c in _SECTOR_COLUMNS) + " FROM s0)\nSELECT p.* EXCLUDE (isemployee), "
        + ", ".join(_recode(f"s1.{c}") + f" AS {c}" if c.startswith("country_") else f"s1.{c}" for c in _SECTOR_COLUMNS) + ", "
        + ", ".join(_recode(f"g.{c}") + f" AS {c}" for c in ["country_location", "country_email", "country_bio", "country_socialaccounts"])
        + " FROM profiles p LEFT JOIN s1 ON s1.login = p.login LEFT JOIN g ON g.login = p.login"
    )
    if source_cte is None:
        return text
    return "WITH " + source_cte + ", " + text.replace("FROM profiles", "FROM applied").replace("JOIN profiles", "JOIN applied")[len("WITH "):]


BUILT_PROFILES_SQL = built_profiles_sql()
REFRESHED_PROFILES_SQL = built_profiles_sql(applied_profiles_cte())


def _on_applied(text: str) -> str:
    """A statement over CTE ``applied`` instead of the profiles table."""
    return text.replace("FROM profiles", "FROM applied")


# Every revision judged by itself, as if it were a profile.
ATTRIBUTED_REVISIONS_SQL = (
    "WITH applied AS (SELECT DISTINCT CAST(revision_id AS VARCHAR) AS login, revision_id, login AS name, changed_at, company, "
    "location, bio, author_email, CAST(NULL AS VARCHAR[]) AS socialaccounts FROM profile_revisions WHERE change <> 'delete'),\n"
    "a AS (" + _on_applied(ATTRIBUTED_SECTORS_SQL) + "), k AS (" + _on_applied(COUNTRY_ROWS_SQL) + """),
c AS (SELECT login, string_agg(DISTINCT country, ' | ' ORDER BY country) AS countries FROM k GROUP BY login)
SELECT p.revision_id, p.name AS login, p.changed_at,
  concat_ws(',', """ + ", ".join(f"CASE WHEN {s} = 1 THEN '{s}' END" for s in SECTOR_NAMES) + """) AS sectors,
  array_to_string(list_sort(list_distinct(string_split(concat_ws('|', """
    + ", ".join(f"organization_company_{s}, organization_email_{s}" for s in SECTOR_NAMES)
    + """), '|'))), '|') AS organizations,
  coalesce(countries, '') AS countries
FROM applied p JOIN a USING (login) LEFT JOIN c USING (login)"""
)

# Consecutive revisions of a login whose location names exactly one country.
COUNTRY_MOVES_SQL = (
    "WITH applied AS (SELECT DISTINCT location AS login, location, CAST(NULL AS VARCHAR) AS bio, CAST(NULL AS VARCHAR) AS author_email, "
    "CAST(NULL AS VARCHAR[]) AS socialaccounts FROM profile_revisions WHERE location IS NOT NULL),\n"
    "k AS (" + _on_applied(COUNTRY_ROWS_SQL) + """),
c AS (SELECT login AS location, min(country) AS country FROM k GROUP BY login HAVING count(DISTINCT country) = 1),
r AS (SELECT DISTINCT revision_id, login, changed_at, location FROM profile_revisions),
m AS (SELECT login, changed_at, country, lag(country) OVER (PARTITION BY login ORDER BY changed_at, revision_id) AS before
      FROM r JOIN c USING (location))
SELECT CAST(date_trunc('month', changed_at AT TIME ZONE 'UTC') AS DATE) AS month, before AS from_country, country AS to_country,
  count(*) AS n_moves, count(DISTINCT login) AS n_users
FROM m WHERE before <> country GROUP BY ALL"""
)

DICTIONARY_USAGE_SQL = (
    "WITH" + _phrase_matches("ou", "1 AS k FROM organizations", "SELECT login, company AS text FROM profiles") + ","
    + _phrase_matches(
        "pu", "1 AS k FROM places",
        "SELECT login, location AS text FROM profiles UNION ALL SELECT login, bio FROM profiles "
        "UNION ALL SELECT login, array_to_string(socialaccounts, ' ') FROM profiles",
    ) + "," + _DOMAIN_MATCHES + """,
m AS (SELECT DISTINCT 'organizations' AS dictionary, login, phrase AS entry FROM ou_m
      UNION ALL SELECT DISTINCT 'places', login, phrase FROM pu_m
      UNION ALL SELECT DISTINCT 'email_domains', login, domain FROM dhits),
n AS (SELECT *, count(*) OVER (PARTITION BY dictionary, login) AS together FROM m),
e AS (SELECT DISTINCT 'organizations' AS dictionary, phrase AS entry FROM ou_d UNION ALL SELECT DISTINCT 'places', phrase FROM pu_d
      UNION ALL SELECT DISTINCT 'email_domains', domain FROM dd WHERE domain <> '')
SELECT dictionary, entry, count(login) AS n_profiles, count(*) FILTER (WHERE together = 1) AS n_alone
FROM e LEFT JOIN n USING (dictionary, entry) GROUP BY ALL"""
)


# ---- quality and review -------------------------------------------------------------------------

REVIEWER_DISAGREEMENT_SQL = """
SELECT login, count(*) AS n_reviews, string_agg(DISTINCT sector, ',' ORDER BY sector) AS sectors,
  arg_max(sector, (reviewed_at, review_id)) AS latest_sector
FROM review_labels GROUP BY login HAVING count(DISTINCT sector) >= 2
"""

ATTRIBUTION_VS_REVIEW_SQL = (
    "WITH s AS (" + ATTRIBUTED_SECTORS_SQL + """),
l AS (SELECT login, arg_max(sector, (reviewed_at, review_id)) AS label FROM review_labels
      WHERE login IN (SELECT login FROM profiles) GROUP BY login),
b AS (SELECT * FROM l JOIN s USING (login)),
x AS (SELECT 'academic' AS sector, academic = 1 AS pred, label = 'academic' AS lab FROM b
      UNION ALL SELECT 'business', business = 1, label = 'business' FROM b
      UNION ALL SELECT 'government', government = 1, label = 'government' FROM b
      UNION ALL SELECT 'nonprofit', nonprofit = 1, label = 'nonprofit' FROM b),
c AS (SELECT sector, count(*) FILTER (WHERE pred AND lab) AS tp, count(*) FILTER (WHERE pred AND NOT lab) AS fp,
        count(*) FILTER (WHERE NOT pred AND lab) AS fn FROM x GROUP BY sector)
SELECT n.sector, coalesce(tp, 0) AS tp, coalesce(fp, 0) AS fp, coalesce(fn, 0) AS fn,
  CAST(coalesce(tp, 0) AS DOUBLE) / nullif(coalesce(tp, 0) + coalesce(fp, 0), 0) AS precision,
  CAST(coalesce(tp, 0) AS DOUBLE) / nullif(coalesce(tp, 0) + coalesce(fn, 0), 0) AS recall
FROM (VALUES ('academic'), ('business'), ('government'), ('nonprofit')) n(sector) LEFT JOIN c USING (sector)
"""
)

TOP_ORGANIZATIONS_BY_SECTOR_SQL = (
    "WITH s AS (" + ATTRIBUTED_SECTORS_SQL + "),\nu AS ("
    + "\nUNION ".join(
        f"SELECT DISTINCT '{x}' AS sector, unnest(string_split(organization_company_{x}, '|')) AS organization, login "
        f"FROM s WHERE organization_company_{x} IS NOT NULL "
        f"UNION SELECT DISTINCT '{x}', unnest(string_split(organization_email_{x}, '|')), login "
        f"FROM s WHERE organization_email_{x} IS NOT NULL"
        for x in SECTOR_NAMES
    )
    + """),
c AS (SELECT sector, organization, count(*) AS n_users FROM u GROUP BY ALL)
SELECT sector, organization, n_users, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY sector ORDER BY n_users DESC, organization) AS rank FROM c)
WHERE rank <= 20
"""
)

QUARANTINED_EMAILS_SQL = """
WITH t AS (SELECT login, author_email, trim(author_email, ' \t\n\r') AS e FROM profiles WHERE author_email IS NOT NULL),
r AS (SELECT login, author_email,
  CASE WHEN e = '' THEN 'empty'
       WHEN NOT contains(e, '@') THEN 'no_at'
       WHEN split_part(e, '@', -1) = '' THEN 'no_domain'
       WHEN split_part(e, '@', 1) = '' THEN 'no_local_part'
       WHEN length(e) - length(replace(e, '@', '')) > 1 THEN 'several_at' END AS reason FROM t)
SELECT * FROM r WHERE reason IS NOT NULL
"""

UNMATCHED_LOCATION_TERMS_SQL = (
    "WITH" + _phrase_matches("pl", "country FROM places", "SELECT login, location AS text FROM profiles") + """,
t AS (SELECT regexp_replace(lower(trim(location, ' \t\n\r')), '\\s+', ' ', 'g') AS term FROM profiles
      WHERE location IS NOT NULL AND trim(location, ' \t\n\r') <> '' AND login NOT IN (SELECT login FROM pl_m)),
c AS (SELECT term, count(*) AS n_profiles FROM t GROUP BY term)
SELECT term, n_profiles, CAST(row_number() OVER (ORDER BY n_profiles DESC, term) AS INTEGER) AS rank FROM c
ORDER BY n_profiles DESC, term LIMIT 100
"""
)


def _dictionary_check_sql(table: str, entry: str, payload: str, tidy: str) -> str:
    return f"""
SELECT '{table}' AS dictionary, e.entry, e.problem, (SELECT count(*) FROM {table} x WHERE x.{entry} = e.entry) AS n_rows
FROM (
  SELECT DISTINCT {entry} AS entry, 'untidy' AS problem FROM {table} WHERE {entry} <> {tidy.format(c=entry)}
  UNION SELECT DISTINCT {entry}, 'repeated' FROM (SELECT *, count(*) AS k FROM {table} GROUP BY ALL) WHERE k > 1
  UNION SELECT DISTINCT {entry}, 'ambiguous' FROM {table} WHERE {tidy.format(c=entry)} IN (
        SELECT {tidy.format(c=entry)} FROM {table} GROUP BY 1 HAVING count(DISTINCT ({payload})) > 1)
) e"""


DICTIONARY_CHECKS_SQL = "\nUNION ALL ".join(
    [
        _dictionary_check_sql("organizations", "phrase", "organization, sector, country", "lower(trim({c}, ' \t\n\r'))"),
        _dictionary_check_sql("places", "phrase", "country, country", "lower(trim({c}, ' \t\n\r'))"),
        _dictionary_check_sql("email_domains", "domain", "organization, sector, country",
                              "regexp_replace(lower(trim({c}, ' \t\n\r')), '\\.$', '')"),
    ]
)


# Alias groups: connected components of logins linked by an equal company key or an equal email
# domain outside the 20 most common, by reachability over the graph of distinct keys.
ALIAS_GROUPS_SQL = r"""
WITH base AS (
    SELECT login,
           regexp_replace(regexp_replace(lower(company), '^\s+|\s+$', '', 'g'), '^@', '') AS k,
           regexp_replace(author_email, '^\s+|\s+$', '', 'g') AS e
    FROM profiles
), parsed AS (
    SELECT login,
           CASE WHEN k <> '' AND k <> 'nothing' THEN k END AS company_key,
           CASE WHEN strpos(e, '@') > 0 AND regexp_extract(e, '@([^@]*)$', 1) <> ''
                THEN regexp_replace(lower(regexp_extract(e, '@([^@]*)$', 1)), '\.$', '') END AS domain
    FROM base
), common AS (
    SELECT domain FROM (
        SELECT domain, count(*) AS n FROM parsed WHERE domain IS NOT NULL GROUP BY domain
        ORDER BY n DESC, domain LIMIT 20
    )
), keyed AS (
    SELECT login, 'c:' || company_key AS ckey,
           CASE WHEN domain NOT IN (SELECT domain FROM common) THEN 'd:' || domain END AS dkey
    FROM parsed
), edges AS (
    SELECT DISTINCT coalesce(ckey, dkey) AS a, coalesce(dkey, ckey) AS b
    FROM keyed WHERE ckey IS NOT NULL OR dkey IS NOT NULL
), und AS (
    SELECT a, b FROM edges UNION SELECT b, a FROM edges
), reach AS (
    WITH RECURSIVE r(node, other) AS (
        SELECT a, a FROM und
        UNION
        SELECT r.node, und.b FROM r JOIN und ON r.other = und.a
    )
    SELECT node, min(other) AS component FROM r GROUP BY node
), login_component AS (
    SELECT keyed.login, reach.component
    FROM keyed JOIN reach ON reach.node = coalesce(keyed.ckey, keyed.dkey)
), stats AS (
    SELECT component, min(login) AS group_id, count(*) AS group_size FROM login_component GROUP BY component
)
SELECT login, group_id, group_size FROM login_component JOIN stats USING (component)
UNION ALL
SELECT login, login AS group_id, 1 AS group_size FROM keyed WHERE ckey IS NULL AND dkey IS NULL
"""


# Place and organization phrases in company text, without matches whose span lies inside a strictly
# longer match of the same login.
LONGEST_COMPANY_MATCHES_SQL = f"""
WITH {_phrase_matches(
    "lm",
    "kind, value FROM (SELECT phrase, 'place' AS kind, country AS value FROM places "
    "UNION ALL SELECT phrase, 'organization' AS kind, organization AS value FROM organizations)",
    "SELECT login, company AS text FROM profiles",
)}
SELECT DISTINCT m.login, CAST(m.pos AS INTEGER) AS pos, CAST(m.n_tokens AS INTEGER) AS n_tokens, m.phrase, m.kind, m.value
FROM lm_m m
WHERE NOT EXISTS (
  SELECT 1 FROM lm_m o
  WHERE o.login = m.login AND o.n_tokens > m.n_tokens
    AND o.pos <= m.pos AND o.pos + o.n_tokens >= m.pos + m.n_tokens)
"""


# Fuzzy resolution by brute force: every unmatched organization mention against every dictionary
# phrase, Dice similarity of padded character trigram sets, best phrase at or above 0.6.
FUZZY_ORGANIZATIONS_SQL = f"""
WITH pieces AS (
  SELECT unnest(regexp_split_to_array(company, '\\s*,\\s*|\\s+[|&/]\\s+')) AS raw FROM profiles
  WHERE company IS NOT NULL),
mentions AS (
  SELECT array_to_string({tokens_sql("lower(regexp_replace(regexp_replace(raw, '^\\s+|\\s+$', '', 'g'), "
                                     "'(?i)^(?:ex-|ex |now |formerly |former )', ''))")}, ' ') AS text
  FROM pieces),
counts AS (SELECT text, count(*) AS n_profiles FROM mentions WHERE text <> '' GROUP BY text),
{_phrase_matches("fz", "organization, sector FROM organizations", "SELECT text AS t0, text FROM counts")},
unmatched AS (SELECT * FROM counts WHERE text NOT IN (SELECT t0 FROM fz_m)),
grams AS (
  SELECT phrase, list_distinct([substr(' ' || phrase || ' ', i, 3)
                                for i in range(1, greatest(length(phrase), 1) + 1)]) AS g
  FROM (SELECT DISTINCT phrase FROM fz_d)),
tgrams AS (
  SELECT text, n_profiles, list_distinct([substr(' ' || text || ' ', i, 3)
                                          for i in range(1, greatest(length(text), 1) + 1)]) AS g
  FROM unmatched),
scored AS (
  SELECT t.text, t.n_profiles, p.phrase,
         2.0 * len(list_intersect(t.g, p.g)) / (len(t.g) + len(p.g)) AS similarity
  FROM tgrams t, grams p),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY text ORDER BY similarity DESC, phrase) AS r FROM scored
    WHERE similarity >= 0.6)
  WHERE r = 1),
entry AS (
  SELECT phrase, organization, sector FROM (
    SELECT phrase, organization, sector,
           row_number() OVER (PARTITION BY phrase ORDER BY organization, sector) AS r FROM fz_d)
  WHERE r = 1)
SELECT best.text AS company, best.n_profiles, best.phrase, entry.organization, entry.sector, best.similarity
FROM best JOIN entry USING (phrase)
"""


def _value_set(c: str) -> str:
    return (
        f"list_sort(list_distinct(list_filter(list_transform(string_split(coalesce({c}, ''), '|'), lambda x: trim(x)), "
        f"lambda x: x <> '' AND x <> 'NA' AND NOT regexp_matches(x, '{_PLACEHOLDER}'))))"
    )


def _detector_parity_sql() -> str:
    stored_cols = list(_SECTOR_COLUMNS)
    out_cols = [c for s in SECTOR_NAMES for c in (s, f"organization_company_{s}", f"organization_email_{s}", f"country_{s}")]
    cleaned = ", ".join(
        c if c == "isemployee" or c in SECTOR_NAMES else f"CASE WHEN regexp_matches({c}, '{_PLACEHOLDER}') THEN NULL ELSE {c} END AS {c}"
        for c in stored_cols
    )
    same = []
    for c in out_cols:
        if c in SECTOR_NAMES:
            cond = f"CAST(r.{c} AS INTEGER) IS NOT DISTINCT FROM CAST(s.{c} AS INTEGER)"
        else:
            cond = f"{_value_set('r.' + c)} = {_value_set('s.' + c)}"
        same.append(f"count(*) FILTER (WHERE r.login IS NOT NULL AND s.login IS NOT NULL AND {cond}) AS \"{c}\"")
    unpivot = " UNION ALL ".join(
        f"SELECT 'sector' AS output, '{c}' AS \"column\", n, \"{c}\" AS n_equal, ms, mr FROM sc" for c in out_cols
    )
    geo_unpivot = " UNION ALL ".join(
        f"SELECT login, '{src}' AS source, trim(country_{src}) AS country FROM geo_assignments WHERE login IS NOT NULL"
        for src in ["location", "bio", "socialaccounts", "email"]
    )
    return f"""
WITH rs AS ({ATTRIBUTED_SECTORS_SQL}),
rc AS ({COUNTRY_ROWS_SQL}),
s0 AS (SELECT login, {cleaned} FROM sector_assignments),
s1 AS (SELECT * FROM s0 QUALIFY row_number() OVER (PARTITION BY login ORDER BY
       {", ".join(f"{c} NULLS FIRST" for c in stored_cols)}) = 1),
sc AS (SELECT count(*) FILTER (WHERE r.login IS NOT NULL AND s.login IS NOT NULL) AS n,
              count(*) FILTER (WHERE s.login IS NULL) AS ms, count(*) FILTER (WHERE r.login IS NULL) AS mr,
              {", ".join(same)}
       FROM (SELECT * FROM rs WHERE login IN (SELECT login FROM profiles)) r FULL OUTER JOIN s1 s ON r.login = s.login),
sector_rows AS ({unpivot}),
stored_logins AS (SELECT DISTINCT login FROM geo_assignments WHERE login IS NOT NULL),
presence AS (SELECT p.login AS pl, g.login AS gl FROM profiles p FULL OUTER JOIN stored_logins g ON p.login = g.login),
compared AS (SELECT pl AS login FROM presence WHERE pl IS NOT NULL AND gl IS NOT NULL),
stored_long AS (SELECT DISTINCT * FROM ({geo_unpivot}) WHERE country IS NOT NULL AND country <> '' AND country <> 'NA'),
rebuilt_long AS (SELECT DISTINCT login, source, country FROM rc),
differing AS (
  SELECT DISTINCT coalesce(a.login, b.login) AS login, coalesce(a.source, b.source) AS source
  FROM (SELECT * FROM rebuilt_long WHERE login IN (SELECT login FROM compared)) a
  FULL OUTER JOIN (SELECT * FROM stored_long WHERE login IN (SELECT login FROM compared)) b
    ON a.login = b.login AND a.source = b.source AND a.country = b.country
  WHERE a.login IS NULL OR b.login IS NULL),
gcounts AS (SELECT count(*) FILTER (WHERE pl IS NOT NULL AND gl IS NOT NULL) AS n,
                   count(*) FILTER (WHERE gl IS NULL) AS ms, count(*) FILTER (WHERE pl IS NULL) AS mr FROM presence),
country_rows AS (
  SELECT 'country' AS output, 'country_' || s.source AS "column", g.n,
         g.n - coalesce((SELECT count(*) FROM differing d WHERE d.source = s.source), 0) AS n_equal, g.ms, g.mr
  FROM (SELECT unnest(['location', 'bio', 'socialaccounts', 'email']) AS source) s, gcounts g)
SELECT output, "column", CAST(n AS BIGINT) AS n_compared, CAST(n_equal AS BIGINT) AS n_equal,
       CASE WHEN n = 0 THEN NULL ELSE n_equal / n END AS agreement,
       CAST(ms AS BIGINT) AS n_missing_stored, CAST(mr AS BIGINT) AS n_missing_rebuilt
FROM (SELECT * FROM sector_rows UNION ALL SELECT * FROM country_rows)
"""


# Agreement of rebuilt sector and country attribution with the stored outputs, per column.
DETECTOR_PARITY_SQL = _detector_parity_sql()
