"""Secrets in texts, with weak candidates reported only where their counterparts stand nearby.

Three kinds are reported wherever they occur: ``assign`` (a password-like name with a value), ``access``
(an access key id) and ``hex`` (a long hexadecimal string).  A login also needs parts that prove little
alone: an account name, a random-looking string, a server's address.  These are weak candidates.  Every
part spans a scope of ``SCOPE`` code points before and after it, and a weak candidate is reported only
when a part of another role (who, secret, where) lies in its scope, and that only counts if one of the
two is a secret.  The interval join is a sweep over a text's parts in order of position, one forward and
one backward, so its work doesn't grow with the pairs.

All work is done by Spark's own expressions, on whole texts.  A null or empty text has no secrets; a
repeated row is scanned once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.spans import INNER, clean, collected, count_of, listed, matches

SCOPE = 200
VALUE = "[A-Za-z0-9+/_.=-]"
ASSIGN = rf"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)({VALUE}+)"""
LEAST_VALUE = 6
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
ACCOUNT = r"""(?i:client_?id|account_?name|account|user_?name|user|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{3,64}"""
# A string of 32 or more characters that mixes digits with lower and upper case letters.
RANDOM = r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]{0,64}[A-Z])(?=[A-Z0-9+/_-]{0,64}[a-z])(?=[A-Za-z+/_-]{0,64}[0-9])[A-Za-z0-9+/_-]{32,}+={0,2}"
SERVER = r"\b(?:https?|ftp|postgres|postgresql|mysql|mongodb|redis|amqp)://[A-Za-z0-9@:.-]+"
WHO, SECRET, WHERE = "who", "secret", "where"
# Kind, its role in a login, and whether it is reported wherever it occurs; in the order of the report.
KINDS = [
    ("assign", SECRET, True), ("access", WHO, True), ("hex", SECRET, True),
    ("account", WHO, False), ("random", SECRET, False), ("server", WHERE, False),
]
PARTS = "array<struct<start:bigint,order:int,end:bigint,kind:string,role:string,sure:boolean>>"


def labelled(spans: Column, order: int) -> Column:
    kind, role, sure = KINDS[order]
    labels = [F.lit(kind).alias("kind"), F.lit(role).alias("role"), F.lit(sure).alias("sure")]
    return F.transform(spans, lambda s: F.struct(s["start"], F.lit(order).alias("order"), s["end"], *labels))


def parts_of(text: Column) -> Column:
    """All parts in a text freed from control characters, by start and then by kind."""
    assigned = F.filter(
        matches(text, ASSIGN, replacement=f"$1{INNER}$2"), lambda s: F.length(F.substring_index(s["text"], INNER, -1)) >= LEAST_VALUE
    )
    found = [assigned, *[matches(text, p) for p in (ACCESS, HEX, ACCOUNT, RANDOM, SERVER)]]
    rows = [labelled(spans, order) for order, spans in enumerate(found)]
    return F.array_sort(F.concat(*rows)).cast(PARTS)


def sweep(parts: Column, forward: bool) -> Column:
    """For each part in sweep order: is the nearest counterpart already passed within its scope?"""
    far = F.lit(-(2**40)).cast("bigint")
    sign = 1 if forward else -1
    roles = (WHO, SECRET, WHERE)

    def step(seen: Column, part: Column) -> Column:
        entry, exit_ = (part["start"], part["end"]) if forward else (-part["end"], -part["start"])
        other = F.when(part["role"] == SECRET, F.greatest(seen[WHO], seen[WHERE])).otherwise(seen[SECRET])
        return F.struct(
            *[F.when(part["role"] == r, F.greatest(seen[r], exit_)).otherwise(seen[r]).alias(r) for r in roles],
            F.array_append(seen["found"], other >= entry - SCOPE).alias("found"),
        )

    ordered = parts if sign > 0 else F.reverse(parts)
    near = collected(ordered, "array<boolean>", {role: far for role in roles}, step)
    return near if sign > 0 else F.reverse(near)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, secrets``: the reported parts of every document, by start and then by kind."""
    parts = docs.select("doc_id", clean(docs["text"]).alias("text")).select("doc_id", parts_of(F.col("text")).alias("parts"))
    near = F.zip_with(sweep(F.col("parts"), True), sweep(F.col("parts"), False), lambda a, b: a | b)
    reported = F.filter(
        F.zip_with("parts", near, lambda part, linked: F.when(part["sure"] | linked, part)), lambda part: part.isNotNull()
    )
    secrets = F.when(F.exists("parts", lambda p: ~p["sure"]), reported).otherwise(F.col("parts"))
    return parts.select("doc_id", secrets.alias("secrets"))


def summed_up(found: DataFrame) -> DataFrame:
    """Counts of the three certain kinds per document, a digest of their positions, and all reported positions."""
    sure = F.filter("secrets", lambda s: s["sure"])
    counts = [count_of("secrets", kind) for kind, _, certain in KINDS if certain]
    return found.select("doc_id", *counts, F.sha2(listed(sure), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
