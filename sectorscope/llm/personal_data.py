"""Personal data in texts: patterns propose, checksums confirm, and words nearby adjust the score.

Email and network addresses, payment cards (Luhn checksum) and international phone numbers are certain
enough to be reported on their own.  Bank accounts need the mod-97 checksum.  National phone numbers and
identity numbers look like any other number: they score below the reporting threshold and pass it only
when a word such as "phone" or "passport" stands shortly before them.

All work is done by Spark's own expressions, on whole texts.  A null or empty text has no personal data;
a repeated row is scanned once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.spans import clean, collected, count_of, listed, matches

# A match starts where no longer one could, or where the last one ended: this keeps long runs of one kind linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Characters of a bank account number by country.  Only its own length keeps a word behind it out of the match.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
KNOWN = "|".join(
    rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (rf"\x20?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
    for n, countries in IBAN_LENGTHS.items()
)
OTHER = rf"(?!{'|'.join(IBAN_LENGTHS.values())})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?"
IBAN = rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{KNOWN}|{OTHER})(?![A-Za-z0-9])"
# National numbers may open with an area code in brackets, or with a country code if a slash keeps them from being a PHONE.
OPENING = r"(?:\+(?=[\x20().0-9-]{1,20}/))?(?:\((?=[0-9\x20]{1,8}\)[\x20./-]*+[0-9]))?"
NUMBER = rf"(?<![A-Za-z0-9+.,])(?![0-9]++(?:\.[0-9]++){{3}}(?!\.?[0-9])){OPENING}[0-9](?:(?:\.|[\x20()/-]*+)[0-9]){{6,13}}(?![A-Za-z0-9])"
CONTEXT = r"(?i)\b(?:phone|tel|telephone|mobile|call|fax|passport|ssn|telefon|handy|ausweis|téléphone|passeport|teléfono|móvil|pasaporte)\b[^0-9]*$"
BEFORE = 30  # code points before a number in which such a word counts
REPORTED = 0.5
KINDS = ["email", "ip", "card", "phone", "iban", "number"]
SURE = KINDS[:4]


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def mod_97(account: Column) -> Column:
    """Remainder of a bank account number: the first four characters moved to the end, letters counted from 10."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    return F.aggregate(
        F.split(moved, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise((rest * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97)
    )


def scored(text: Column) -> list[Column]:
    """For each kind ``array<struct<kind,start,end,score>>`` of what its pattern and checksum let pass."""

    def of(kind: str, spans: Column, score) -> Column:
        return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"], s["end"], score(s).cast("double").alias("score")))

    def confirmed(spans: Column, low: int, high: int, also=lambda d: F.lit(True)) -> Column:
        return F.filter(spans, lambda s: F.length(digits(s["text"])).between(low, high) & also(digits(s["text"])))

    near = lambda s: F.substring(text, F.greatest(s["start"] - BEFORE, F.lit(0)) + 1, F.least(s["start"], F.lit(BEFORE)))
    ips = F.filter(matches(text, IP), lambda s: s["text"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
    cards = matches(text, CARD, hint=text.rlike(r"(?:[0-9][\x20-]?){12}[0-9]"))
    numbers = matches(text, NUMBER, hint=text.rlike(CONTEXT.removesuffix("[^0-9]*$")) & text.rlike(NUMBER))
    return [
        of("email", matches(text, EMAIL, hint=F.contains(text, F.lit("@"))), lambda s: F.lit(1)),
        of("ip", ips, lambda s: F.lit(0.8)),
        of("card", confirmed(cards, 13, 19, lambda d: F.call_function("luhn_check", d)), lambda s: F.lit(1)),
        of("phone", confirmed(matches(text, PHONE, hint=F.contains(text, F.lit("+"))), 9, 15), lambda s: F.lit(0.8)),
        of("iban", F.filter(matches(text, IBAN), lambda s: mod_97(s["text"]) == 1), lambda s: F.lit(1)),
        of("number", numbers, lambda s: F.when(near(s).rlike(CONTEXT), 0.7).otherwise(0.3)),
    ]


def reported(text: Column) -> Column:
    """What is reported in a text that ``clean`` has passed, by kind and then by start."""
    return F.filter(F.concat(*scored(text)), lambda s: s["score"] >= REPORTED)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, found``: what is reported in every document, by kind and then by start."""
    return docs.select("doc_id", clean(docs["text"]).alias("text")).select("doc_id", reported(F.col("text")).alias("found"))


def summed_up(found: DataFrame) -> DataFrame:
    """Counts of the certain kinds per document, a digest of their positions, and all reported positions."""
    sure = F.filter("found", lambda s: s["kind"].isin(SURE))
    counts = [count_of("found", kind) for kind in SURE]
    return found.select("doc_id", *counts, F.sha2(listed(sure), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every reported span replaced by its kind in brackets, such as ``[email]``; ``n_chars`` follows."""
    text = F.col("row")["text"]
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), clean(docs["text"]).alias("clean"))
    rows = rows.select("row", reported(F.col("clean")).alias("found"))

    def cut(so_far: Column, span: Column) -> Column:
        first = (so_far["at"] - so_far["base"]).cast("int") + 1
        plain = F.substr(so_far["rest"], first, F.greatest(span["start"] - so_far["at"], F.lit(0)).cast("int"))
        label = F.when(span["end"] > so_far["at"], F.concat(F.lit("["), span["kind"], F.lit("]")))
        return F.struct(
            F.greatest(so_far["at"], span["end"]).alias("at"), so_far["base"].alias("base"), so_far["rest"].alias("rest"),
            F.array_append(so_far["found"], F.concat(plain, F.coalesce(label, F.lit("")))).alias("found"),
        )

    # What follows the last span is cut out by one without a kind at the end of the text.
    end = F.struct(F.length(text).cast("bigint").alias("start"), F.length(text).cast("bigint").alias("end"), F.lit(None).cast("string").alias("kind"))
    ordered = F.array_append(F.array_sort(F.transform("found", lambda s: F.struct(s["start"], s["end"], s["kind"]))), end)
    # Each block of spans has its own stretch of the text, since cutting a part out of a text reads all of that.

    def stretch(passed: dict[str, Column], block: Column) -> list[Column]:
        length = F.greatest(F.get(block, F.size(block) - 1)["start"] - passed["at"], F.lit(0))
        return [passed["at"].alias("base"), F.substr(text, passed["at"].cast("int") + 1, length.cast("int")).alias("rest")]

    parts = collected(ordered, "array<string>", {"at": F.lit(0).cast("bigint")}, cut, stretch)
    rows = rows.select("row", (F.size("found") > 0).alias("changed"), F.when(F.size("found") > 0, F.array_join(parts, "")).otherwise(text).alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("changed"), F.length("text")).otherwise(F.col("row")["n_chars"]).cast("long")
    return rows.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
