"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of an account number by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
_IBANS = "|".join(rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, countries in IBAN_LENGTHS.items())

# Kind: pattern.  Possessive quantifiers and the conditions on what stands before a
# match change no match; they keep the search linear in runs of digits or letters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++|\G[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": rf"(?<![A-Za-z0-9])(?:{_IBANS})(?![A-Za-z0-9])",
}
# A text without a match for this has none for the pattern either, and is not searched further.
SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]", "iban": r"[A-Z]{2}[0-9]{2}"}
# Kinds whose spans are reported whatever their score.
CERTAIN = ("email", "ip", "card", "phone")

# Words that, shortly before a span, make it likelier to be what it looks like.
CONTEXT = {
    "email": "mail|contact|write|adresse|correo",
    "ip": "ip|address|host|server|login",
    "card": "card|visa|mastercard|credit|pay|karte|carte|tarjeta",
    "phone": "phone|call|tel|mobile|fax|anruf",
    "iban": "iban|account|bank|konto|compte|cuenta",
}
BEFORE = 40


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check: from the right, every second one is doubled."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _mod97(iban: Column) -> Column:
    """Whether an account number passes ISO 7064: first four characters last, A = 10, remainder 1."""
    plain = F.regexp_replace(iban, " ", "")
    moved = F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4))
    value = lambda c: F.when(c >= "A", F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
    rest = F.aggregate(
        F.split(moved, ""), F.lit(0), lambda r, c: (r * F.when(c >= "A", 100).otherwise(10) + value(c)) % 97
    )
    return rest == 1


def _confirmed(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        digits = _digits(match)
        return F.length(digits).between(12, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    if kind == "iban":
        return _mod97(match)
    return F.lit(True)


def _spans(kind: str, order: int, text: Column, matches: Column) -> Column:
    """Confirmed matches with their places, counted in code points: the lengths of what lies between them add up."""
    between = F.split(text, PATTERNS[kind], -1)
    empty = F.array().cast("array<struct<start:int,order:int,kind:string,end:int,match:string>>")

    def add(so_far: Column, k: Column) -> Column:
        start = so_far["at"] + F.length(so_far["between"][k])
        end = start + F.length(matches[k])
        span = F.struct(
            start.alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), end.alias("end"), matches[k].alias("match")
        )
        return F.struct(end.alias("at"), so_far["between"].alias("between"), F.array_append(so_far["spans"], span).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), between.alias("between"), empty.alias("spans"))
    found = F.aggregate(F.sequence(F.lit(0), F.size(matches) - 1), begin, add, lambda x: x["spans"])
    return F.when(F.size(matches) > 0, F.filter(found, lambda s: _confirmed(kind, s["match"]))).otherwise(empty)


def find_personal_data(docs: DataFrame, text_column: str = "text", min_score: float = 0.7) -> DataFrame:
    """Add `personal_data`: an array of (start, end, kind, score), in order of start.

    Places are code points, `end` exclusive; of each kind, matches are the
    leftmost that do not overlap.  Mail and IP addresses, payment cards and
    telephone numbers are always reported.  An account number (IBAN) is
    reported from `min_score` on.  A score starts at 0.5; a checksum adds 0.3
    and a fitting word in the 40 characters before the span 0.2.  A null or
    empty text has no spans.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    columns = docs.columns
    none = F.array().cast("array<string>")
    found = docs.withColumns(
        {f"_{kind}": F.when(text.rlike(SIGNS[kind]), F.regexp_extract_all(text, F.lit(p), 0)).otherwise(none) for kind, p in PATTERNS.items()}
    )
    found = found.withColumns({f"_{kind}": _spans(kind, k, text, F.col(f"_{kind}")) for k, kind in enumerate(PATTERNS)})

    def scored(span: Column) -> Column:
        before = F.lower(F.substring(text, F.greatest(span["start"] - BEFORE, F.lit(0)) + 1, F.least(span["start"], F.lit(BEFORE))))
        hint = F.lit(False)
        for kind, words in CONTEXT.items():
            hint = F.when(span["kind"] == kind, before.rlike(rf"\b(?:{words})")).otherwise(hint)
        score = 0.5 + F.when(span["kind"].isin("card", "iban"), 0.3).otherwise(0.0) + F.when(hint, 0.2).otherwise(0.0)
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"), F.round(score, 1).alias("score"))

    spans = F.transform(F.array_sort(F.concat(*[F.col(f"_{kind}") for kind in PATTERNS])), scored)
    spans = F.filter(spans, lambda s: s["kind"].isin(*CERTAIN) | (s["score"] >= min_score))
    return found.select(*[found[c] for c in columns], spans.alias("personal_data"))


def redact(docs: DataFrame, text_column: str = "text", min_score: float = 0.7) -> DataFrame:
    """Replace each span that `find_personal_data` reports by its kind in angle brackets; of overlapping ones, the first."""
    found = find_personal_data(docs, text_column, min_score)
    text = F.col(text_column)

    def replace(so_far: Column, span: Column) -> Column:
        gap = F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"])
        return F.when(span["start"] < so_far["at"], so_far).otherwise(
            F.struct(span["end"].alias("at"), F.concat(so_far["out"], gap, F.lit("<"), span["kind"], F.lit(">")).alias("out"))
        )

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda x: F.concat(x["out"], F.substring(text, x["at"] + 1, F.length(text)))
    clean = F.when(F.size("personal_data") > 0, F.aggregate("personal_data", begin, replace, rest)).otherwise(text)
    return found.withColumn(text_column, clean).drop("personal_data")


def span_digests(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Counts by kind, all spans as text, and a digest of those that are certain, for comparing runs."""
    certain = F.filter("personal_data", lambda s: s["kind"].isin(*CERTAIN))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        id_column,
        *[count(kind).alias(f"n_{kind}") for kind in CERTAIN],
        F.sha2(text(certain), 256).alias("base_sha256"),
        text(F.col("personal_data")).alias("spans"),
    )
