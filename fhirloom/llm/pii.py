"""Find and mask personal data with SQL functions alone.

Patterns propose spans. Checks confirm them: part ranges for addresses, digit
counts for phones, Luhn for cards, mod 97 for bank accounts. The remaining kinds
are ambiguous on their own, so words near the span raise or lower their score.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirloom.llm.corpus import read_table

#: A proposed span is kept from this score on.
ACCEPT = 0.5
#: Characters on either side of a span that count as its context.
CONTEXT = 40
NEARBY = 0.4
#: Matches that are placed together.
GROUP = 512


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _ip_parts_fit(found: Column) -> Column:
    def fits(part: Column) -> Column:
        bare = F.ltrim(part, F.lit("0"))
        return (F.length(bare) <= 3) & (F.lpad(bare, 3, "0") <= "255")

    return F.forall(F.split(found, r"\."), fits)


def _luhn(found: Column) -> Column:
    """13 to 19 digits whose sum, every second digit from the right doubled, is a multiple of ten."""
    digits = F.split(F.reverse(_digits(found)), "")

    def value(digit: Column, i: Column) -> Column:
        n = digit.cast("int")
        twice = F.when(n > 4, n * 2 - 9).otherwise(n * 2)
        return F.when(i % 2 == 1, twice).otherwise(n)

    total = F.aggregate(F.transform(digits, value), F.lit(0), lambda a, n: a + n)
    return F.when(F.length(_digits(found)).between(13, 19), total % 10 == 0).otherwise(False)


def _phone_length(found: Column) -> Column:
    return F.length(_digits(found)).between(9, 15)


def _mod97(found: Column) -> Column:
    """An account number is valid if, its first four characters put last and letters read as 10 to 35, it leaves 1."""
    bare = F.replace(found, F.lit(" "))
    turned = F.concat(F.substr(bare, F.lit(5)), F.substr(bare, F.lit(1), F.lit(4)))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.length(bare).between(15, 34) & (F.aggregate(F.split(turned, ""), F.lit(0), step) == 1)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``needs`` is text without which the pattern cannot match. With ``whole``,
    ``pattern`` finds only where a span may begin, and ``whole`` how far it goes,
    so that a span that fails hides none that begins inside it. ``score`` is what
    a confirmed span has before its context counts, ``near`` the words that add
    to it and ``against`` those that take from it.
    """

    name: str
    pattern: str
    needs: str
    confirmed: Callable[[Column], Column] | None = None
    score: float = 1.0
    near: str = ""
    against: str = ""
    whole: str = ""


# A run that fails at its first character fails at every later one, so matches
# are tried only where a run begins or the previous match ended (\G). Possessive
# repeats keep very long runs linear and free of recursion.
_LOCAL = "[A-Za-z0-9._%+-]"
BASE = (
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", _ip_parts_fit),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){12,}+", "", _luhn),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", _phone_length),
)
#: Countries by the length of their account numbers.
_ACCOUNT_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}


def _account_number() -> str:
    """Groups of four up to the length that the country fixes; for other countries, as far as they go."""
    forms = []
    for length, countries in _ACCOUNT_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        forms.append(rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{last}")
    others = rf"(?!{'|'.join(_ACCOUNT_LENGTHS.values())})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?"
    return rf"^(?:{'|'.join(forms)}|{others})\b"


#: Characters that hold the longest account number with its spaces, and the one after it.
_WHOLE = 48
EXTRA = (
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?=(?:\x20?[A-Z0-9]{4}){2})", "", _mod97, whole=_account_number()),
    Kind(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "-",
        score=0.3,
        near=r"\b(?:ssn|social security|national id|tax id)\b",
        against=r"\b(?:order|part|invoice|isbn)\b",
    ),
    Kind(
        "secret",
        r"(?<![A-Za-z0-9])[A-Fa-f0-9]{32,}+(?![A-Za-z0-9])",
        "",
        score=0.3,
        near=r"\b(?:token|secret|password|passwd|api[_ -]?key|access[_ -]?key)\b",
        against=r"\b(?:sha1|sha256|md5|checksum|commit|digest)\b",
    ),
)


def _found(text: Column, kind: Kind) -> Column:
    """Array of (start, end, score) of one kind's accepted spans, in order; offsets count characters, end exclusive."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.split(text, kind.pattern, -1)
    pairs = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(matches)).alias("gap"), matches.alias("match"))
    nothing = F.expr("cast(struct(0, array()) as struct<at: int, spans: array<struct<start: int, end: int, found: string>>>)")

    def place(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("found"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def placed(all_pairs: Column) -> Column:
        """Spans of all matches; lists grow by copying, so they are made in groups and joined at the end."""
        none = F.expr("cast(struct(0, array()) as struct<at: int, groups: array<array<struct<start: int, end: int, found: string>>>>)")

        def place_group(done: Column, number: Column) -> Column:
            begin = F.named_struct(F.lit("at"), done["at"], F.lit("spans"), nothing["spans"])
            group = F.aggregate(F.slice(all_pairs, number * GROUP + 1, F.lit(GROUP)), begin, place)
            joined = F.transform(
                F.array(group),
                lambda g: F.struct(g["at"].alias("at"), F.concat(done["groups"], F.array(g["spans"])).alias("groups")),
            )
            return F.get(joined, 0)

        numbers = F.sequence(F.lit(0), F.floor((F.size(all_pairs) - 1) / GROUP).cast("int"))
        return F.flatten(F.aggregate(numbers, none, place_group)["groups"])

    spans = F.when(F.size(matches) > 0, F.get(F.transform(F.array(pairs), placed), 0))
    if kind.whole:

        def extended(s: Column) -> Column:
            found = F.regexp_extract(F.substr(text, s["start"] + 1, F.lit(_WHOLE)), kind.whole, 0)
            return F.struct(s["start"].alias("start"), (s["start"] + F.length(found)).alias("end"), found.alias("found"))

        spans = F.transform(spans, extended)
    if kind.confirmed:
        spans = F.filter(spans, lambda s: kind.confirmed(s["found"]))

    def scored(s: Column) -> Column:
        score = F.lit(kind.score)
        if kind.near:
            begin = F.greatest(s["start"] - CONTEXT, F.lit(0))
            around = F.lower(F.substr(text, begin + 1, s["end"] + CONTEXT - begin))
            score += F.when(around.rlike(kind.near), NEARBY).otherwise(0.0)
            score -= F.when(around.rlike(kind.against), NEARBY).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), score.alias("score"))

    accepted = F.filter(F.transform(spans, scored), lambda s: s["score"] >= ACCEPT)
    possible = F.contains(text, F.lit(kind.needs)) if kind.needs else F.lit(True)
    empty = F.expr("cast(array() as array<struct<kind: string, start: int, end: int, score: double>>)")
    return F.coalesce(F.when(possible, accepted), empty)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with ``spans``: array of (kind, start, end, score) by kind, then start.

    Offsets count characters; the end is exclusive. Spans may overlap. A null or empty text has no spans. An input column named ``spans``
    is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    return documents.withColumn("spans", F.concat(*[_found(text, kind) for kind in BASE + EXTRA]))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with each span of personal data in ``text`` replaced by its kind, such as ``<email>``.

    Of overlapping spans the first by start, then the longest, names the mask,
    and the rest of the others is removed with it. A null text stays null.
    """
    found = find_personal_data(documents)
    ordered = F.array_sort(
        F.transform("spans", lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["kind"].alias("kind")))
    )

    def masked_group(done: Column, number: Column) -> Column:
        """A group of spans works on its own stretch of text, so that long texts are not copied for every span."""
        spans = F.slice(ordered, number * GROUP + 1, F.lit(GROUP))
        base = done["at"]
        stop = F.greatest(base, F.array_max(F.transform(spans, lambda s: -s["back"])))
        stretch = F.substr(F.col("text"), base + 1, stop - base)

        def cut(part: Column, s: Column) -> Column:
            between = F.substr(part["source"], part["at"] - base + 1, s["start"] - part["at"])
            text = F.when(s["start"] >= part["at"], F.concat(part["text"], between, F.lit("<"), s["kind"], F.lit(">")))
            return F.struct(
                part["source"].alias("source"),
                F.greatest(part["at"], -s["back"]).alias("at"),
                F.coalesce(text, part["text"]).alias("text"),
            )

        start = F.struct(stretch.alias("source"), base.alias("at"), F.lit("").alias("text"))
        joined = F.transform(
            F.array(F.aggregate(spans, start, cut)),
            lambda g: F.struct(g["at"].alias("at"), F.concat(done["parts"], F.array(g["text"])).alias("parts")),
        )
        return F.get(joined, 0)

    numbers = F.sequence(F.lit(0), F.floor((F.size("spans") - 1) / GROUP).cast("int"))
    nothing = F.expr("cast(struct(0, array()) as struct<at: int, parts: array<string>>)")
    masked = F.aggregate(
        numbers, nothing, masked_group, lambda done: F.concat(F.array_join(done["parts"], ""), F.substr(F.col("text"), done["at"] + 1))
    )
    return found.withColumn("text", F.when(F.size("spans") > 0, masked).otherwise(F.col("text"))).select(*documents.columns)


def _count(spans: Column, name: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == name)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document, with a digest of the spans of the four basic kinds."""
    found = find_personal_data(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    names = [k.name for k in BASE]
    basic = F.filter("spans", lambda s: s["kind"].isin(names))
    return found.select(
        "doc_id",
        *[_count(F.col("spans"), name).alias(f"n_{name}") for name in names],
        F.sha2(_listed(basic), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
