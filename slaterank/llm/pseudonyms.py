"""Replace personal data by keyed pseudonyms of the same format.

Card, social-security and phone numbers, network addresses and dates go
through a Feistel permutation of the values of their format: a card number
becomes another valid one, a date another date. The permutation depends on
the key alone, so equal values stay equal in every document and different
ones stay different. E-mail addresses and credentials, which aren't numbers,
are replaced by a keyed digest of the same shape.
"""

from __future__ import annotations

import secrets

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.workspace import job_folder
from .storage import read_corpus

ROUNDS = 8
KEY_SETTING = "spark.slaterank.pseudonymKey"

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
EMAIL = r"(?<![\w.+-])[\w.+-]++@[A-Za-z\d-]+(?:\.[A-Za-z\d-]+)+"
IPV4 = rf"(?<![\w.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?\w)"
DATE = r"(?<![\w./-])(?:(?:19|20)\d\d-\d\d-\d\d|\d\d([./])\d\d\1(?:19|20)\d\d)(?![./-]?\w)"
SSN = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?!-?\w)"
# A card number in the usual groups, with one separator throughout.
GROUPED = r"(?:[3-6]\d{3}|2[2-7]\d\d)(?:" + "|".join(rf"(?:{s}\d{{4}}){{3}}|{s}\d{{6}}{s}\d{{4,5}}" for s in " -") + r")(?!\d)"
# What follows a number after a blank or hyphen and isn't part of it.
OTHER = (
    rf"{IPV4}|\d\d[./]\d\d[./](?:19|20)\d\d(?!\w)|(?:19|20)\d\d-\d\d-\d\d(?![\w-])|{SSN}"
    rf"|(?<= )\d{{3}}[.-]\d{{3}}[.-]\d{{4}}(?![.-]?\w)|(?<= )(?:{GROUPED}|\d{{13,19}}(?!\w))"
)
CARD = (
    rf"(?<![\w.-])(?:{GROUPED}(?:[ -](?!{OTHER})\d{{1,4}})?(?!-?\w)|\d(?:\d|[ -](?!{OTHER})\d){{12,18}}(?!-?\w))"
)
# Before, number and rest of a card match, in the order in which they are tried.
CARD_READINGS = (
    rf"^()({GROUPED}|\d{{13,19}}(?!\d))(.*)$",
    r"^()(\d(?:[ -]?\d){12,18})()$",
    rf"^(\d{{4}}[ -])({GROUPED})()$",
)
PHONE = (
    # Numbers that are complete after a hyphen and four digits, and those of ten digits after +1, end there.
    r"(?<![\w+])\+\d{1,3}(?:[ .-]?\(\d{1,4}\)[ .-]?|[ .-]\d{2,4}[ .-])\d{3,4}-\d{4}(?!-?\w)"
    r"|(?<![\w+])\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\w)"
    rf"|(?<![\w+])\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?\d{{2,4}}(?:(?:[ .-](?!{OTHER}))?\d{{2,4}}){{1,3}}(?!\w)"
    r"|(?<![\w(])\(\d{3}\) ?\d{3}-\d{4}(?!\w)|(?<![\w.-])\d{3}([.-])\d{3}\2\d{4}(?![.-]?\w)"
)
ACCESS_KEY = r"(?<!\w)(?:(?:AKIA|ASIA)[A-Z\d]{16}|gh[pousr]_[A-Za-z\d]{36})(?!\w)"
CREDENTIAL = r"(?<![A-Za-z])(?i:password|passwd|secret|token|api_?key)\s?[=:]\s?[\"']?[\w/+-]{8,}"
# Every match has one of these characters; most texts have none.
HINT = "[0-9@=:]"
PATTERN = "|".join((EMAIL, IPV4, DATE, SSN, PHONE, CARD, ACCESS_KEY, CREDENTIAL))

# 1900-01-01 to 2099-12-31 are 17 * 4297 days.
FIRST_DAY = "1900-01-01"
DAY_HALVES = (17, 4297)
# Social-security areas (001-899 without 666) with groups 01-99, and serials 0001-9999.
SSN_HALVES = (898 * 99, 9999)


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)


def permuted(key: str, kind: Column, left: Column, right: Column, lefts: Column, rights: Column) -> Column:
    """Struct ``left, right``: a keyed permutation of all pairs below ``lefts`` and ``rights``.

    Each round shifts one half by a keyed function of the other, which can be
    undone, so no two pairs meet.
    """

    def turn(at: Column, i: Column) -> Column:
        other = F.when(i % 2 == 0, at["right"]).otherwise(at["left"])
        shift = F.conv(F.substring(_digest(key, kind, i, other), 1, 15), 16, 10).cast("long")
        return F.struct(
            F.when(i % 2 == 0, (at["left"] + shift) % lefts).otherwise(at["left"]).alias("left"),
            F.when(i % 2 == 0, at["right"]).otherwise((at["right"] + shift) % rights).alias("right"),
        )

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _power(digits: Column) -> Column:
    return F.pow(F.lit(10.0), digits).cast("long")


def permuted_digits(key: str, kind: str, digits: Column) -> Column:
    """Another string of as many digits, at least two."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    pair = permuted(
        key,
        F.concat(F.lit(kind), n.cast("string")),
        F.left(digits, half),
        F.substr(digits, half + 1),
        _power(half),
        _power(n - half),
    )
    return _let(pair, lambda p: F.concat(_padded(p["left"], half), _padded(p["right"], n - half)))


def _padded(number: Column, width: Column) -> Column:
    return F.right(F.concat(F.lit("0" * 20), number.cast("string")), width)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _filled(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced in order."""
    def at(i: Column) -> Column:
        char = F.substr(text, i, F.lit(1))
        return F.when(char.rlike(r"\d"), F.substr(digits, F.length(_digits(F.left(text, i))), F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), at), "")


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Sum of digits in which every second one, from the last (``doubled`` 0) or the one before (1), counts double."""
    def value(i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = digit * 2
        return F.when(i % 2 == doubled, twice - F.when(twice > 9, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda s, i: s + value(i))


def _card(key: str, match: Column) -> Column:
    """The first reading whose check digit is right gets another number; without one, ``match`` stays."""
    def renumbered(number: Column) -> Column:
        digits = _digits(number)
        body = permuted_digits(key, "card", F.left(digits, F.length(digits) - 1))
        checked = _let(body, lambda b: F.concat(b, ((10 - _luhn_sum(b, 0) % 10) % 10).cast("string")))
        return _let(checked, lambda new: _filled(number, new))

    def valid(reading: Column) -> Column:
        return (reading[1] != "") & _let(_digits(reading[1]), lambda digits: _luhn_sum(digits, 1) % 10 == 0)

    readings = F.array(*[F.array(*[F.regexp_extract(match, p, i) for i in (1, 2, 3)]) for p in CARD_READINGS])
    first = F.get(F.filter(readings, valid), F.lit(0))
    return _let(first, lambda r: F.when(r.isNull(), match).otherwise(F.concat(r[0], renumbered(r[1]), r[2])))


def _phone(key: str, match: Column) -> Column:
    """The country code stays when something stands between it and the number."""
    code = F.length(F.regexp_extract(match, r"^\+(\d{1,3})[ .(-]", 1))

    def renumbered(digits: Column) -> Column:
        return _filled(match, F.concat(F.left(digits, code), permuted_digits(key, "phone", F.substr(digits, code + 1))))

    return _let(_digits(match), renumbered)


def _ssn(key: str, match: Column) -> Column:
    area, group, serial = (F.split_part(match, F.lit("-"), F.lit(i)).cast("int") for i in (1, 2, 3))
    place = area - 1 - F.when(area > 666, 1).otherwise(0)
    pair = permuted(key, F.lit("ssn"), place * 99 + group - 1, serial - 1, *map(F.lit, SSN_HALVES))

    def written(p: Column) -> Column:
        new = F.floor(p["left"] / 99) + 1
        parts = (new + F.when(new >= 666, 1).otherwise(0), 3), (p["left"] % 99 + 1, 2), (p["right"] + 1, 4)
        return F.concat_ws("-", *[_padded(number, F.lit(width)) for number, width in parts])

    return _let(pair, written)


def _ipv4(key: str, match: Column) -> Column:
    a, b, c, d = (F.split_part(match, F.lit("."), F.lit(i)).cast("int") for i in (1, 2, 3, 4))
    pair = permuted(key, F.lit("ipv4"), a * 256 + b, c * 256 + d, F.lit(65536), F.lit(65536))
    return _let(
        pair, lambda p: F.concat_ws(".", *[x.cast("string") for h in ("left", "right") for x in (F.floor(p[h] / 256), p[h] % 256)])
    )


def _date(key: str, match: Column) -> Column:
    """Day-first when it can be read so, else month-first; what is no date stays."""
    separator = F.substr(match, F.lit(3), F.lit(1))
    plain = F.regexp_replace(match, "[./]", "-")

    def moved(day: Column, fmt: str) -> Column:
        days = F.date_diff(day, F.lit(FIRST_DAY).cast("date"))
        pair = permuted(key, F.lit("date"), F.floor(days / DAY_HALVES[1]), days % DAY_HALVES[1], *map(F.lit, DAY_HALVES))
        new = _let(pair, lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (p["left"] * DAY_HALVES[1] + p["right"]).cast("int")))
        text = F.date_format(new, fmt)
        return text if fmt == "yyyy-MM-dd" else F.replace(text, F.lit("-"), separator)

    return F.coalesce(*[moved(F.try_to_date(plain, fmt), fmt) for fmt in ("yyyy-MM-dd", "dd-MM-yyyy", "MM-dd-yyyy")], match)


def _same_length(secret: Column, digest: Column) -> Column:
    return F.left(F.repeat(digest, F.ceil(F.length(secret) / 64).cast("int")), F.length(secret))


def _credential(key: str, match: Column) -> Column:
    label = F.regexp_extract(match, r"^(?:AKIA|ASIA|gh[pousr]_|[A-Za-z_]+\s?[=:]\s?[\"']?)", 0)
    secret = F.substr(match, F.length(label) + 1)
    digest = _digest(key, F.lit("secret"), secret)
    return F.concat(label, _same_length(secret, F.when(label.isin("AKIA", "ASIA"), F.upper(digest)).otherwise(digest)))


def pseudonym(key: str, match: Column) -> Column:
    """What stands for ``match``, a piece of text found by ``PATTERN``."""
    return (
        F.when(match.contains("@"), F.concat(F.lit("u"), F.left(_digest(key, F.lit("email"), F.lower(match)), F.lit(12)), F.lit("@mail.invalid")))
        .when(match.rlike(f"^(?:{ACCESS_KEY}|{CREDENTIAL})$"), _credential(key, match))
        .when(match.rlike(f"^{IPV4}$"), _ipv4(key, match))
        .when(match.rlike(f"^{DATE}$"), _date(key, match))
        .when(match.rlike(f"^{SSN}$"), _ssn(key, match))
        .when(match.rlike(f"^{CARD}$"), _card(key, match))
        .otherwise(_phone(key, match))
    )


def hide_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; null and other texts stay as they are."""
    found = F.when(F.col("text").rlike(HINT), F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0)))
    between = F.split("text", PATTERN)
    new = F.concat(F.transform(F.col("_found"), lambda m: pseudonym(key, m)), F.array(F.lit("")))
    joined = F.array_join(F.flatten(F.zip_with(between, new, lambda a, b: F.array(a, b))), "")
    return docs.withColumn("_found", found).select(
        *[F.when(F.size("_found") > 0, joined).otherwise(F.col("text")).alias(c) if c == "text" else docs[c] for c in docs.columns]
    )


def pseudonym_key(spark: SparkSession) -> str:
    """The session's key, else a random one that is drawn once per shared folder and kept there.

    Whoever has the key can undo the pseudonyms, and texts hidden under
    different keys can't be linked.
    """
    if key := spark.conf.get(KEY_SETTING, None):
        return key
    path = job_folder(spark, "pseudonym-key")
    try:
        kept = spark.read.schema("key string").parquet(path)
    except AnalysisException:
        spark.createDataFrame([(secrets.token_hex(32),)], "key string").coalesce(1).write.mode("ignore").parquet(path)
        kept = spark.read.schema("key string").parquet(path)
    return kept.agg(F.min("key")).first()[0]


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every text of ``documents`` with its personal data replaced."""
    return hide_personal_data(read_corpus(spark, folder, "documents").select("doc_id", "text"), pseudonym_key(spark))
