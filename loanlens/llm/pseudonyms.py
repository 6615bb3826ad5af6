"""Replaces personal data in texts by pseudonyms of the same format.

Card numbers, social security numbers, phone numbers, IPv4 addresses and
calendar dates are permuted within their format by a keyed Feistel network: the
result is again a valid value, equal values become equal ones in every
document, and different values stay different. E-mail addresses and
credentials, which have no fixed range, get keyed hashes in their place.

Everything is a column expression, so it runs where the text lies; texts
without such values pass through unchanged. The pseudonyms are as secret as the key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8

# What is looked for, most specific first. All digits are ASCII. Groups that may repeat without end are
# possessive: else the matcher calls itself once per repetition, and a long text ends the executor.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
CREDENTIAL = (r"(?<=[=\"' ])(?<=(?i:password)(?:=[\"']?| ?= ?[\"']))[^\s\"']+|(?<![A-Za-z0-9])(?i:AKIA)[0-9A-Za-z]{16}(?![A-Za-z0-9])"
              r"|(?<![A-Za-z0-9])[0-9A-Fa-f]{32,64}(?![A-Za-z0-9])")
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = rf"(?<![0-9.])(?:{_OCTET}\.){{3}}{_OCTET}(?![0-9]|\.[0-9])"
DATE = r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
PHONE = (r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
         r"|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])")
# Card numbers are often followed by an expiry date or a security code, so the usual groupings come first.
_FOURS = (r"[0-9]{4}(?:[ -](?![0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-]))[0-9]{4}(?![0-9])){3,}+"
          r"(?:[ -][0-9]{1,3}(?![0-9]|[ .-][0-9]))?")
_USUAL = rf"(?:{_FOURS}|[0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{4,5}}(?![0-9])|[0-9]{{13,19}}(?![0-9]))"
CARD = rf"(?<![0-9])(?:{_USUAL}|[0-9](?:(?![ -]{_USUAL})[ -]?[0-9]){{12,18}}(?![0-9]))"
ANY = "|".join((EMAIL, CREDENTIAL, IPV4, DATE, SOCIAL, PHONE, CARD))


def _whole(value: Column, pattern: str) -> Column:
    # The match stands alone here, so what its pattern asks of the text around it holds.
    return value.rlike(f"^(?:{pattern})$")


def _number(key: Column, *parts: Column) -> Column:
    """A keyed hash as a number of 60 bits."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", key, *parts), 256), 1, 15), 16, 10).cast("long")


def feistel(key: Column, left: Column, right: Column, lefts: Column, rights: Column) -> Column:
    """Permutes the pairs (left < lefts, right < rights); returns a struct of the two numbers."""
    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))

    def step(at: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(
            F.when(even, F.pmod(at.l + _number(key, i, at.r) % lefts, lefts)).otherwise(at.l).alias("l"),
            F.when(even, at.r).otherwise(F.pmod(at.r + _number(key, i, at.l) % rights, rights)).alias("r"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def _power_of_ten(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, "0").cast("long")


def permute_digits(key: Column, digits: Column) -> Column:
    """Permutes the strings of as many digits; 2 to 36 digits."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    moved = feistel(F.concat(key, F.length(digits).cast("string")), F.substr(digits, F.lit(1), half),
                    F.substr(digits, half + 1, rest), _power_of_ten(half), _power_of_ten(rest))
    # One struct feeds both halves; transform() binds it to a name, so it is computed once.
    return F.transform(F.array(moved), lambda m: F.concat(
        F.lpad(m.l.cast("string"), half, "0"), F.lpad(m.r.cast("string"), rest, "0")))[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, one by one, by ``digits``."""
    def put(at: Column, char: Column) -> Column:
        number = char.rlike("[0-9]")
        return F.struct(F.concat(at.text, F.when(number, F.substr(at.rest, F.lit(1), F.lit(1))).otherwise(char)).alias("text"),
                        F.when(number, F.substr(at.rest, F.lit(2))).otherwise(at.rest).alias("rest"))

    return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("text"), digits.alias("rest")), put,
                       lambda at: at.text)


def _checks(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _one_card(key: Column, value: Column) -> Column:
    digits = _digits(value)
    body = permute_digits(key, F.substr(digits, F.lit(1), F.length(digits) - 1))
    last = F.transform(F.array(body), lambda b: F.concat(b, F.filter(
        F.array(*[F.lit(str(i)) for i in range(10)]), lambda c: _checks(F.concat(b, c)))[0]))[0]
    # No card number starts like a year; lists of years pass the check by chance.
    return F.when(_checks(digits) & (F.length(digits) <= 19) & ~digits.rlike("^(19|20)"), _refill(value, last))


def _card(key: Column, value: Column) -> Column:
    """The card number in ``value``, or those among its groups of four digits, replaced."""
    def step(at: Column, _: Column) -> Column:
        four = F.substr(at.rest, F.lit(1), F.lit(19))
        made = F.when(four.rlike("^[0-9]{4}([ -][0-9]{4}){3}$"), _one_card(key, four))
        return F.transform(F.array(made), lambda m: F.struct(
            F.concat(at.text, F.coalesce(F.concat(m, F.substr(at.rest, F.lit(20), F.lit(1))),
                                         F.substr(at.rest, F.lit(1), F.lit(5)))).alias("text"),
            F.substr(at.rest, F.when(m.isNull(), 6).otherwise(21)).alias("rest")))[0]

    groups = F.aggregate(F.sequence(F.lit(1), F.length(value)), F.struct(F.lit("").alias("text"), value.alias("rest")),
                         step, lambda at: at.text)
    return F.coalesce(_one_card(key, value), F.when(value.rlike(f"^{_FOURS}$"), groups), value)


def _phone(key: Column, value: Column) -> Column:
    digits = _digits(value)
    code = F.greatest(F.length(digits) - 10, F.lit(0))
    return _refill(value, F.concat(F.substr(digits, F.lit(1), code),
                                   permute_digits(key, F.substr(digits, code + 1))))


def _social(key: Column, value: Column) -> Column:
    return _refill(value, permute_digits(key, _digits(value)))


def _ipv4(key: Column, value: Column) -> Column:
    part = [F.split(value, r"\.")[i].cast("int") for i in range(4)]
    moved = feistel(key, part[0] * 256 + part[1], part[2] * 256 + part[3], F.lit(65536), F.lit(65536))
    return F.transform(F.array(moved), lambda m: F.concat_ws(
        ".", *[x.cast("string") for h in (m.l, m.r) for x in (F.floor(h / 256), h % 256)]))[0]


def _date(key: Column, value: Column) -> Column:
    # The calendar repeats after 400 years of 189 x 773 days.
    day = F.datediff(value.try_cast("date"), F.lit("1800-01-01").cast("date"))
    moved = feistel(key, F.floor(day / 773), day % 773, F.lit(189), F.lit(773))
    made = F.transform(F.array(moved), lambda m: F.date_format(
        F.date_add(F.lit("1800-01-01").cast("date"), (m.l * 773 + m.r).cast("int")), "yyyy-MM-dd"))[0]
    return F.when(day.between(0, 189 * 773 - 1), made).otherwise(value)


def _email(key: Column, value: Column) -> Column:
    name = F.sha2(F.concat_ws("|", key, F.lower(value)), 256)
    return F.concat(F.substring(name, 1, 10), F.lit("@"), F.substring(name, 11, 6), F.lit(".example"))


def _credential(key: Column, value: Column) -> Column:
    made = F.sha2(F.concat_ws("|", key, value), 256)
    made = F.when(value == F.upper(value), F.upper(made)).otherwise(made)
    return F.when(value.rlike("^(?i:AKIA)"), F.concat(F.substring(value, 1, 4), F.substring(made, 1, 16))).otherwise(
        F.substr(made, F.lit(1), F.length(value)))


KINDS: dict[str, tuple[str, Callable[[Column, Column], Column]]] = {
    "email": (EMAIL, _email), "ipv4": (IPV4, _ipv4), "date": (DATE, _date), "social": (SOCIAL, _social),
    "card": (CARD, _card), "phone": (PHONE, _phone),
}


def _pseudonym(key: str, value: Column) -> Column:
    # A password can look like anything, so what is nothing else is a credential.
    out = _credential(F.lit(f"{key}|credential"), value)
    for name, (pattern, make) in reversed(KINDS.items()):
        out = F.when(_whole(value, pattern), make(F.lit(f"{key}|{name}"), value)).otherwise(out)
    return out


def pseudonymise(text: Column, key: str) -> Column:
    """``text`` with all personal data replaced, whatever its length. Null stays null.

    Numbers that fail their check (a card number's last digit, a day that the
    calendar lacks) are no personal data and stay as they are.
    """
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    pieces = F.zip_with(F.split(text, ANY, -1), F.transform(found, lambda v: _pseudonym(key, v)),
                        lambda between, value: F.concat(between, F.coalesce(value, F.lit(""))))
    return F.when(text.rlike(ANY), F.array_join(pieces, "")).otherwise(text)


def pseudonym_key(spark: SparkSession) -> str:
    """The key that ``spark.loanlens.pseudonym.key`` names; a public one for trials if it is unset."""
    return spark.conf.get("spark.loanlens.pseudonym.key", "trial")


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the personal data in its text replaced, and whether there was any."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    made = docs.select("doc_id", F.col("text").alias("old"), pseudonymise(F.col("text"), pseudonym_key(spark)).alias("text"))
    return made.select("doc_id", "text", F.coalesce(F.col("text") != F.col("old"), F.lit(False)).alias("personal"))
