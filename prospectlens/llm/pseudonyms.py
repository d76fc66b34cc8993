"""Pseudonyms for personal data that keep its format, as column expressions.

Numbers and dates are checked first: card numbers by their check digit, addresses by their range, dates by the
calendar. Phone numbers are looked for in their international form, with a plus sign, and dates with slashes are read
as month, day and year. A Feistel network with a secret key then permutes each value among the values of the same format. Equal
values therefore get equal pseudonyms in all documents, different values get different ones, and a card number still
has a valid check digit. Whoever lacks the key cannot tell which value a pseudonym stands for.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EMAIL = r"[\p{L}\p{N}._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
PHONE = r"\+\d{1,3}[ -]?\(?\d{2,4}\)?[ -]?\d{3,4}[ -]?\d{3,4}(?!\d)"
DATE = r"(?<![\d.])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?!\d)"
#: Four groups of four digits. A last number of three or four digits may belong to the card or stand beside it.
FOURS = "|".join(rf"\d{{4}}(?:{sign}\d{{4}}){{3}}(?:{sign}\d{{3,4}}(?![ ./-]?\d))?" for sign in " -")
#: Other usual groups, and an unbroken run.
GROUPS = "|".join(sign.join(rf"\d{{{n}}}" for n in sizes) for sizes in ((4, 6, 5), (4, 6, 4), (4, 3, 3, 3), (6, 13)) for sign in " -")
USUAL_CARD = rf"(?:{FOURS}|{GROUPS}|\d{{13,19}})(?!\d)"
#: Unusual groups end where a card in a usual form, an address or a date begins.
CARD = rf"(?<!\d)(?:{USUAL_CARD}|\d(?:\d|[ -](?!{USUAL_CARD})\d){{12,18}}(?![./]?\d))"
ANY = "|".join([EMAIL, ADDRESS, PHONE, DATE, CARD])
#: Half-rounds of the network.
ROUNDS = 8
#: Days that are permuted among each other: about two centuries from 1900, and as many before and after.
PERIOD, PERIOD_PARTS = 72_900, (270, 270)
#: The periods that the years 1 and 9999 cut short, by number, and the parts of their days.
SHORT_PERIODS = {-10: (5, 7_499), 40: (32, 1_327)}
#: Days from 1 January of the year 1 to 1900.
DAYS_BEFORE = 693_595
#: Country codes of one and two digits; all others have three.
COUNTRY = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"


def _draw(key: str, *parts: Column) -> Column:
    """A number below 2**60 that depends on the key and all of ``parts``."""
    written = F.concat_ws("|", F.lit(key), *[part.cast("string") for part in parts])
    return F.conv(F.substring(F.sha2(written, 256), 1, 15), 16, 10).cast("long")


def permuted(value: Column, high: Column, low: Column, key: str, kind: str) -> Column:
    """A keyed permutation of 0 to ``high * low - 1``: halves below ``high`` and ``low`` are added to in turn."""
    halves = F.struct(F.call_function("div", value, low).alias("high"), F.pmod(value, low).alias("low"))

    def half_round(state: Column, turn: Column) -> Column:
        first = turn % 2 == 0
        other = F.when(first, state["low"]).otherwise(state["high"])
        added = F.when(first, state["high"]).otherwise(state["low"]) + _draw(key, F.lit(kind), high, low, turn, other)
        return F.struct(
            F.when(first, F.pmod(added, high)).otherwise(state["high"]).alias("high"),
            F.when(first, state["low"]).otherwise(F.pmod(added, low)).alias("low"),
        )

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), halves, half_round, lambda s: s["high"] * low + s["low"])


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the strings of as many digits (2 to 18)."""
    n = F.length(digits)
    half = F.call_function("div", n, F.lit(2)).cast("int")
    power = F.array(*[F.lit(10**k).cast("long") for k in range(10)])
    changed = permuted(digits.cast("long"), F.get(power, half), F.get(power, n - half), key, kind)
    return F.lpad(changed.cast("string"), n, "0")


def check_sum(digits: Column, doubled: int) -> Column:
    """Sum of the digits from the right, where every second one, from place ``doubled`` on, counts twice (9 at most)."""
    places = F.transform(
        F.split(F.reverse(digits), ""),
        lambda c, i: F.when(i % 2 != doubled, c.cast("int")).otherwise(
            2 * c.cast("int") - F.when(c.cast("int") > 4, 9).otherwise(0)
        ),
    )
    return F.aggregate(places, F.lit(0), lambda total, digit: total + digit)


def _written_as(digits: Column, pattern: Column) -> Column:
    """``digits`` in place of those of ``pattern``, with its separators."""
    places = F.sequence(F.lit(1), F.length(pattern))

    def place(i: Column) -> Column:
        sign, before = F.substr(pattern, i, F.lit(1)), F.regexp_replace(F.substr(pattern, F.lit(1), i), r"\D", "")
        return F.when(sign.rlike(r"\d"), F.substr(digits, F.length(before), F.lit(1))).otherwise(sign)

    return F.array_join(F.transform(places, place), "")


def _let(value: Column, use) -> Column:
    """``use`` of ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _card(found: Column, key: str) -> Column:
    """A number beside four groups of four digits stays as it is, if they are valid without it."""

    def valid(written: Column) -> Column:
        return check_sum(F.regexp_replace(written, r"\D", ""), doubled=1) % 10 == 0

    five_groups = found.rlike(r"^\d{4}(?:[ -]\d{4}){3}[ -]\d{3,4}$")
    first, last = F.substring(found, 1, 19), F.substring(found, 6, 19)
    begin = F.when(five_groups & (F.length(found) == 24) & ~valid(first), 6).otherwise(1)
    card = F.when(begin == 6, last).when(five_groups & valid(first), first).otherwise(found)
    before = F.when(begin == 6, F.substring(found, 1, 5)).otherwise("")
    return _let(card, lambda c: F.concat(before, _card_alone(c, key), F.substr(found, F.length(before) + F.length(c) + 1)))


def _card_alone(found: Column, key: str) -> Column:
    def change(digits: Column) -> Column:
        head = permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
        whole = _let(head, lambda h: F.concat(h, F.pmod(-check_sum(h, doubled=0), F.lit(10)).cast("string")))
        return F.when(check_sum(digits, doubled=1) % 10 == 0, _let(whole, lambda w: _written_as(w, found))).otherwise(found)

    return _let(F.regexp_replace(found, r"\D", ""), change)


def _phone(found: Column, key: str) -> Column:
    """The country code stays. The other digits change in the same way however the number is written."""

    def change(digits: Column) -> Column:
        country = F.regexp_extract(digits, COUNTRY, 0)
        rest = permuted_digits(F.substr(digits, F.length(country) + 1), key, "phone")
        return _let(F.concat(country, rest), lambda d: _written_as(d, found))

    return _let(F.regexp_replace(found, r"\D", ""), change)


def _address(found: Column, key: str) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda part: part.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda total, part: total * 256 + part)
    half = F.lit(65_536).cast("long")

    def written(n: Column) -> Column:
        return F.concat_ws(".", *[F.pmod(F.call_function("div", n, F.lit(256**k)), F.lit(256)).cast("string") for k in (3, 2, 1, 0)])

    changed = _let(permuted(number, half, half, key, "address"), written)
    return F.when(F.forall(parts, lambda part: part < 256), changed).otherwise(found)


def _date(found: Column, key: str) -> Column:
    def with_format(form: str) -> Column:
        day = F.call_function("unix_date", F.to_date(F.try_to_timestamp(found, F.lit(form)))).cast("long") + 25_567

        def change(n: Column) -> Column:
            period = F.floor(n / PERIOD)
            high, low = (F.lit(part).cast("long") for part in PERIOD_PARTS)
            for number, parts in SHORT_PERIODS.items():
                high, low = (F.when(period == number, F.lit(p).cast("long")).otherwise(q) for p, q in zip(parts, (high, low)))
            begin = F.greatest(period * PERIOD, F.lit(-DAYS_BEFORE).cast("long"))
            moved = begin + permuted(n - begin, high, low, key, "date")
            return F.date_format(F.call_function("date_from_unix_date", (moved - 25_567).cast("int")), form)

        return F.coalesce(_let(day, change), found)

    dashed, dotted = found.contains("-"), found.contains(".")
    return F.when(dashed, with_format("yyyy-MM-dd")).when(dotted, with_format("dd.MM.yyyy")).otherwise(with_format("MM/dd/yyyy"))


def _email(found: Column, key: str) -> Column:
    code = F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(found)), 256)
    return F.concat(F.substring(code, 1, 12), F.lit("@"), F.substring(code, 13, 8), F.lit(".invalid"))


def personal_values(text: Column) -> Column:
    """What looks like personal data in a text, in order."""
    return F.regexp_extract_all(text, F.lit(ANY), F.lit(0))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one value of ``personal_values``; a number or date that is not valid stays as it is."""
    return (
        F.when(found.contains("@"), _email(found, key))
        .when(found.startswith("+"), _phone(found, key))
        .when(found.rlike(rf"^{ADDRESS}$"), _address(found, key))
        .when(found.rlike(rf"^(?:{DATE})$"), _date(found, key))
        .otherwise(_card(found, key))
    )


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` (of any length; null stays null) and ``n_values`` replaced in it."""

    def with_values(found: Column) -> Column:
        def with_pseudonyms(changed: Column) -> Column:
            gaps = F.split(text, ANY, -1)
            whole = F.array_join(F.transform(gaps, lambda gap, i: F.concat(gap, F.coalesce(F.get(changed, i), F.lit("")))), "")
            n = F.size(F.filter(F.arrays_zip(found.alias("a"), changed.alias("b")), lambda z: z["a"] != z["b"]))
            return F.struct(whole.alias("text"), n.cast("long").alias("n_values"))

        unchanged = F.struct(text.alias("text"), F.lit(0).cast("long").alias("n_values"))
        return F.when(F.size(found) > 0, _let(F.transform(found, lambda v: pseudonym(v, key)), with_pseudonyms)).otherwise(unchanged)

    return _let(personal_values(text), with_values)
