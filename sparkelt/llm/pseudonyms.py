"""Format-preserving pseudonyms for personal data.

Numbers, dates and addresses that pass their format's own validation are replaced by others of the
same format through a keyed Feistel permutation. Equal values get equal pseudonyms in every
document, different values get different ones, and a valid value stays valid (check digits, days of
the month, address ranges). Everything is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkelt.llm.common import unused

_EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_PHONE = r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
#: Country codes of one and of two digits; all others have three.
_COUNTRY = r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
_GAP = r"[ ./-]?"
#: Numbers with a country code. Where a country has one length, no digit after it belongs to the number.
_ABROAD = (rf"(?:\+|00(?=[1-9][0-9]{{0,2}}[ ./-])){_GAP}(?:[17](?:{_GAP}[()]?[ ]?[0-9]){{10}}"
           rf"|(?:27|3[134]|4[018]|61){_GAP}(?:\(0\){_GAP})?[0-9](?:{_GAP}[0-9]){{8}}"
           rf"|(?:4[57]|65){_GAP}[0-9](?:{_GAP}[0-9]){{7}}"
           rf"|(?!1|7|27|3[134]|4[01578]|6[15])[2-9][0-9]{{1,2}}{_GAP}(?:\(0?[0-9]{{0,4}}\){_GAP})?[0-9](?:{_GAP}[0-9]){{5,11}})")
#: Numbers with a leading zero in place of the country code, in pairs or after an area code.
_INLAND = r"0[1-9](?:[ .-]?[0-9]{2}){4}|(?:\(0[1-9][0-9]{1,3}\) ?|0[1-9][0-9]{1,3}(?: ?[/-] ?| ))[0-9]{3,4}[ -]?[0-9]{3,5}"
_ADDRESS = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"
_CARD = r"[0-9](?:[ -]?[0-9]){12,18}"
_DATE = (r"[0-9]{4}(?:-[0-9]{2}-|\.[0-9]{2}\.)[0-9]{2}|(?<!/)[0-9]{4}/[0-9]{2}/[0-9]{2}(?!/)"
         r"|[0-9]{1,2}(?:\. ?[0-9]{1,2}\. ?|(?<!/[0-9]{1,2})/[0-9]{1,2}/|-[0-9]{1,2}-)[0-9]{4}")
_SOCIAL = r"[0-9]{3}-[0-9]{2}-[0-9]{4}"
#: Characters of an account number (IBAN) after the check digits, by country.
_ACCOUNTS = {
    11: "NO", 12: "BE", 14: "DK|FI|FK|FO|GL|NL|SD", 15: "MK|SI", 16: "AT|BA|EE|KZ|LT|LU|MN|XK", 17: "CH|HR|LI|LV",
    18: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 19: "AE|GI|IL|IQ|OM|SO|TL", 20: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    21: "LY|PT|ST", 22: "IS|TR", 23: "BI|DJ|FR|GR|IT|MC|MR|SM", 24: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    25: "BR|EG|PS|QA|UA", 26: "JO|KW|MU|YE", 27: "MT|SC", 28: "LC", 29: "RU"}
_ACCOUNT = "(?=[A-Z]{2}[0-9]{2})(?:" + "|".join(f"(?:{names})[0-9]{{2}}(?: ?[A-Z0-9]){{{size}}}" for size, names in _ACCOUNTS.items()) + ")"
_SECRET_WORD = r"(?i:password|token)"
_SECRET = rf"AKIA[A-Z0-9]{{16}}|(?<={_SECRET_WORD} {{0,1}}[=:] {{0,1}}[\"'])[^\s\"']+|(?<={_SECRET_WORD}=)[^\s\"']+"

#: Candidates: what could be personal data and is not part of a longer number or word.
CANDIDATE = rf"(?<![A-Za-z0-9_@]|[0-9][.-])(?:{_EMAIL}|{_ACCOUNT}|{_DATE}|{_SOCIAL}|{_PHONE}|{_ABROAD}|{_INLAND}|{_ADDRESS}|{_CARD}|{_SECRET})(?![A-Za-z0-9_@]|[.-][0-9])"

_ROUNDS = 4


def _digest(key: Column, label: str, step: Column, value: Column) -> Column:
    return F.sha2(F.concat_ws("|", key, F.lit(label), step.cast("string"), value.cast("string")), 256)


def _number(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def feistel(left: Column, right: Column, lefts: Column, rights: Column, key: Column, label: str) -> Column:
    """A keyed permutation of the pairs with ``left`` in [0, lefts) and ``right`` in [0, rights).
    Each round adds a keyed hash of one half to the other, so it can be undone with the key."""
    def one(pair: Column, step: Column) -> Column:
        moved = (pair["l"] + _number(_digest(key, f"{label}l", step, pair["r"])) % lefts) % lefts
        return F.struct(moved.alias("l"),
                        ((pair["r"] + _number(_digest(key, f"{label}r", step, moved)) % rights) % rights).alias("r"))
    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, one)


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _refill(value: Column, digits: Column, kind: str = "[0-9]") -> Column:
    """``value`` with its digits (or characters of another ``kind``) replaced in order; separators stay."""
    between = F.split(value, kind, -1)
    return F.array_join(F.transform(between, lambda gap, at: F.concat(gap, F.substring(digits, at + 1, F.lit(1)))), "")


def _padded(number: Column, width: Column | int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _check_sum(digits: Column) -> Column:
    """The Luhn sum; a valid number has a multiple of 10."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, at: d.cast("int") * (1 + at % 2))
    return F.aggregate(places, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d))


def _card(value: Column, key: Column) -> Column:
    """The first digit (the kind of card) stays, the check digit is computed anew."""
    digits = _digits(value)
    middle = F.substring(digits, F.lit(2), F.length(digits) - 2)
    half = F.floor(F.length(middle) / 2)
    a, b = F.substring(middle, F.lit(1), half), F.substring(middle, half + 1, F.length(middle) - half)
    new = feistel(a, b, F.pow(F.lit(10), F.length(a)).cast("long"), F.pow(F.lit(10), F.length(b)).cast("long"), key, "card")
    body = F.concat(F.substring(digits, 1, 1), _padded(new["l"], F.length(a)), _padded(new["r"], F.length(b)))
    check = (10 - _check_sum(F.concat(body, F.lit("0"))) % 10) % 10
    return _refill(value, F.concat(body, check.cast("string")))


def _phone(value: Column, key: Column) -> Column:
    """The country code stays, and so does whether area and exchange could be real ones (200 up)."""
    digits = _digits(value)
    at = F.length(digits) - 9
    area, exchange, line = (F.substring(digits, at + skip, F.lit(n)).cast("long") for skip, n in ((0, 3), (3, 3), (6, 4)))
    low, span = F.when(area < 200, 0).otherwise(200), F.when(area < 200, 200).otherwise(800)
    low2, span2 = F.when(exchange < 200, 0).otherwise(200), F.when(exchange < 200, 200).otherwise(800)
    new = feistel(area - low, (exchange - low2) * 10000 + line, span.cast("long"), span2.cast("long") * 10000, key, "phone")
    return _refill(value, F.concat(F.substring(digits, F.lit(1), at - 1), _padded(new["l"] + low, 3),
                                   _padded(F.floor(new["r"] / 10000) + low2, 3), _padded(new["r"] % 10000, 4)))


def _address(value: Column, key: Column) -> Column:
    part = F.transform(F.split(value, "[.]"), lambda p: p.cast("int"))
    size = F.lit(65536).cast("long")
    new = feistel(part[0] * 256 + part[1], part[2] * 256 + part[3], size, size, key, "address")
    bytes_of = [F.floor(new["l"] / 256), new["l"] % 256, F.floor(new["r"] / 256), new["r"] % 256]
    return F.concat_ws(".", *[b.cast("string") for b in bytes_of])


def _dialled(value: Column, key: Column) -> Column:
    """The country code or leading zero stays, and so does the first digit after it (the kind of
    number). The others do not depend on the country code, so both ways to write a number agree."""
    digits = _digits(value)
    code = F.when(value.startswith("+") | value.startswith("00"), F.regexp_extract(digits, f"^(?:00)?(?:{_COUNTRY}|[0-9]{{3}})", 0)).otherwise(F.lit(""))
    kept = F.length(code) + F.length(F.regexp_extract(F.substring(digits, F.length(code) + 1, F.length(digits)), "^0?", 0)) + 1
    rest = F.substring(digits, kept + 1, F.length(digits))
    half = F.floor(F.length(rest) / 2)
    a, b = F.substring(rest, F.lit(1), half), F.substring(rest, half + 1, F.length(rest) - half)
    new = feistel(a, b, F.pow(F.lit(10), F.length(a)).cast("long"), F.pow(F.lit(10), F.length(b)).cast("long"), key, "dialled")
    return _once(new, lambda pair: _refill(value, F.concat(
        F.substring(digits, F.lit(1), kept), _padded(pair["l"], F.length(a)), _padded(pair["r"], F.length(b)))))


def _date(value: Column, key: Column) -> Column:
    """Dates move within 1720 to 1899 or 1900 to 2079; one that is not in the calendar stays.

    Days up to the 12th and later days are permuted apart. So a date whose day and month could be
    exchanged stays one, any other keeps its order, and one date gets one pseudonym in every format.
    """
    parts = F.transform(F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0)), lambda part: part.cast("int"))
    year_first = value.rlike("^[0-9]{4}")

    def ordered(p: Column) -> Column:
        day_first = ~year_first & ((p[0] > 12) | (value.contains(".") & (p[1] <= 12)))
        return F.struct(F.when(year_first, p[0]).otherwise(p[2]).alias("y"), F.when(year_first | day_first, p[1]).otherwise(p[0]).alias("m"),
                        F.when(year_first, p[2]).when(day_first, p[0]).otherwise(p[1]).alias("d"), day_first.alias("day_first"))

    def moved(date: Column) -> Column:
        text = F.concat_ws("-", _padded(date["y"], 4), _padded(date["m"], 2), _padded(date["d"], 2))
        real = F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).isNotNull() & date["y"].between(1720, 2079)
        return F.when(real, _once(_moved_date(date, key), lambda new: _written_date(value, new, year_first, date["day_first"]))).otherwise(value)
    return _once(_once(parts, ordered), moved)


def _moved_date(date: Column, key: Column) -> Column:
    start = F.when(date["y"] < 1900, 1720).otherwise(1900)
    origin = F.make_date(start, F.lit(1), F.lit(1))
    months = (date["y"] - start) * 12 + date["m"] - 1

    def named(count: Column, day: Column) -> Column:
        return F.struct((start + F.floor(count / 12)).cast("long").alias("y"), (count % 12 + 1).cast("long").alias("m"), day.cast("long").alias("d"))

    def before(count: Column) -> Column:
        """Late days before a month. Both spans have 152 * 262 of them."""
        return F.datediff(F.add_months(origin, count.cast("int")), origin) - count * 12

    def late_date(number: Column) -> Column:
        near = F.floor(number * 2160 / 39824)
        found = F.filter(F.sequence(F.greatest(near - 2, F.lit(0).cast("long")), near + 2), lambda count: before(count) <= number)
        return _once(F.array_max(found), lambda count: named(count, number - before(count) + 13))

    early = feistel(months, date["d"] - 1, F.lit(2160).cast("long"), F.lit(12).cast("long"), key, "early")
    at = before(months) + date["d"] - 13
    late = feistel(F.floor(at / 262), at % 262, F.lit(152).cast("long"), F.lit(262).cast("long"), key, "late")
    return F.when(date["d"] <= 12, _once(early, lambda new: named(new["l"], new["r"] + 1))).otherwise(
        _once(_once(late, lambda new: new["l"] * 262 + new["r"]), late_date))


def _written_date(value: Column, date: Column, year_first: Column, day_first: Column) -> Column:
    """A date in the format of ``value``."""
    short = value.rlike("(^|[^0-9])[0-9]([^0-9]|$)")
    month, day = (F.when(short, date[name].cast("string")).otherwise(_padded(date[name], 2)) for name in ("m", "d"))
    year, gaps = date["y"].cast("string"), F.split(value, "[0-9]+", -1)
    return (F.when(year_first, F.concat(year, gaps[1], month, gaps[2], day)).when(day_first, F.concat(day, gaps[1], month, gaps[2], year))
            .otherwise(F.concat(month, gaps[1], day, gaps[2], year)))


def _remainder(account: Column) -> Column:
    """An account number without spaces modulo 97, letters read as 10 to 35; 1 if it is valid."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, char: F.when(
        char.between("0", "9"), rest * 10 + F.ascii(char) - 48).otherwise(rest * 100 + F.ascii(char) - 55) % 97)


def _account(value: Column, key: Column) -> Column:
    """The country stays, the check digits are computed anew."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    country, body = F.substring(plain, 1, 2), _letters(F.substring(plain, F.lit(5), F.length(plain)), key, "account")
    new = _once(body, lambda moved: F.concat(country, _padded(98 - _remainder(F.concat(country, F.lit("00"), moved)), 2), moved))
    return F.when(_remainder(plain) == 1, _once(new, lambda account: _refill(value, account, "[A-Z0-9]"))).otherwise(value)


def _social(value: Column, key: Column) -> Column:
    new = feistel(F.substring(value, 1, 3), F.concat(F.substring(value, 5, 2), F.substring(value, 8, 4)),
                  F.lit(1000).cast("long"), F.lit(1000000).cast("long"), key, "social")
    rest = _padded(new["r"], 6)
    return F.concat_ws("-", _padded(new["l"], 3), F.substring(rest, 1, 2), F.substring(rest, 3, 4))


def _letters(value: Column, key: Column, label: str) -> Column:
    """Letters and digits permuted within their kind (lower, upper, digit) by a Feistel network on
    the two halves of the text; other characters stay."""
    def moved(chars: Column, other: Column, step: Column, side: str) -> Column:
        source = F.array_join(other, "")
        def shift(char: Column, at: Column) -> Column:
            first, size = (F.when(char.between("0", "9"), a).when(char.between("a", "z"), b).otherwise(c)
                           for a, b, c in ((48, 97, 65), (10, 26, 26)))
            by = _number(_digest(key, f"{label}{side}", step * 1000 + at, source))
            return F.when(char.rlike("^[0-9A-Za-z]$"), F.char(first + (F.ascii(char) - first + by) % size)).otherwise(char)
        return F.transform(chars, shift)

    def one(pair: Column, step: Column) -> Column:
        left = moved(pair["l"], pair["r"], step, "l")
        return F.struct(left.alias("l"), moved(pair["r"], left, step, "r").alias("r"))
    half = F.floor(F.length(value) / 2).cast("int")
    chars = F.split(value, "")
    start = F.struct(F.slice(chars, F.lit(1), half).alias("l"),
                     F.slice(chars, half + 1, F.length(value) - half).alias("r"))
    done = F.aggregate(F.sequence(F.lit(1), F.lit(2)), start, one)
    return F.concat(F.array_join(done["l"], ""), F.array_join(done["r"], ""))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one candidate; a value that fails its format's validation stays."""
    octets = F.forall(F.split(value, "[.]"), lambda part: part.cast("int") <= 255)
    american = value.rlike(rf"^(?:{_PHONE})$") & ~value.startswith("+") | value.rlike(r"^(?:\+|00)[ ./-]?1")
    name = F.substring_index(value, "@", 1)
    return (F.when(value.contains("@") & value.rlike(f"^{_EMAIL}$"),
                   F.concat(_letters(name, key, "email"), F.substring(value, F.length(name) + 1, F.length(value))))
            .when(value.rlike(f"^{_ACCOUNT}$"), _account(value, key))
            .when(value.rlike(f"^(?:{_DATE})$"), _date(value, key))
            .when(value.rlike(f"^{_SOCIAL}$"), _social(value, key))
            .when(value.rlike(f"^{_ADDRESS}$"), F.when(octets, _address(value, key)).otherwise(value))
            .when(american, _phone(value, key))
            .when(value.rlike(f"^(?:{_PHONE}|{_ABROAD}|{_INLAND})$"), _dialled(value, key))
            .when(value.rlike(f"^{_CARD}$"), F.when(_check_sum(_digits(value)) % 10 == 0, _card(value, key)).otherwise(value))
            .when(value.startswith("AKIA"), F.concat(F.lit("AKIA"), _letters(F.substring(value, 5, 16), key, "secret")))
            .otherwise(_letters(value, key, "secret")))


def pseudonymise(docs: DataFrame, key: str, text: str = "text", found: str | None = None) -> DataFrame:
    """``docs`` with personal data in the text replaced; other columns, null texts and texts without
    such data stay as they are. With ``found``, a column of that name gets the number of values
    that were replaced (0 for null texts)."""
    secret = F.lit(key)
    column = F.col(f"`{text}`")
    values = F.regexp_extract_all(column, F.lit(CANDIDATE), F.lit(0))
    relevant = column.rlike(f"[0-9@]|{_SECRET_WORD}")
    parts, news, olds = (unused(docs, name) for name in ("_pieces", "_pseudonyms", "_values"))
    cut = docs.withColumn(olds, F.when(relevant, values))
    cut = cut.withColumn(news, F.transform(olds, lambda value: pseudonym(value, secret)))
    cut = cut.withColumn(parts, F.when(F.size(olds) > 0, F.split(column, CANDIDATE, -1)))
    joined = F.array_join(F.zip_with(parts, news, lambda piece, new: F.concat(piece, F.coalesce(new, F.lit("")))), "")
    result = cut.withColumn(text, F.coalesce(joined, column))
    if found:
        changed = F.filter(F.zip_with(olds, news, lambda a, b: a != b), lambda differs: differs)
        result = result.withColumn(found, F.coalesce(F.when(F.size(olds) > 0, F.size(changed)), F.lit(0)))
    return result.drop(parts, news, olds)
