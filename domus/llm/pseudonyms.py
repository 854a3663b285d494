"""Format-preserving pseudonyms for personal data in texts, by a keyed Feistel network.

Card and account numbers, social security numbers, phone numbers, IP addresses, dates,
e-mail names, passwords and access keys are found, validated, and replaced by others of
the same format: card and account numbers keep their length, spacing and right check
digits, a date stays a real date of the same twenty years.  Dates with slashes are read
month first, or day first where only that is a date.
To keep the two apart, the first twelve days of a month and its later days each change
among themselves.  The replacement is a permutation under a secret key.  Equal values therefore
stay equal across documents, different ones stay different, and only the key's
holder can link them back.  What fails validation stays as it is.

Only built-in column functions run, and nothing is shuffled.  The key reaches the tasks
as the value of a subquery, so that neither plans nor event logs show it.  Defined
results: a null text stays null with no replacements, an empty text stays empty, and an
empty table gives an empty one.
"""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ACCESS_KEY = r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])"
SECRET_NAME = r"(?i:password|passwd|secret|token|api_key)\s{0,3}[=:]\s{0,3}[\"']?"
#: Prose puts a colon after "secret" and "token" too, so short words after those need a digit.
SECRET = (SECRET_NAME + r"(?:(?<=(?i:passw(?:or)?d|api_key)[\s=:\"']{1,8})|(?=[^\s0-9]{0,7}[0-9])|(?=\S{8}))"
          r"[A-Za-z0-9_.+/=&!@#$%^*~?:-]+")
ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
ADDRESS_6 = (r"(?<![0-9A-Za-z:])(?=[A-Fa-f:]*[0-9])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
             r"|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![0-9A-Za-z:])")
DATE = (r"(?<![0-9/.-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}"
        r"|[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4})(?![0-9/-])")
#: Numbers never given out: areas 000, 666 and from 900 on, group 00, serial 0000.
SOCIAL_SECURITY = r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"
#: An international bank account number: country, two check digits, and groups of four.
ACCOUNT = (r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
PHONE = r"(?<![0-9])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
#: Numbers as dialled inside a country, after a zero: pairs of digits, or an area code and one or two groups.
NATIONAL = (r"(?<![0-9+./-])0[1-9](?:(?:[ .-][0-9]{2}){4}|[0-9]{1,3}[ /-][0-9]{3,4}[ -]?[0-9]{2,5})(?![0-9]|[./-][0-9])")
#: Country codes, and a zero in brackets that is only dialled inside the country.
COUNTRY = (r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})"
           r"(?:[ .-]?\(0\))?[ .-]?")
#: Card numbers in one run, and in groups of 4-6-5 or 4-6-4.
RUN = r"[0-9]{13,19}(?![0-9])"
SIX_IN_THE_MIDDLE = r"[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}(?![0-9])"
NEXT = f"(?!{DATE}|{PHONE}|{RUN}|{SIX_IN_THE_MIDDLE})"
#: Groups of four.  Which four of them are a card, only the check digit tells; three last digits can belong to it.
FOURS = f"[0-9]{{4}}(?:[ -]{NEXT}[0-9]{{4}}){{3,}}(?![0-9])(?:[ -][0-9]{{3}}(?![ .-]?[0-9]))?"
#: Any other grouping, up to where one of the layouts above begins.
OTHER_GROUPS = f"[0-9](?:(?:[ -]{NEXT}(?!{FOURS}))?[0-9]){{12,18}}(?![0-9])"
CARD = f"(?<![0-9])(?:{RUN}|{SIX_IN_THE_MIDDLE}|{FOURS}|{OTHER_GROUPS})"
#: After the country code, nine digits in France and Spain, ten in North America, and 6 to 13 elsewhere.
DIGIT = f"(?:(?:[ ./-]|\\)[ -]?| ?\\(){NEXT}(?!{FOURS}))?[0-9]"
INTERNATIONAL = (f"(?<![0-9+])(?:(?=\\+3[34]){COUNTRY}[0-9](?:{DIGIT}){{8}}|(?=\\+1){COUNTRY}\\(?[0-9](?:{DIGIT}){{9}}"
                 f"|(?!\\+1){COUNTRY}\\(?[0-9](?:{DIGIT}){{5,12}})(?![0-9])")
ANY = "|".join((EMAIL, ACCESS_KEY, SECRET, ACCOUNT, ADDRESS, ADDRESS_6, DATE, SOCIAL_SECURITY, PHONE, NATIONAL,
                INTERNATIONAL, CARD))

#: The first that fits a date counts.
DATE_FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy", "d.M.yyyy", "MM/dd/yyyy", "dd/MM/yyyy", "M/d/yyyy", "d/M/yyyy",
                "yyyy/MM/dd", "yyyy/M/d")
#: Dates change within spans of twenty years, counted from this day; this first span has five leap days.
FIRST_DAY = "1901-01-01"
#: A span has 48 * 60 days up to the twelfth of a month, and 75 * 59 later ones.
EARLY_DAYS, LATE_DAYS = (48, 60), (75, 59)
#: How many later days of four years come before each of their months; the fourth is a leap year.
LATE_DAYS_BEFORE = tuple(accumulate((monthrange(1901 + m // 12, m % 12 + 1)[1] - 12 for m in range(48)), initial=0))


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is worked out once."""
    return F.transform(F.array(value), then)[0]


def permuted(values: Column, sizes: Column, key: Column) -> Column:
    """A keyed permutation of an array of numbers, each from 0 to below its size.

    The halves take turns: each number of one half moves on, round its size, by a
    hash of the key, the round and the whole other half.
    """
    half = F.floor(F.size(values) / 2).cast("int")

    def turn(state: Column, number: Column) -> Column:
        moved = F.transform(state["one"], lambda value, i: F.pmod(value + F.conv(F.substring(F.sha2(F.concat_ws(
            "|", key, number.cast("string"), i.cast("string"), F.size(state["other"]).cast("string"),
            F.array_join(state["other"].cast("array<string>"), ",")), 256), 1, 12), 16, 10).cast("long"),
            F.get(state["one_sizes"], i)))
        return F.struct(state["other"].alias("one"), moved.alias("other"),
                        state["other_sizes"].alias("one_sizes"), state["one_sizes"].alias("other_sizes"))

    start = F.struct(F.slice(values, 1, half).alias("one"), F.slice(values, half + 1, F.size(values)).alias("other"),
                     F.slice(sizes, 1, half).alias("one_sizes"),
                     F.slice(sizes, half + 1, F.size(sizes)).alias("other_sizes"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["one"], s["other"]))


def _refilled(value: Column, letters: Column) -> Column:
    """``value`` with its letters and digits replaced, in order, by ``letters``."""
    return _let(letters, lambda new: F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(
        c.rlike("[A-Za-z0-9]"),
        F.get(new, F.char_length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), "[^A-Za-z0-9]", "")) - 1)
    ).otherwise(c)), ""))


def _same_kind(value: Column, key: Column) -> Column:
    """Every letter and digit replaced by another of its kind."""

    def low(code: Column) -> Column:
        return F.when(code >= 97, 97).when(code >= 65, 65).otherwise(48)

    def changed(codes: Column) -> Column:
        values = F.transform(codes, lambda c: (c - low(c)).cast("long"))
        sizes = F.transform(codes, lambda c: F.when(c >= 65, 26).otherwise(10).cast("long"))
        return F.transform(permuted(values, sizes, key), lambda v, i: F.char(v + low(F.get(codes, i))))

    codes = F.transform(F.split(F.regexp_replace(value, "[^A-Za-z0-9]", ""), ""), lambda c: F.ascii(c))
    return _refilled(value, _let(codes, changed))


def luhn_sum(digits: Column, doubled: int) -> Column:
    """The checksum of a string of digits; ``doubled`` is 0 to double the last digit, 1 the one before it."""
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == doubled, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int"))),
        F.lit(0), lambda total, d: total + d) % 10


def _card(value: Column, key: Column) -> Column:
    def changed(card: Column, digits: Column) -> Column:
        payload = F.substring(digits, F.lit(1), F.char_length(digits) - 1)
        return _let(_same_kind(payload, key), lambda new: _refilled(card, F.split(
            F.concat(new, F.pmod(10 - luhn_sum(new, 0), F.lit(10)).cast("string")), "")))

    def checked(card: Column) -> Column:
        """The card's pseudonym, or null if its check digit is wrong."""
        return _let(F.regexp_replace(card, "[^0-9]", ""), lambda digits: F.when(
            luhn_sum(digits, 1) == 0, changed(card, digits)))

    def among(groups: Column) -> Column:
        """Every four groups of four that are a card replaced, from the left; null if there are none."""

        def step(state: Column, i: Column) -> Column:
            four = F.array_join(F.slice(groups, i, 4), "")
            card = F.when((i >= state["next"]) & four.rlike("^(?:[0-9]{4}[ -]?){4}$"), checked(four))
            kept = F.when(i >= state["next"], F.get(groups, i - 1)).otherwise("")
            return _let(card, lambda new: F.struct(
                F.concat(state["text"], F.coalesce(new, kept)).alias("text"),
                F.when(new.isNotNull(), i + 4).otherwise(state["next"]).alias("next")))

        start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
        return F.aggregate(F.sequence(F.lit(1), F.size(groups)), start, step,
                           lambda end: F.when(end["next"] > 1, end["text"]))

    more_groups = value.rlike("^(?:[0-9]{4}[ -]){4}")
    found = F.when(more_groups, _let(F.regexp_extract_all(value, F.lit("[0-9]+[ -]?"), F.lit(0)), among))
    one_card = F.char_length(F.regexp_replace(value, "[^0-9]", "")) <= 19
    return F.coalesce(found, F.when(one_card, checked(value)), value)


def _account_remainder(letters: Column) -> Column:
    """An account number, its first four characters moved to the end, modulo 97; a letter counts as 10 to 35."""
    return F.aggregate(F.split(letters, ""), F.lit(0), lambda rest, c: F.when(
        c.rlike("[0-9]"), rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97)


def _account(value: Column, key: Column) -> Column:
    """The pseudonym of a bank account number, or null if no check digits are right.

    Capitals or digits behind the number can look like more of its groups, so the
    longest run of groups with right check digits counts.
    """
    groups = F.regexp_extract_all(value, F.lit("[A-Z0-9]+ ?"), F.lit(0))

    def plain(text: Column) -> Column:
        return F.regexp_replace(text, " ", "")

    def changed(number: Column) -> Column:
        country = F.substring(number, 1, 2)
        return _let(_same_kind(F.substring(plain(number), F.lit(5), F.char_length(number)), key), lambda new: _refilled(
            number, F.split(F.concat(country, F.lpad((98 - _account_remainder(F.concat(new, country, F.lit("00"))))
                                                     .cast("string"), 2, "0"), new), "")))

    heads = F.transform(F.sequence(F.size(groups), F.lit(1), F.lit(-1)), lambda n: F.array_join(F.slice(groups, 1, n), ""))
    right = F.filter(heads, lambda head: (F.char_length(plain(head)) > 11) & (_account_remainder(F.concat(
        F.substring(plain(head), F.lit(5), F.char_length(head)), F.substring(head, 1, 4))) == 1))
    return _let(F.get(right, F.lit(0)), lambda head: F.when(head.isNotNull(), F.concat(
        changed(head), F.substring(value, F.char_length(head) + 1, F.char_length(value)))))


def _social_security(value: Column, key: Column) -> Column:
    """Another number that can be given out."""
    parts = F.split(value, "-").cast("array<bigint>")
    numbers = _let(parts, lambda p: F.array(p[0] - F.when(p[0] > 666, 2).otherwise(1), p[1] - 1, p[2] - 1))
    sizes = F.array(*(F.lit(n).cast("long") for n in (898, 99, 9999)))
    return _let(permuted(numbers, sizes, key), lambda n: F.format_string(
        "%03d-%02d-%04d", n[0] + F.when(n[0] > 664, 2).otherwise(1), n[1] + 1, n[2] + 1))


def _phone(value: Column, key: Column) -> Column:
    """The national digits change; the country code, or the zero in its place and one digit, stays."""
    country = F.regexp_extract(value, rf"^(?:{COUNTRY}|1[ .-]?|0[1-9])?", 0)
    return F.concat(country, _same_kind(F.substring(value, F.char_length(country) + 1, F.char_length(value)), key))


def _address(value: Column, key: Column) -> Column:
    parts = F.split(value, r"\.").cast("array<bigint>")
    return F.when(F.array_max(parts) < 256, F.array_join(permuted(
        parts, F.array_repeat(F.lit(256).cast("long"), 4), key).cast("array<string>"), ".")).otherwise(value)


def _address_6(value: Column, key: Column) -> Column:
    """Every hexadecimal digit changes; an address keeps its groups, and capitals if it has any."""
    digits = F.transform(F.split(F.regexp_replace(value, ":", ""), ""), lambda c: F.conv(c, 16, 10).cast("long"))
    new = _let(digits, lambda d: permuted(d, F.transform(d, lambda _: F.lit(16).cast("long")), key))
    written = _refilled(value, F.transform(new, lambda d: F.conv(d.cast("string"), 10, 16)))
    return F.when(value.rlike("[A-F]"), written).otherwise(F.lower(written))


def _moved_day(day: Column, key: Column) -> Column:
    """Another day of the first twenty years, also up to the twelfth of its month or also later."""
    first = F.lit(FIRST_DAY).cast("date")
    months = (F.year(day) - 1901) * 12 + F.month(day) - 1

    def moved(number: Column, sizes: tuple[int, int]) -> Column:
        one, other = sizes
        within = number % (one * other)
        new = permuted(F.array(F.floor(within / other), within % other),
                       F.array(F.lit(one).cast("long"), F.lit(other).cast("long")), key)
        return number - within + _let(new, lambda n: n[0] * other + n[1])

    def early(number: Column) -> Column:
        return F.date_add(F.add_months(first, F.floor(number / 12).cast("int")), (number % 12).cast("int"))

    def late(number: Column) -> Column:
        four_years = LATE_DAYS_BEFORE[-1]
        begun = F.size(F.filter(F.array(*map(F.lit, LATE_DAYS_BEFORE)), lambda n: n <= number % four_years))
        return F.date_add(first, (F.floor(number / four_years) * 1461 + number % four_years + 12 * begun).cast("int"))

    early_number = (months * 12 + F.day(day) - 1).cast("long")
    late_number = (F.date_diff(day, first) - 12 * (months + 1)).cast("long")
    return F.when(F.day(day) <= 12, _let(moved(early_number, EARLY_DAYS), early)).otherwise(
        _let(moved(late_number, LATE_DAYS), late))


def _date(value: Column, key: Column) -> Column:
    """Another day of the same twenty years, in the same format; no date stays as it is."""
    read = F.coalesce(*(_let(F.try_to_timestamp(value, F.lit(form)).cast("date"), lambda d: F.when(
        d.isNotNull(), F.struct(d.alias("day"), F.lit(form).alias("form")))) for form in DATE_FORMATS))

    def changed(found: Column) -> Column:
        span = (F.floor((F.year(found["day"]) - 1901) / 20) * 240).cast("int")
        once = _let(F.add_months(found["day"], -span), lambda d: _moved_day(d, key))
        # 1900 and 2100 lack the leap day of the first span; the day that would move there moves on.
        there = lambda d: F.add_months(d, span)
        moved = _let(once, lambda d: F.when(F.day(there(d)) == F.day(d), there(d)).otherwise(there(_moved_day(d, key))))
        return F.call_function("date_format", moved, found["form"])

    return _let(read, lambda found: F.when(found.isNotNull(), changed(found)).otherwise(value))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one piece of personal data, by its format."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    after = lambda head: F.substring(value, F.char_length(head) + 1, F.char_length(value))
    name = F.substring_index(value, "@", 1)
    opening = F.regexp_extract(value, f"^(?:AKIA|{SECRET_NAME})", 0)
    # What only looks like the start of an account number can stand before a card number.
    no_account = F.regexp_extract(value, "^[A-Z]{2}[0-9]{2} ", 0)
    return (F.when(whole(ACCESS_KEY) | whole(SECRET), F.concat(opening, _same_kind(after(opening), key)))
            .when(F.contains(value, F.lit("@")), F.concat(_same_kind(name, key), after(name)))
            .when(whole(ADDRESS), _address(value, key)).when(whole(ADDRESS_6), _address_6(value, key))
            .when(whole(DATE), _date(value, key)).when(whole(SOCIAL_SECURITY), _social_security(value, key))
            .when(whole(PHONE) | whole(NATIONAL) | whole(INTERNATIONAL), _phone(value, key))
            .otherwise(F.coalesce(F.when(whole(ACCOUNT), _account(value, key)),
                                  F.concat(no_account, _card(after(no_account), key)))))


def pseudonymise(documents: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """Replace the personal data in column ``text``; ``count`` names a column for how many values were found.

    A column that already has the name ``count`` is replaced; all others stay as they are.
    """
    value = F.col(text)
    secret = documents.sparkSession.createDataFrame([(key,)], "key string").scalar()
    # Every pattern needs one of these; texts without them have nothing to look for.
    worth = value.rlike("[0-9@=:]|AKIA")
    found = F.regexp_extract_all(value, F.lit(f"({ANY})"), 0)
    between = F.split(value, ANY, -1)
    own = "_" * (1 + max(map(len, documents.columns)))  # a name that no other column has
    changed = F.array_join(F.zip_with(between, F.transform(found, lambda v: pseudonym(v, F.col(own))),
                                      lambda kept, new: F.concat(kept, F.coalesce(new, F.lit("")))), "")
    columns = {text: F.when(worth, changed).otherwise(value)}
    if count:
        columns[count] = F.when(worth, F.size(found)).otherwise(0).cast("long")
    return documents.withColumn(own, secret).withColumns(columns).drop(own)
