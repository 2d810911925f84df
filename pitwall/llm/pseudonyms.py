"""Replace personal data by format-preserving pseudonyms, with DataFrame functions only.

A number is split in two halves, and a keyed hash of one half is added to the other in turn, modulo
the number of values the half can take: a Feistel network. That permutes all numbers of one format.
A value of one kind always gets the same pseudonym under one key, so it stays linked across
documents, and no two values share one. Without the key the permutation can't be undone.

==============  =============================================  ====================================
kind            found when                                      pseudonym
==============  =============================================  ====================================
card            13 to 19 digits with a right check digit        another number with a right one
phone           +country or area code, 7 to 15 digits           the last digits, at most 10, permuted
IPv4 address    four numbers up to 255                          another address
date            a real day from 1800 to 2199, year first or     another day in the same notation
                last
e-mail address  name@host.domain                                keyed name at mail.invalid
credential      a quoted value without spaces, of 8 or more     keyed hexadecimal text of the same
                characters, assigned to token, secret,          length
                password or api key in any case
==============  =============================================  ====================================

A date with the year last is read as day, month, year, and as month, day, year where only that is a
day. The day of such a month-first date is above 12, and so is its pseudonym's: it can't be taken for
a day-first one.

Everything else in a text stays as it is. Defined cases: a null text stays null; a value that isn't
valid for its kind stays; texts may have any length; an input column ``n_replaced`` is replaced; an empty table
gives an empty result; repeated rows are treated alike.
"""

from __future__ import annotations

from itertools import count
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.storage import read_table

ROUNDS = 8
KEY_SETTING = "spark.pitwall.pseudonymKey"
FIRST_DAY, DAYS = "1800-01-01", (189, 773)  # 189 x 773 days are 400 years, the calendar's period
MONTHS, LATE_DAYS = 4800, (9, 9833)  # the months of 400 years, and 9 x 9833 days after a 12th in them
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
PATTERNS = {
    # A domain has at most 127 labels. The bound also keeps the matcher from recursing once per label.
    "email": r"[\w.%+-]{1,64}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){0,125}\.[A-Za-z]{2,}",
    # The opening quote belongs to the match: it tells a credential of digits from other numbers.
    "credential": r"""["'](?<=(?i:token|secret|password|api[_-]?key)\s{0,3}[=:]\s{0,3}["'])[^"'\s]{8,}+(?=["'])""",
    "ip": rf"(?<![\w.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\w)",
    "date": r"(?<![\w./-])(?:\d{4}([./-])\d\d?\1\d\d?|\d\d?([./-])\d\d?\2\d{4})(?![./-]?\w)",
    "card": r"(?<![\w.-])(?:\d{13,19}|\d{4}([ -])\d{4}\3\d{4}\3\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)",
    "phone": r"(?<![\w+.-])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
             r"|\+\d{1,3}[ .-]?\(?\d{1,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4})(?!\w)",
}


def _keyed(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts)), 256)


def permute(key: str, kind: str, left: Column, right: Column, lefts: Column, rights: Column) -> Column:
    """A struct (left, right): a keyed permutation of all pairs below (lefts, rights)."""
    def mixed(turn: Column, other: Column) -> Column:
        text = _keyed(key, F.lit(kind), lefts, rights, turn, other)
        return F.conv(F.substring(text, 1, 15), 16, 10).cast("long")

    def turn(pair: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, F.struct(((pair["left"] + mixed(i, pair["right"])) % lefts).alias("left"),
                                           pair["right"].alias("right"))).otherwise(
            F.struct(pair["left"].alias("left"), ((pair["right"] + mixed(i, pair["left"])) % rights).alias("right")))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permute_digits(key: str, kind: str, digits: Column) -> Column:
    """Another text of as many digits, for 2 to 36 digits."""
    n = F.length(digits)
    half = (n / 2).cast("int")
    ten = F.lit(10.0)
    pair = permute(key, kind, F.left(digits, half), F.right(digits, n - half),
                   F.pow(ten, half).cast("long"), F.pow(ten, n - half).cast("long"))
    return F.transform(F.array(pair), lambda p: F.concat(
        F.lpad(p["left"].cast("string"), half, "0"), F.lpad(p["right"].cast("string"), n - half, "0")))[0]


def _digit_sum(digits: Column) -> Column:
    """The Luhn sum of digits that stand before a check digit."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(places, F.lit(0), add)


def _check_digit(digits: Column) -> Column:
    return ((10 - _digit_sum(digits) % 10) % 10).cast("string")


def _put_back(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced one by one."""
    def char(i: Column) -> Column:
        own = F.substring(value, i, F.lit(1))
        place = F.length(F.regexp_replace(F.left(value, i), r"\D", ""))
        return F.when(own.rlike(r"\d"), F.substring(digits, place, F.lit(1))).otherwise(own)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), char), "")


def _card(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, r"\D", "")
    body = F.left(digits, F.length(digits) - 1)
    made = F.transform(F.array(permute_digits(key, "card", body)), lambda b: F.concat(b, _check_digit(b)))[0]
    return F.when(_check_digit(body) == F.right(digits, F.lit(1)), _put_back(value, made)).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, r"\D", "")
    own = F.least(F.lit(10), F.length(digits))
    made = F.concat(F.left(digits, F.length(digits) - own), permute_digits(key, "phone", F.right(digits, own)))
    return F.when(F.length(digits).between(7, 15), _put_back(value, made)).otherwise(value)


def _ip(value: Column, key: str) -> Column:
    part = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    pair = permute(key, "ip", part[0] * 256 + part[1], part[2] * 256 + part[3], F.lit(65536), F.lit(65536))
    return F.transform(F.array(pair), lambda p: F.concat_ws(
        ".", *(x.cast("string") for half in (p["left"], p["right"]) for x in (F.shiftright(half, 8), half % 256))))[0]


def _day(number: Column) -> Column:
    return F.date_add(F.lit(FIRST_DAY).cast("date"), number.cast("int"))


def _any_day(day: Column, key: str) -> Column:
    """Another day for a date from 1800 to 2199, else null."""
    number = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
    pair = permute(key, "date", (number / DAYS[1]).cast("int"), number % DAYS[1], F.lit(DAYS[0]), F.lit(DAYS[1]))
    made = F.transform(F.array(pair), lambda p: _day(p["left"] * DAYS[1] + p["right"]))[0]
    return F.when(number.between(0, DAYS[0] * DAYS[1] - 1), made)


def _late_day(day: Column, key: str) -> Column:
    """Another day after a 12th for such a date from 1800 to 2199, else null."""
    first, total = F.lit(FIRST_DAY).cast("date"), LATE_DAYS[0] * LATE_DAYS[1]

    def before(month: Column) -> Column:
        """How many late days lie before a month, numbered from that of ``FIRST_DAY``."""
        return F.datediff(F.add_months(first, month), first) - 12 * month

    def late(number: Column) -> Column:
        near = F.floor(number * MONTHS / total).cast("int")  # at most one month off
        month = F.array_max(F.filter(F.sequence(near - 1, near + 1), lambda m: before(m) <= number))
        return _day(number + 12 * (month + 1))

    month = 12 * (F.year(day) - int(FIRST_DAY[:4])) + F.month(day) - 1
    number = F.datediff(day, first) - 12 * (month + 1)
    pair = permute(key, "late date", (number / LATE_DAYS[1]).cast("int"), number % LATE_DAYS[1],
                   F.lit(LATE_DAYS[0]), F.lit(LATE_DAYS[1]))
    made = F.transform(F.array(pair), lambda p: late((p["left"] * LATE_DAYS[1] + p["right"]).cast("int")))[0]
    return F.when(month.between(0, MONTHS - 1), made)


def _date(value: Column, key: str) -> Column:
    part, mark = F.split(value, r"\D"), F.regexp_extract(value, r"\D", 0)

    def read(year: int, month: int, day: int) -> Column:
        return F.try_to_date(F.concat_ws("-", part[year], F.lpad(part[month], 2, "0"), F.lpad(part[day], 2, "0")),
                             "yyyy-MM-dd")

    def written(day: Column, order: str) -> Column:
        return F.coalesce(F.replace(F.date_format(day, order), F.lit("-"), mark), value)

    return (F.when(value.rlike(r"^\d{4}"), written(_any_day(read(0, 1, 2), key), "yyyy-MM-dd"))
            .when(read(2, 1, 0).isNotNull(), written(_any_day(read(2, 1, 0), key), "dd-MM-yyyy"))
            .otherwise(written(_late_day(read(2, 0, 1), key), "MM-dd-yyyy")))


def _credential(value: Column, key: str) -> Column:
    """The opening quote, and as many hexadecimal digits as characters follow it."""
    secret = F.substring(value, F.lit(2), F.length(value))
    blocks = F.sequence(F.lit(0), F.floor((F.length(value) - 2) / 64).cast("int"))
    made = F.transform(F.array(_keyed(key, F.lit("credential"), secret)), lambda first: F.array_join(F.transform(
        blocks, lambda i: F.when(i == 0, first).otherwise(_keyed(key, F.lit("credential"), first, i))), ""))[0]
    return F.concat(F.left(value, F.lit(1)), F.left(made, F.length(value) - 1))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value found by ``PATTERNS``; an invalid value comes back unchanged."""
    name = F.concat(F.lit("p"), F.left(_keyed(key, F.lit("email"), F.lower(value)), F.lit(16)), F.lit("@mail.invalid"))
    return (F.when(value.contains("@") & value.rlike(f"^{PATTERNS['email']}$"), name)
            .when(value.rlike(rf"^{OCTET}(\.{OCTET}){{3}}$"), _ip(value, key))
            .when(value.rlike(r"^(\d{4}([./-])\d\d?\2\d\d?|\d\d?([./-])\d\d?\3\d{4})$"), _date(value, key))
            .when(value.rlike(r"^\d([ -]?\d){12,18}$"), _card(value, key))
            .when(value.rlike(r"^[+( .\d-]+\)?[ .\d-]+$"), _phone(value, key))
            .otherwise(_credential(value, key)))


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in ``text_col``, and ``n_replaced``: how many values were replaced."""
    pattern = "|".join(f"(?:{p})" for p in PATTERNS.values())  # the groups keep their numbers
    text = F.col(text_col)
    found = F.when(text.rlike(r"[\d@]|[=:]\s{0,3}[\"']"), F.regexp_extract_all(text_col, F.lit(pattern), F.lit(0)))
    free = (name for name in map("found_{}".format, count()) if name not in docs.columns)
    values, made = next(free), next(free)
    marked = docs.withColumn(values, found).withColumn(made, F.transform(values, lambda v: pseudonym(v, key)))
    pieces = F.zip_with(F.split(text, pattern, -1), made, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    changed = F.size(F.filter(F.zip_with(values, made, lambda old, new: old != new), lambda differs: differs))
    return marked.withColumn("n_replaced", F.when(F.size(values) > 0, changed).otherwise(0)).withColumn(
        text_col, F.when(F.col("n_replaced") > 0, F.array_join(pieces, "")).otherwise(text)).drop(values, made)


def pseudonyms_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``documents`` with pseudonyms for personal data.

    The key comes from the session setting ``spark.pitwall.pseudonymKey``. Without one, each call draws a new
    key and forgets it: values stay linked within the result, and nobody can undo the pseudonyms.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, spark.conf.get(KEY_SETTING, None) or token_hex(32))
