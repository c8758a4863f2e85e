"""Personal data: keyed pseudonyms that keep the format of the value they replace.

Numbers and dates that pass their kind's validity test are permuted by a keyed Feistel network within the set of valid
values of the same format. The permutation is one to one, so equal values get equal pseudonyms in every
document and different values stay different. Mail addresses and access tokens, which are not numbers,
get keyed digests of the same shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipledger.llm.words import documents

ROUNDS = 6
# Days that dates are permuted among: from 1900-01-01, 270 times 271 of them (to 2100-05).
FIRST_DAY, DAY_HIGH, DAY_LOW = "1900-01-01", 270, 271

# What each kind looks like. A value is read by the first pattern that matches all of it.
PATTERNS = {
    "email": r"[A-Za-z0-9_%+-](?:[A-Za-z0-9._%+-]{0,62}[A-Za-z0-9_%+-])?@[A-Za-z0-9](?:[A-Za-z0-9-]*\.)+[A-Za-z]{2,}",
    "token": r"[0-9A-Fa-f]{32,64}",
    "ip": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "local_date": "(?:" + "|".join(rf"[0-9]{{1,2}}{x}[0-9]{{1,2}}{x}[0-9]{{4}}" for x in (r"\.", "/", "-")) + ")",
    "national_id": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "phone": r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
    "phone_abroad": r"\+[1-9][0-9]{0,2}[ .-]?(?:\(0\) ?)?(?:\([0-9]{1,5}\)|[0-9]{1,13})(?:[ ./-][0-9]{2,8}){0,6}",
    "card_in_three": r"[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
    "card": r"[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}",
}
# Country codes of one and two digits; all others have three.
COUNTRY = r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}"
ANY = r"(?<![0-9A-Za-z@+])(?:" + "|".join(PATTERNS.values()) + r")(?![0-9A-Za-z@])"


def feistel(left: Column, right: Column, left_size: int | Column, right_size: int | Column, key: str) -> Column:
    """Permute pairs (left, right) below the two sizes; returns a struct of the same two numbers."""
    def mixed(value: Column, step: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), step.cast("string"), value.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 14), 16, 10).cast("long")

    sizes = (F.lit(left_size).cast("long") if isinstance(left_size, int) else left_size,
             F.lit(right_size).cast("long") if isinstance(right_size, int) else right_size)
    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), start, lambda s, i: F.when(
        i % 2 == 0, F.struct(((s["l"] + mixed(s["r"], i)) % sizes[0]).alias("l"), s["r"].alias("r"))).otherwise(
        F.struct(s["l"].alias("l"), ((s["r"] + mixed(s["l"], i)) % sizes[1]).alias("r"))))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _permute_digits(digits: Column, key: str) -> Column:
    """Another string of as many digits."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    power = lambda k: F.pow(F.lit(10.0), k).cast("long")
    pair = feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, n), power(half), power(n - half), key)
    return F.concat(F.lpad(pair["l"].cast("string"), half, "0"), F.lpad(pair["r"].cast("string"), n - half, "0"))


def _fill(form: Column, digits: Column) -> Column:
    """Put ``digits`` in the places of the digits of ``form``."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))
    return F.aggregate(F.split(form, ""), start, lambda s, c: F.when(
        c.rlike("^[0-9]$"), F.struct(F.concat(s["out"], F.substring(digits, s["at"], F.lit(1))).alias("out"),
                                     (s["at"] + 1).alias("at"))).otherwise(
        F.struct(F.concat(s["out"], c).alias("out"), s["at"].alias("at"))), lambda s: s["out"])


def _check_digit(digits: Column) -> Column:
    """The digit that completes ``digits`` to a number with a valid card checksum."""
    total = F.aggregate(F.transform(F.reverse(F.filter(F.split(digits, ""), lambda c: c != "")), lambda c, i: F.when(
        i % 2 == 0, F.element_at(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), c.cast("int") + 1))
        .otherwise(c.cast("int"))), F.lit(0), lambda s, x: s + x)
    return ((10 - total % 10) % 10).cast("string")


def _month_first(value: Column) -> Column:
    """Whether a date that doesn't start with the year can only be read with the month first."""
    part = lambda i: F.get(F.split(value, "[./-]"), F.lit(i)).try_cast("int")
    return (part(0) <= 12) & (part(1) > 12)


def _day_number(value: Column) -> Column:
    """Days from FIRST_DAY to a date in any of the formats; NULL if there is no such day."""
    parts = F.split(value, "[./-]")
    a, b = [F.lpad(F.get(parts, F.lit(i)), 2, "0") for i in (0, 1)]
    year = F.get(parts, F.lit(2))
    iso = (F.when(value.rlike("^[0-9]{4}-"), value).when(_month_first(value), F.concat_ws("-", year, a, b))
           .otherwise(F.concat_ws("-", year, b, a)))
    return F.datediff(F.try_to_date(iso, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date"))


def _other_date(value: Column, key: str) -> Column:
    """The pseudonym of a date, in its format."""
    def moved(n: Column) -> Column:
        day = feistel(F.floor(n / DAY_LOW), n % DAY_LOW, DAY_HIGH, DAY_LOW, key)
        return (day["l"] * DAY_LOW + day["r"]).cast("int")

    date = lambda n: F.date_add(F.lit(FIRST_DAY).cast("date"), n)
    once = moved(_day_number(value))
    # A date with the month first stays one only if its day is above 12, so it moves on until it is.
    late = F.aggregate(F.sequence(F.lit(1), F.lit(40)), once, lambda n, i: F.when(F.dayofmonth(date(n)) > 12, n).otherwise(moved(n)))
    mark = F.regexp_extract(value, "[./-]", 0)
    written = lambda day, form: F.when(value.rlike("^[0-9]{2}.[0-9]{2}.[0-9]"), F.date_format(day, form)).otherwise(
        F.date_format(day, form.replace("dd", "d").replace("MM", "M")))
    return (F.when(value.rlike("^[0-9]{4}-"), date(once).cast("string"))
            .otherwise(F.replace(F.when(_month_first(value), written(date(late), "MM-dd-yyyy"))
                                 .otherwise(written(date(once), "dd-MM-yyyy")), F.lit("-"), mark)))


def kind_of(value: Column) -> Column:
    """The kind of a matched value, or NULL if it fails its kind's validity test."""
    is_a = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    octets = F.forall(F.split(value, r"\."), lambda x: x.cast("int") <= 255)
    area = F.substring(value, 1, 3)
    digits = _digits(value)
    card = _check_digit(F.substring(digits, F.lit(1), F.length(digits) - 1)) == F.substring(digits, -1, 1)
    return (F.when(is_a("email"), "email")
            .when(is_a("ip"), F.when(octets, "ip"))
            .when(is_a("date") | is_a("local_date"), F.when(_day_number(value).between(0, DAY_HIGH * DAY_LOW - 1), "date"))
            .when(is_a("national_id"), F.when(~area.isin("000", "666") & (area < "900"), "national_id"))
            .when(is_a("phone"), "phone")
            .when(is_a("phone_abroad"), F.when(F.length(digits).between(8, 15), "phone"))
            .when(is_a("card_in_three"), F.when(card, "card"))
            .when(is_a("card"), F.when(card, "card").otherwise("account"))
            .when(is_a("token"), "token"))


def pseudonym(value: Column, kind: Column, key: str) -> Column:
    """The pseudonym of a value of a known kind; a value of no kind stays as it is."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lower(value)), 256)
    letters = F.translate(F.substring(digest, 1, 12), "0123456789", "ghijklmnop")
    octets = F.split(value, r"\.")
    part = lambda i: F.get(octets, F.lit(i)).cast("long")
    ip = feistel(part(0) * 256 + part(1), part(2) * 256 + part(3), 65536, 65536, key)
    address = F.concat_ws(".", *[x.cast("long").cast("string") for x in (
        F.floor(ip["l"] / 256), ip["l"] % 256, F.floor(ip["r"] / 256), ip["r"] % 256)])
    digits = _digits(value)
    body = _permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    country = F.regexp_extract(value, rf"^\+(?:[0-9]{{1,3}}(?=[ .(-])|{COUNTRY})", 0)
    local = F.substring(value, F.length(country) + 1, F.length(value))
    # The area code 000 and others are invalid, so the first three digits of an identifier are left to a valid range.
    area = F.substring(digits, 1, 3).cast("long")
    rank = area - 1 - F.when(area > 666, 1).otherwise(0)
    person = feistel(rank, F.substring(digits, 4, 6), 898, 1_000_000, key)
    moved = person["l"] + 1 + F.when(person["l"] + 1 >= 666, 1).otherwise(0)
    return (F.when(kind == "email", F.concat(letters, F.lit("@example.org")))
            .when(kind == "token", F.substring(F.concat(digest, F.sha2(digest, 256)), F.lit(1), F.length(value)))
            .when(kind == "ip", address)
            .when(kind == "date", _other_date(value, key))
            .when(kind == "national_id", _fill(value, F.concat(F.lpad(moved.cast("string"), 3, "0"),
                                                               F.lpad(person["r"].cast("string"), 6, "0"))))
            .when(kind == "phone", F.concat(country, _fill(local, _permute_digits(_digits(local), key))))
            .when(kind == "card", _fill(value, F.concat(body, _check_digit(body))))
            .when(kind == "account", _fill(value, _permute_digits(digits, key)))
            .otherwise(value))


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal data in ``text`` and add ``n_replaced`` and ``replaced_kinds``, one kind for each value in order.

    NULL texts stay NULL with nothing replaced; texts without personal data are unchanged. Repeated rows get equal
    results. Columns of ``docs`` with the name of an added one are replaced.
    """
    found = F.coalesce(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), F.array().cast("array<string>"))
    changed = F.transform("_found", lambda v: F.struct(v.alias("value"), kind_of(v).alias("kind")))
    changed = F.transform(changed, lambda x: F.struct(x["kind"].alias("kind"), pseudonym(x["value"], x["kind"], key).alias("new")))
    rest = F.split(F.col(text), ANY)
    return (docs.withColumn("_found", found)
            .withColumn("_new", F.when(F.size("_found") > 0, changed))
            .withColumn(text, F.when(F.size("_found") == 0, F.col(text)).otherwise(F.array_join(
                F.zip_with(rest, "_new", lambda a, b: F.concat(a, F.coalesce(b["new"], F.lit("")))), "")))
            .withColumn("replaced_kinds", F.coalesce(F.filter(F.col("_new.kind"), lambda k: k.isNotNull()), F.array().cast("array<string>")))
            .withColumn("n_replaced", F.size("replaced_kinds"))
            .drop("_found", "_new"))


def private_documents(spark: SparkSession, data_dir: str, key: str = "corpus") -> DataFrame:
    """Every document with its personal data replaced."""
    return pseudonymize(documents(spark, data_dir).select("doc_id", "text"), key)
