"""Format-preserving pseudonyms for personal data, in column expressions alone.

Numbers and dates that pass their validation are mapped by a keyed Feistel
permutation onto values of the same format: a date stays a date, an address
octet stays below 256, and a card number keeps its check digit right. The map
depends on the key and the value only, so equal values stay linked across
documents, and nobody without the key can tell which value stands behind one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid.llm.storage import read_table

# What is looked for, as Java regular expressions; the first that fits wins.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
DATE = r"(?<![0-9-])(?:19|20)[0-9]{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?![0-9-])"
ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])"
PHONE = r"\+[0-9]{1,3}[ -]?\(?[0-9]{2,4}\)?[ -]?[0-9]{3,4}[ -]?[0-9]{3,4}(?![0-9])"
CARD = r"[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
#: What stands before and after a card number.
APART = (r"(?<![0-9A-Za-z])", r"(?![0-9A-Za-z])")

ROUNDS = 10
FIRST_DAY = "1900-01-01"
#: Dates are permuted within 184 * 397 days, all of 1900 to 2099 but the last.
DAYS = (184, 397)


def permuted(left: Column, right: Column, sizes: tuple[Column, Column], key: str) -> Column:
    """Keyed Feistel permutation of a pair of whole numbers, each below its size.

    Each round adds a digest of one half to the other, modulo its size, so every
    round can be undone. Returns a struct of ``x`` and ``y``."""

    def turn(state: Column, step: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), state["m"], state["n"], step, state["y"]), 256)
        drawn = F.conv(F.substring(digest, 1, 14), 16, 10).cast("long")
        return F.struct(
            state["y"].alias("x"),
            ((state["x"] + drawn) % state["m"]).alias("y"),
            state["n"].alias("m"),
            state["m"].alias("n"),
        )

    halves = (left, right, *sizes)
    start = F.struct(*[half.cast("long").alias(name) for half, name in zip(halves, "xymn", strict=True)])
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def permuted_digits(digits: Column, key: str) -> Column:
    """A string of 2 to 36 digits mapped onto one of the same length."""
    left = F.floor(F.length(digits) / 2).cast("int")
    right = F.length(digits) - left

    def power(exponent: Column) -> Column:
        return F.rpad(F.lit("1"), exponent + 1, F.lit("0")).cast("long")

    pair = permuted(
        F.substr(digits, F.lit(1), left), F.substr(digits, left + 1), (power(left), power(right)), key
    )
    joined = F.transform(
        F.array(pair),
        lambda p: F.concat(F.lpad(p["x"].cast("string"), left, F.lit("0")), F.lpad(p["y"].cast("string"), right, F.lit("0"))),
    )
    return joined[0]


def check_digit(payload: Column) -> Column:
    """The digit that makes ``payload`` and it pass the Luhn test."""
    doubled = F.transform(
        F.split(F.reverse(payload), "(?<=.)(?=.)"),
        lambda d, i: F.when(i % 2 == 1, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)),
    )
    return (10 - F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10) % 10


def refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by ``digits`` in order."""
    return F.array_join(
        F.zip_with(
            F.split(value, "[0-9]", -1),
            F.split(digits, "(?<=.)(?=.)"),
            lambda mark, digit: F.concat(mark, F.coalesce(digit, F.lit(""))),
        ),
        "",
    )


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def valid_card(value: Column) -> Column:
    """Whether the last digit of ``value`` is its check digit."""
    digits = digits_of(value)
    return check_digit(F.substr(digits, F.lit(1), F.length(digits) - 1)) == F.substring(digits, -1, 1).cast("int")


def wanted(text: Column) -> Column:
    """The pattern of what is looked for in ``text``, with the valid card numbers that it holds.

    Every group of digits is tried as the start of a card number, so a number that
    fails its validation hides none that begins within it."""
    before, after = APART
    cards = F.regexp_extract_all(text, F.lit(f"{before}(?=({CARD}{after}))"), F.lit(1))
    cards = F.array_join(F.array_distinct(F.filter(cards, valid_card)), "|")
    card = F.when(cards != "", F.concat(F.lit(f"{before}(?=[0-9])(?:"), cards, F.lit(f"){after}")))
    return F.concat_ws("|", *map(F.lit, (EMAIL, DATE, ADDRESS, PHONE)), card, F.lit(SOCIAL))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; values that fail their validation stay as they are."""
    local = F.substring_index(value, "@", 1)
    letters = F.translate(F.sha2(F.concat_ws("|", F.lit(key), F.lower(local)), 256), "0123456789", "ghijklmnop")
    email = F.concat(F.substr(letters, F.lit(1), F.length(local)), F.substr(value, F.length(local) + 1))

    day = F.datediff(F.try_to_date(value), F.lit(FIRST_DAY).cast("date"))
    moved = permuted(F.floor(day / DAYS[1]), day % DAYS[1], (F.lit(DAYS[0]), F.lit(DAYS[1])), key)
    date = F.when(day < DAYS[0] * DAYS[1], F.transform(
        F.array(moved),
        lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (p["x"] * DAYS[1] + p["y"]).cast("int")).cast("string"),
    )[0])

    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("int"))
    pair = permuted(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], (F.lit(65536), F.lit(65536)), key)
    address = F.when(F.array_max(octets) < 256, F.transform(
        F.array(pair),
        lambda p: F.concat_ws(".", F.floor(p["x"] / 256), p["x"] % 256, F.floor(p["y"] / 256), p["y"] % 256),
    )[0])

    country = F.regexp_extract(value, r"^\+[0-9]{1,3}", 0)
    number = F.substr(value, F.length(country) + 1)
    phone = F.concat(country, refilled(number, permuted_digits(digits_of(number), key)))

    digits = digits_of(value)
    card = F.when(valid_card(value), F.transform(
        F.array(permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key)),
        lambda p: refilled(value, F.concat(p, check_digit(p).cast("string"))),
    )[0])

    social = F.when(~value.rlike("^(000|666|9)"), refilled(value, permuted_digits(digits, key)))
    made = (
        F.when(value.contains("@"), email)
        .when(value.rlike(f"^{DATE}$"), date)
        .when(value.contains("."), address)
        .when(value.startswith("+"), phone)
        .when(F.length(digits) > 9, card)
        .otherwise(social)
    )
    return F.coalesce(made, value)


def pseudonymise(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace personal numbers, dates and mail names in every whole text.

    Returns one row per input row: ``doc_id``, ``text`` and ``n_values``, the values
    found. Texts without any stay as they are, NULL stays NULL with 0 values, and
    rows that repeat an id are handled each for itself. Whoever holds ``key`` can
    undo the permutations, so keep it apart from the texts."""
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    rows = rows.withColumn("wanted", F.when(F.col("text").rlike("[0-9@]"), wanted(F.col("text"))))
    found = F.regexp_extract_all("text", F.col("wanted"), F.lit(0))
    rows = rows.withColumn("found", F.coalesce(found, F.array().cast("array<string>")))
    rebuilt = F.array_join(
        F.zip_with(
            F.split("text", F.col("wanted"), -1),
            F.transform("found", lambda value: pseudonym(value, key)),
            lambda between, value: F.concat(between, F.coalesce(value, F.lit(""))),
        ),
        "",
    )
    return rows.select(
        "doc_id",
        F.when(F.size("found") > 0, rebuilt).otherwise(F.col("text")).alias("text"),
        F.size("found").cast("long").alias("n_values"),
    )


def pseudonymised_documents(spark: SparkSession, folder: str, key: str = "change this key") -> DataFrame:
    """The ``documents`` table with pseudonyms in place of personal data."""
    return pseudonymise(read_table(spark, folder, "documents"), key)
