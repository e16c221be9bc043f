"""Format-preserving pseudonyms for personal data in text.

A keyed Feistel network permutes the values of each kind within their own
format: a card number becomes another valid card number, a date another date.
Equal values get equal pseudonyms in every document, so records stay linked, and
whoever holds the key can undo them. Only values that pass their kind's check
are replaced: a 16-digit number that fails the Luhn check is no card.

These are replaced, and nothing else:

- mail addresses (the name before the @);
- secrets: 16 to 256 letters, digits, ``_`` or ``-`` after ``key``, ``token``, ``secret`` or ``password`` in any case
  and ``=`` or ``:``;
- cards of 16 digits in fours, or of 15 from 34 or 37 on as 4-6-5, with spaces, hyphens or neither between;
- phone numbers with ``+`` and 10 to 15 digits, and those of ten digits without it as ``(ddd) ddd-dddd``, ``ddd-ddd-dddd``
  or ``ddd.ddd.dddd``;
- social security numbers as ``ddd-dd-dddd``, dates as ``yyyy-mm-dd`` from 1900 to 2099-08-04, and IPv4 addresses.

Numbers are split into a pair (a, b) with a < A and b < B. Each round adds a
keyed hash of one half to the other, modulo A or B, which permutes all A x B
values whatever A and B are. Mail names and secrets are permuted in the same
way on two halves of characters, each staying a digit or a letter.

Everything runs as SQL expressions; texts without a candidate are left as read.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
#: Session setting that names the secret key, and the key of local sessions without one.
KEY_SETTING, TRIAL_KEY = "pitchside.pseudonym.key", "pitchside"

#: Pattern of each kind, in the order in which they are tried at a place in the text.
PATTERNS = {
    "mail": r"(?<![\w.+%-])[\w.+%-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "secret": r"""(?=[A-Za-z0-9_-]{16})(?<=(?i:key|token|secret|password)["']?\s{0,3}[=:]\s{0,3}["']?)[A-Za-z0-9_-]{16,256}""",
    "card": r"(?<![\w.-])(?:\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|3[47]\d{2}([ -]?)\d{6}\2\d{5})(?![\w-])",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\w)"
    r"|(?<![\w+])\+\d{1,3}[ -]?(?:\(\d{1,4}\)|\d{1,4})(?:[ -]?\d{2,4}){2,5}(?!\w)"
    r"|(?<![\w.+-])(?:\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4})(?![\w-]|\.\d)",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "date": r"(?<![\w-])(?:19|20)\d{2}-\d{2}-\d{2}(?![\w-])",
    "address": r"(?<![\w.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\w]|\.\d)",
}
#: One pattern for all kinds. The only inner groups are the separators of cards.
ANY_KIND = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: What a text must have to hold a value of any kind.
MAY_HOLD = "[0-9@]|(?i)key|token|secret|password"

#: Days from 1900-01-01 that dates are permuted in: 270 x 270, up to 2099-08-04.
DATE_BASE, DATE_SIDE = "1900-01-01", 270


def _keyed(key: str, kind: str, turn: Column, half: Column) -> Column:
    """128 hexadecimal digits that only the key's holder can tell."""
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), half.cast("string")), 512)


def permuted_pair(key: str, kind: str, a: Column, b: Column, size_a: int, size_b: int) -> Column:
    """A struct (a, b): the pair's image under the key's permutation of all pairs."""

    def turn(pair: Column, i: Column) -> Column:
        def moved(half: str, other: str, size: int) -> Column:
            added = F.conv(F.substring(_keyed(key, kind, i, pair[other]), 1, 15), 16, 10).cast("long")
            return F.pmod(pair[half] + F.pmod(added, F.lit(size)), F.lit(size)).cast("long")

        even = i % 2 == 0
        return F.struct(
            F.when(even, moved("a", "b", size_a)).otherwise(pair["a"]).alias("a"),
            F.when(even, pair["b"]).otherwise(moved("b", "a", size_b)).alias("b"),
        )

    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), start, turn)


def _shifted(text: Column, stream: Column, letters: int) -> Column:
    """Each character moved within its own class by four digits of the key stream."""

    def one(i: Column) -> Column:
        char = F.substr(text, i + 1, F.lit(1))
        code = F.ascii(char)
        by = F.conv(F.substr(stream, (i % 32) * 4 + 1, F.lit(4)), 16, 10).cast("int")

        def move(first: int, size: int) -> Column:
            return F.char(F.lit(first) + F.pmod(code - first + by, F.lit(size)))

        return (
            F.when(code.between(48, 57), move(48, 10))
            .when(code.between(65, 64 + letters), move(65, letters))
            .when(code.between(97, 96 + letters), move(97, letters))
            .otherwise(char)
        )

    places = F.when(F.length(text) > 0, F.sequence(F.lit(0), F.length(text) - 1)).otherwise(F.array().cast("array<int>"))
    return F.array_join(F.transform(places, one), "")


def permuted_text(key: str, kind: str, text: Column, letters: int = 26) -> Column:
    """The text with digits and ASCII letters permuted, each within its class; others stay."""

    def turn(pair: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(
            F.when(even, _shifted(pair["a"], _keyed(key, kind, i, pair["b"]), letters)).otherwise(pair["a"]).alias("a"),
            F.when(even, pair["b"]).otherwise(_shifted(pair["b"], _keyed(key, kind, i, pair["a"]), letters)).alias("b"),
        )

    half = (F.length(text) / 2).cast("int")
    start = F.struct(F.left(text, half).alias("a"), F.substr(text, half + 1, F.length(text)).alias("b"))
    done = F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), start, turn)
    return F.concat(done["a"], done["b"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _number(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).cast("long")


def _refilled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced, in order, by ``digits``."""

    def one(i: Column) -> Column:
        char = F.substr(form, i, F.lit(1))
        rank = F.length(_digits(F.left(form, i)))
        return F.when(F.ascii(char).between(48, 57), F.substr(digits, rank, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(form)), one), "")


def _luhn_share(figure: Column, place: Column) -> Column:
    """What a figure adds to the Luhn sum: every other one counts twice, as the sum of its figures."""
    twice = figure * 2
    return F.when(place % 2 == 0, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(figure)


def _card(key: str, found: Column) -> Column:
    """The check digit follows from the others; cards of 15 digits keep the two that they begin with."""
    digits = _digits(found)
    return F.when(F.length(digits) == 15, _short_card(key, found, digits)).otherwise(_long_card(key, found, digits))


def _short_card(key: str, found: Column, digits: Column) -> Column:
    new = permuted_pair(key, "short card", _number(digits, 3, 6), _number(digits, 9, 6), 10**6, 10**6)
    body = F.concat(F.left(digits, F.lit(2)), *[F.lpad(new[x].cast("string"), 6, "0") for x in "ab"])
    return _refilled(found, F.concat(body, _check_digit(body, 14)))


def _long_card(key: str, found: Column, digits: Column) -> Column:
    new = permuted_pair(key, "card", _number(digits, 1, 8), _number(digits, 9, 7), 10**8, 10**7)
    body = F.concat(F.lpad(new["a"].cast("string"), 8, "0"), F.lpad(new["b"].cast("string"), 7, "0"))
    return _refilled(found, F.concat(body, _check_digit(body, 15)))


def _check_digit(body: Column, length: int) -> Column:
    """What completes the Luhn sum of the other digits to a multiple of ten; the last of them counts twice."""
    figures = F.transform(F.sequence(F.lit(length), F.lit(1), F.lit(-1)), lambda i: F.substr(body, i, F.lit(1)).cast("int"))
    total = F.aggregate(F.transform(figures, _luhn_share), F.lit(0), lambda x, y: x + y)
    return F.pmod(-total, F.lit(10)).cast("string")


def _phone(key: str, found: Column) -> Column:
    """The last ten digits are permuted, whatever their grouping; of ten after a ``+``, the last seven."""
    digits = _digits(found)
    short = permuted_pair(key, "short phone", _number(digits, 4, 4), _number(digits, 8, 3), 10**4, 10**3)
    short = F.concat(F.left(digits, F.lit(3)), F.lpad(short["a"].cast("string"), 4, "0"), F.lpad(short["b"].cast("string"), 3, "0"))
    rest = F.right(digits, F.lit(10))
    new = permuted_pair(key, "phone", _number(rest, 1, 5), _number(rest, 6, 5), 10**5, 10**5)
    long = F.concat(
        F.left(digits, F.length(digits) - 10),
        F.lpad(new["a"].cast("string"), 5, "0"),
        F.lpad(new["b"].cast("string"), 5, "0"),
    )
    return _refilled(found, F.when(F.startswith(found, F.lit("+")) & (F.length(digits) == 10), short).otherwise(long))


def _social(key: str, found: Column) -> Column:
    """Areas 001 to 899 without 666, groups 01 to 99 and serials 0001 to 9999 are the valid numbers."""
    area = _number(found, 1, 3)
    rank = F.when(area > 666, area - 2).otherwise(area - 1)
    new = permuted_pair(key, "social", rank * 99 + _number(found, 5, 2) - 1, _number(found, 8, 4) - 1, 898 * 99, 9999)
    rank = F.floor(new["a"] / 99)
    return F.concat_ws(
        "-",
        F.lpad(F.when(rank >= 665, rank + 2).otherwise(rank + 1).cast("string"), 3, "0"),
        F.lpad((new["a"] % 99 + 1).cast("string"), 2, "0"),
        F.lpad((new["b"] + 1).cast("string"), 4, "0"),
    )


def _date(key: str, found: Column) -> Column:
    day = F.datediff(F.try_to_date(found, "yyyy-MM-dd"), F.lit(DATE_BASE).cast("date"))
    new = permuted_pair(key, "date", F.floor(day / DATE_SIDE), day % DATE_SIDE, DATE_SIDE, DATE_SIDE)
    moved = F.date_add(F.lit(DATE_BASE).cast("date"), (new["a"] * DATE_SIDE + new["b"]).cast("int"))
    return F.date_format(moved, "yyyy-MM-dd")


def _address(key: str, found: Column) -> Column:
    a, b, c, d = (F.split(found, r"\.")[i].cast("long") for i in range(4))
    new = permuted_pair(key, "address", a * 256 + b, c * 256 + d, 1 << 16, 1 << 16)
    halves = [F.floor(new["a"] / 256), new["a"] % 256, F.floor(new["b"] / 256), new["b"] % 256]
    return F.concat_ws(".", *[x.cast("string") for x in halves])


def _kind(found: Column) -> Column:
    """The kind of a candidate whose check it passes, else null."""
    digits = _digits(found)
    area = F.left(found, F.lit(3))
    days = F.datediff(F.try_to_date(found, "yyyy-MM-dd"), F.lit(DATE_BASE).cast("date"))
    in_range = F.forall(F.split(found, r"\."), lambda x: x.cast("int") < 256)
    return (
        F.when(F.contains(found, F.lit("@")), "mail")
        .when(found.rlike(r"^\+"), F.when(F.length(digits).between(10, 15), "phone"))
        .when(found.rlike(r"^(\(\d{3}\) ?\d{3}[ .-]|\d{3}-\d{3}-|\d{3}\.\d{3}\.)\d{4}$"), "phone")
        .when(found.rlike(r"^\d{3}-\d{2}-\d{4}$"), F.when(
            ~area.isin("000", "666") & (area < "900") & (F.substring(found, 5, 2) != "00")
            & (F.right(found, F.lit(4)) != "0000"), "social"))
        .when(found.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.when(days.between(0, DATE_SIDE**2 - 1), "date"))
        .when(found.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), F.when(in_range, "address"))
        .when(found.rlike(r"^(\d{4}([ -]?)\d{4}\2\d{4}\2\d{4}|3[47]\d{2}([ -]?)\d{6}\3\d{5})$"), F.when(F.call_function("luhn_check", digits), "card"))
        .when(found.rlike(r"^[\w-]{16,}$"), "secret")
    )


def _pseudonym(key: str, found: Column, kind: Column) -> Column:
    """Only the name of a mail address is permuted; its domain stays."""
    name = F.substring_index(found, "@", 1)
    is_hex = found.rlike("^([0-9a-f]+|[0-9A-F]+)$")
    return (
        F.when(kind == "mail", F.concat(permuted_text(key, "mail", name), F.substr(found, F.length(name) + 1, F.length(found))))
        .when(kind == "secret", F.when(is_hex, permuted_text(key, "hex", found, 6)).otherwise(permuted_text(key, "secret", found)))
        .when(kind == "card", _card(key, found))
        .when(kind == "phone", _phone(key, found))
        .when(kind == "social", _social(key, found))
        .when(kind == "date", _date(key, found))
        .when(kind == "address", _address(key, found))
        .otherwise(found)
    )


def pseudonymised(docs: DataFrame, key: str, text_col: str = "text", kinds_col: str | None = None) -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced; all rows and columns stay.

    ``kinds_col`` names an optional column for the kinds of the replaced values,
    in text order; it takes the place of a column of that name. Null texts stay
    null, and texts of any length are searched whole.
    """
    if kinds_col:
        docs = docs.drop(kinds_col)
    found_col = "_".join(["found", *docs.columns])  # longer than any column's name, so new
    text, found = F.col(text_col), F.col(found_col)
    candidates = F.transform(
        F.regexp_extract_all(text, F.lit(ANY_KIND), F.lit(0)),
        lambda x: F.struct(x.alias("value"), _kind(x).alias("kind")),
    )
    marked = docs.withColumn(found_col, F.when(text.rlike(MAY_HOLD), candidates))
    new_values = F.transform(found, lambda x: _pseudonym(key, x["value"], x["kind"]))
    woven = F.zip_with(F.split(text, ANY_KIND, -1), new_values, lambda between, new: F.concat(between, F.coalesce(new, F.lit(""))))
    some = F.exists(found, lambda x: x["kind"].isNotNull())
    columns = [F.when(some, F.array_join(woven, "")).otherwise(text).alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns]
    if kinds_col:
        kinds = F.filter(F.transform(found, lambda x: x["kind"]), lambda x: x.isNotNull())
        columns.append(F.coalesce(kinds, F.array().cast("array<string>")).alias(kinds_col))
    return marked.select(*columns)


def session_key(spark: SparkSession) -> str:
    """The secret key of the session's pseudonyms, from the setting ``pitchside.pseudonym.key``.

    Whoever knows the key can undo the pseudonyms. A session on a cluster that
    names none gets a random key of its own, kept in that setting: read it there to
    undo the pseudonyms, or to give a later session the same ones. Only local
    sessions, meant for trying things out, share a known key.
    """
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        if spark.sparkContext.master.startswith("local"):
            return TRIAL_KEY
        key = secrets.token_hex(32)
        spark.conf.set(KEY_SETTING, key)
    return key


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with its personal data replaced, and the kinds of what was replaced."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return pseudonymised(docs, session_key(spark), kinds_col="kinds").withColumn("n_replaced", F.size("kinds"))
