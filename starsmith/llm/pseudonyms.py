"""Format-preserving pseudonyms for personal data in text.

Found values are checked (card and bank account numbers by their check digits,
dates by the calendar, addresses by their ranges) and then permuted within their
own format by a keyed Feistel network: a card number becomes another valid card
number, a date another date. The permutation is the same everywhere, so equal
values stay linked across documents, different values stay different, and whoever
holds the key can undo it. Runs as SQL expressions only.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.sources.tables import read_source

ROUNDS = 8
#: The session's setting that holds the key.
KEY_SETTING = "spark.starsmith.pseudonyms.secret"
#: Characters that one network permutes at a time; longer runs are cut up.
BLOCK = 16

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
SECRET = (r"\bAKIA[0-9A-Z]{16}\b|"
          r"(?i:\b(?:password|passwd|secret|token|api[_-]?key)\b[\"']?\s{0,3}[=:]\s{0,3}[\"']?[A-Za-z0-9_/+-]{8,})")
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
DATE = r"(?<![\d/-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4})(?![\d/-])"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
CARD = r"\d(?:[ -]?\d){12,18}"
#: How card numbers are written. Last, any other way, if no more digits are next to it.
CARD_FORMS = (r"(?<![\d-])(?=(\d{13,19}|\d{4}([ -])\d{4}\2\d{4}\2\d{4}\2\d{3}|\d{4}([ -])\d{6}\3\d{4,5})(?![\d-]))",
              r"(?<![\d-])(?=(\d{4}([ -])\d{4}\2\d{4}\2\d{4})(?![\d-]))",
              rf"(?<![\d-])(?<!\d )(?=({CARD})(?![ -]?\d|-))")
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3,4}[ .-]\d{3,4}(?!\d)"
#: With a country's prefix; with a leading zero, in pairs or as area and number; ten digits in one.
OTHER_PHONES = (r"(?=[+\d])(?:(?<![\w+])\+(?=(?:[ ().-]{0,2}\d){8})\d{1,3}(?:[ .-]?(?:\(\d{1,4}\)|\d{1,4})){2,6}(?!\d)|"
                r"(?<![\w.,+-])0\d(?:[ .-]\d{2}){4}(?!\d)|(?<![\w.,+-])0\d{2,4}[ /-]\d{6,8}(?!\d)|"
                r"(?<![\w.,+-])[2-9]\d{9}(?!\w|[.,-]\d))")
PHONES = f"{PHONE}|{OTHER_PHONES}"
OTHERS = "|".join((EMAIL, SECRET, ADDRESS, DATE, SOCIAL, PHONES))

#: Characters of an international bank account number (IBAN), by country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS", 23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU",
    31: "MT SC", 32: "LC",
}
#: The look ahead spares most places in a text the long alternation.
ACCOUNT = r"(?=[A-Z]{2}\d\d)(?<!\w)(?:" + "|".join(
    rf"(?:{'|'.join(countries.split())})\d\d(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in ACCOUNT_LENGTHS.items()) + r")(?!\w)"

FIRST_DAY, DAYS = "1900-01-01", (17, 4297)  # 73,049 days, to 2099-12-31
#: Permutations tried until a day-first date reads as one again; each fails for two dates in five.
DATE_TURNS = 200


def key_of(spark: SparkSession) -> str:
    """The key that the session names as ``spark.starsmith.pseudonyms.secret``.
    Without one, the session gets a random key: nobody can undo its pseudonyms,
    and another session's differ."""
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, secrets.token_hex(16))
    return spark.conf.get(KEY_SETTING)


def _mixed_in(key: str, kind: str, nth: int, half: Column, size: Column) -> Column:
    """The round function: a keyed number below ``size``."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), F.lit(str(nth)), size.cast("string"),
                                half.cast("string")), 256)
    return F.pmod(F.conv(F.substring(digest, 1, 14), 16, 10).cast("long"), size)


def permuted(left: Column, right: Column, sizes: tuple[Column, Column], key: str, kind: str) -> Column:
    """A keyed permutation of the pairs (left, right) below ``sizes``: each
    round adds to one half a number drawn from the other."""
    def turn(nth: int):
        def changed(s: Column) -> Column:
            a, b = s["a"], s["b"]
            if nth % 2:
                b = F.pmod(b + _mixed_in(key, kind, nth, a, sizes[1]), sizes[1])
            else:
                a = F.pmod(a + _mixed_in(key, kind, nth, b, sizes[0]), sizes[0])
            return F.struct(a.alias("a"), b.alias("b"))
        return changed

    # A one-element array binds the halves once per round; nested plain expressions would double in each.
    state = F.array(F.struct(left.cast("long").alias("a"), right.cast("long").alias("b")))
    for nth in range(ROUNDS):
        state = F.transform(state, turn(nth))
    return state[0]


def _power(base: int, exponent: Column) -> Column:
    return F.round(F.pow(F.lit(float(base)), exponent)).cast("long")


def permuted_run(run: Column, base: int, key: str, kind: str) -> Column:
    """Another string of the same length over the same digits: 0 to 9, a to f or
    a to z for ``base`` 10, 16 or 36. Letters come out in lower case."""

    def block(part: Column) -> Column:
        cut = F.floor(F.length(part) / 2).cast("int")
        rest = F.length(part) - cut
        left, right = F.substr(part, F.lit(1), cut), F.substr(part, cut + 1)
        number = lambda s: F.coalesce(F.conv(F.when(s == "", "0").otherwise(s), base, 10), F.lit("0")).cast("long")
        pair = permuted(number(left), number(right), (_power(base, cut), _power(base, rest)), key, kind)
        text = lambda n, size: F.lpad(F.lower(F.conv(n.cast("string"), 10, base)), size, "0")
        return F.transform(F.array(pair), lambda p: F.concat(
            F.when(cut > 0, text(p["a"], cut)).otherwise(""), text(p["b"], rest)))[0]

    starts = F.sequence(F.lit(0), F.greatest(F.length(run) - 1, F.lit(0)), F.lit(BLOCK))
    parts = F.transform(starts, lambda at: F.substr(run, at + 1, F.lit(BLOCK)))
    return F.when(run == "", "").otherwise(F.array_join(F.transform(parts, block), ""))


def _in_format(value: Column, pattern: str, replaced: Column) -> Column:
    """``value`` with the characters that match ``pattern`` replaced, in order, by those of ``replaced``."""
    places = F.split(F.regexp_replace(value, pattern, "\u0001"), "")
    # Each place takes the character whose number is the count of places up to it.
    taken = F.transform(places, lambda c, i: F.when(c == "\u0001", F.substr(
        replaced, F.size(F.filter(F.slice(places, 1, i + 1), lambda d: d == "\u0001")), F.lit(1))).otherwise(c))
    return F.array_join(taken, "")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def check_digit(payload: Column) -> Column:
    """The last digit that makes a card number valid, from the digits before it."""
    digits = F.reverse(F.filter(F.split(payload, ""), lambda d: d != ""))
    # From the right, every other digit counts twice, and two-digit products by their digits' sum.
    worth = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0))
                        .otherwise(d.cast("int")))
    return ((10 - F.aggregate(worth, F.lit(0), lambda total, w: total + w) % 10) % 10).cast("string")


def is_card(value: Column) -> Column:
    return F.call_function("luhn_check", _digits(value))


def cards_in(text: Column) -> Column:
    """The valid card numbers in a text. Each place where one may begin is
    tried, as other digits, such as an expiry date or a postcode, may be next to it."""
    first, second, last = (F.filter(F.regexp_extract_all(text, F.lit(form), F.lit(1)), is_card) for form in CARD_FORMS)
    alone = F.filter(last, lambda v: ~v.rlike("|".join((DATE, SOCIAL, PHONE))))
    return F.when(text.rlike(CARD), F.array_distinct(F.concat(first, second, alone)))


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    # The first digit names the kind of card and stays.
    size = F.length(digits)
    payload = F.concat(F.substr(digits, F.lit(1), F.lit(1)),
                       permuted_run(F.substr(digits, F.lit(2), size - 2), 10, key, "card"))
    return _in_format(value, r"\d", F.concat(payload, check_digit(payload)))


def _account_remainder(account: Column) -> Column:
    """The remainder by 97 of an account number without spaces, read with its
    first four characters last and letters as 10 to 35."""
    moved = F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4)))
    worth = F.transform(F.filter(F.split(moved, ""), lambda c: c != ""), lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(worth, F.lit(0), lambda total, w: (total * F.when(w > 9, 100).otherwise(10) + w) % 97)


def is_account(value: Column) -> Column:
    return _account_remainder(F.replace(value, F.lit(" "), F.lit(""))) == 1


def accounts_in(text: Column) -> Column:
    """The valid international bank account numbers in a text."""
    return F.when(text.rlike(ACCOUNT), F.array_distinct(F.filter(F.regexp_extract_all(text, F.lit(f"({ACCOUNT})"), F.lit(1)), is_account)))


def _account(value: Column, key: str) -> Column:
    """Country and letters, which name the bank, stay; the digits are permuted, and the check digits fit again."""
    account = F.replace(value, F.lit(" "), F.lit(""))
    country, number = F.substr(account, F.lit(1), F.lit(2)), F.substr(account, F.lit(5))
    new = _in_format(number, r"\d", permuted_run(_digits(number), 10, key, "account"))
    return F.transform(F.array(new), lambda n: _in_format(value, "[A-Z0-9]", F.concat(
        country, F.lpad((98 - _account_remainder(F.concat(country, F.lit("00"), n))).cast("string"), 2, "0"), n)))[0]


def _date_of(value: Column) -> tuple[Column, Column]:
    """The day, and the format it is written in; null for impossible dates.
    With slashes, the month comes first where that is possible."""
    formats = ("yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy", "M/d/yyyy", "d/M/yyyy")
    tries = [F.try_to_timestamp(value, F.lit(f)).cast("date") for f in formats]
    in_range = [F.when(t.between(F.lit(FIRST_DAY).cast("date"), F.lit("2099-12-31").cast("date")), t) for t in tries]
    style = F.coalesce(*[F.when(t.isNotNull(), F.lit(f)) for t, f in zip(in_range, formats)])
    return F.coalesce(*in_range), style


def _other_day(day: Column, key: str) -> Column:
    """A keyed permutation of the days, as numbers from the first."""
    pair = permuted(F.floor(day / DAYS[1]), day % DAYS[1], (F.lit(DAYS[0]), F.lit(DAYS[1])), key, "date")
    return F.transform(F.array(pair), lambda p: p["a"] * DAYS[1] + p["b"])[0]


def _date(value: Column, key: str) -> Column:
    """Another date, written alike. A date is read as day-first only where its
    day can't be a month, so a day-first date is permuted until that holds again;
    otherwise it could meet the pseudonym of a month-first date."""
    day, style = _date_of(value)
    first = F.lit(FIRST_DAY).cast("date")
    date = lambda n: F.date_add(first, n.cast("int"))
    new = _other_day(F.datediff(day, first).cast("long"), key)
    day_first = F.aggregate(F.sequence(F.lit(1), F.lit(DATE_TURNS)), new, lambda n, _: F.when(
        F.dayofmonth(date(n)) > 12, n).otherwise(_other_day(n, key)))
    written = [F.when(style == f, F.date_format(date(day_first if f.startswith("d") else new), f))
               for f in ("yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy", "M/d/yyyy", "d/M/yyyy")]
    return F.coalesce(*written)


def _address_parts(value: Column) -> Column:
    return F.transform(F.split(value, r"\."), lambda p: p.cast("long"))


def _address(value: Column, key: str) -> Column:
    parts, half = _address_parts(value), F.lit(65536)
    pair = permuted(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], (half, half), key, "address")
    return F.transform(F.array(pair), lambda p: F.concat_ws(".", *[
        x.cast("string") for x in (F.floor(p["a"] / 256), p["a"] % 256, F.floor(p["b"] / 256), p["b"] % 256)]))[0]


def _mail(value: Column, key: str) -> Column:
    """Letters and digits of the mailbox are permuted; dots and the domain stay."""
    box, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    plain = F.lower(F.regexp_replace(box, "[^A-Za-z0-9]", ""))
    return F.concat(_in_format(box, "[A-Za-z0-9]", permuted_run(plain, 36, key, "mail")), F.lit("@"), domain)


def _secret(value: Column, key: str) -> Column:
    """The name before a secret stays; the secret's letters and digits are permuted."""
    name = F.when(value.startswith("AKIA"), F.lit("AKIA")).otherwise(
        F.regexp_extract(value, r"^(?i:(?:password|passwd|secret|token|api[_-]?key)[\"']?\s*[=:]\s*[\"']?)", 0))
    secret = F.substr(value, F.length(name) + 1)
    plain = F.lower(F.regexp_replace(secret, "[^A-Za-z0-9]", ""))
    new = F.when(plain.rlike("^[0-9a-f]*$"), permuted_run(plain, 16, key, "secret")).otherwise(
        permuted_run(plain, 36, key, "secret"))
    new = F.when(secret == F.upper(secret), F.upper(new)).otherwise(new)
    return F.concat(name, _in_format(secret, "[A-Za-z0-9]", new))


def _phone(value: Column, key: str) -> Column:
    """The country's prefix and the next digit, which may be a leading zero, stay."""
    kept = F.regexp_extract(value, r"^(?:\+\d{1,3}(?=[ .(-]))?\D*\d", 0)
    number = F.substr(value, F.length(kept) + 1)
    return F.concat(kept, _in_format(number, r"\d", permuted_run(_digits(number), 10, key, "phone")))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; a value that fails its check stays as it is."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (F.when(value.contains("@"), _mail(value, key))
            .when(whole(SECRET), _secret(value, key))
            .when(whole(ADDRESS), F.when(F.forall(_address_parts(value), lambda p: p <= 255), _address(value, key)).otherwise(value))
            .when(whole(DATE), F.coalesce(_date(value, key), value))
            .when(whole(SOCIAL), _in_format(value, r"\d", permuted_run(_digits(value), 10, key, "social")))
            .when(whole(CARD) & is_card(value), _card(value, key))
            .when(whole(ACCOUNT), _account(value, key))
            .when(whole(PHONES), _phone(value, key))
            .otherwise(value))


def with_pseudonyms(docs: DataFrame, key: str | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced and everything else as
    it was; null texts stay null. ``n_chars``, if there, still fits, as every
    pseudonym has the length of its value, up to addresses and dates, whose
    numbers may have fewer digits; it is counted anew for changed texts. Without
    ``key``, the session's is taken (``key_of``)."""
    key = key or key_of(docs.sparkSession)
    # The documents' own columns go along in one, so that they may have any names.
    text = F.col("row.text")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    # Only valid numbers are looked for, so that an invalid one never hides what is next to it.
    numbers = F.concat(F.coalesce(accounts_in(text), F.array()), F.coalesce(cards_in(text), F.array()))
    pattern = F.when(F.size("numbers") > 0, F.concat(
        F.lit(r"(?<![\d-])(?:"), F.array_join("numbers", "|"), F.lit(rf")(?![\d-])|{OTHERS}"))).otherwise(OTHERS)
    rows = rows.withColumn("numbers", numbers).withColumn("sought", pattern)
    sought = F.col("sought")
    between = F.split(text, sought, -1)
    found = F.transform(F.regexp_extract_all(text, F.concat(F.lit("("), sought, F.lit(")")), F.lit(1)), lambda v: pseudonym(v, key))
    woven = F.array_join(F.zip_with(between, found, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    rows = rows.select("row", F.when((F.size("numbers") > 0) | text.rlike(OTHERS), woven).otherwise(text).alias("text"))
    replaced = {"text": F.col("text"), "n_chars": F.when(F.col("row").getField("n_chars").isNotNull(), F.length("text").cast("long"))
                if "n_chars" in docs.columns else None}
    return rows.select(*[replaced.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def pseudonymised_documents(spark, source_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    return with_pseudonyms(read_source(spark, source_dir, "documents"))
