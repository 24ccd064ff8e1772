"""Personal data and secrets replaced by keyed surrogates of the same type, in SQL functions alone.

A surrogate depends only on the key and on what it stands for, so every mention in every document
changes alike (coreference).  What counts is the name part or the number, not how it is written: "Olivia"
alone is the Olivia of "Olivia Brown", and a phone number keeps one surrogate in all its formats.

* A given name becomes another of the name table with its gender and script.  The names of each kind are
  put in a keyed circle and each moves on to the next, so no two become one.
* In everything else each character becomes another of its own kind: digits stay digits, letters keep script
  and case, separators stay.  Card numbers keep a valid check digit, addresses of machines stay in range.

Of these, two may draw one surrogate, and a surrogate may be someone's real data.  So the distinct ones
of all documents are checked in grouped aggregates, and the few that clash draw again until none do
(distinctness).  Words and mail addresses then grow by a letter or more, so there is always a free one.

Persons are found by their given name, which the name table must hold; all capitalised words that
follow it, after a blank or a hyphen, count as family names.  Not found are given names that the
table lacks, those in capitals only or in scripts without capitals, family names alone or before
the given name, and what follows an initial or a small word (``de``, ``van``).
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forum_warehouse.llm.given_names import COMMON_NAMES, common_names
from forum_warehouse.operators.relational import broadcast_if_small
from forum_warehouse.session import IterationStore

# Names that a name table may hold: every text is compared with all of them.
MOST_NAMES = 50_000
# Draws after which a kind of number counts as used up.
MOST_DRAWS = 200
_ALPHABETS = [
    "0123456789",
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "абвгдежзиклмнопрстуфхцчшэюя",
    "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
]

_IP = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
# Blanks and quotes may stand around the sign.  The first two conditions only spare other words the last, slow one.
_ASSIGNED = (
    r"(?<=[=\s\"'])(?<![^\s=]\s[\"']?)(?<==\s{0,99}[\"']?)"
    r"(?<=(?i:password|passwd|pwd|secret|token|api_key|apikey|key)[\"']?\s{0,99}=\s{0,99}[\"']?)"
    r"(?:(?<=\")[^\"]{6,}(?=\")|(?<=')[^']{6,}(?=')|[^\s\"'&,;]{6,})"
)
_TOKEN = "[0-9A-Fa-f]{32,64}"
_DATA = "|".join(
    [
        r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\.?\d)",  # phone, international
        r"(?<![\d(])(?:\(\d{3}\) ?|\d{3}[-.])\d{3}[-.]\d{4}(?!\d)",  # phone, national
        _IP,
        r"(?<![\d.-])\d(?:[ -]?\d){12,18}(?![\d-])",  # card number
        r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",  # social security number
        r"(?<![^\s\"'<>()\[\],;:=|])[^\s\"'<>()\[\],;:=|@]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",  # e-mail
        r"AKIA[0-9A-Z]{16}(?![0-9A-Za-z])",  # access key
        rf"(?<![0-9A-Za-z]){_TOKEN}(?![0-9A-Za-z])",
        _ASSIGNED,
    ]
)
_GIVEN = r"\p{Lu}[\p{L}\p{M}]++"
_FAMILY = r"(?:[ -]\p{Lu}['’]?[\p{L}\p{M}]++)*+"
# Every kind but persons has one of these characters, so most lines need no closer look.
_HINT = "[0-9@=]"
# Country codes, key prefixes and a card's first digit say what an entity is, not whose.
_START = rf"^(?:\+\d{{1,3}}(?=[ (.-])|AKIA|\d(?=(?:[ -]?\d){{12,18}}$))"


_WORD = r"[^ -]+"
# Numbers are the same in every format, but machine addresses and tokens are no such numbers.
_NUMBER = r"^(?!\d+\.\d+\.\d+\.\d+$)[+(]?\d[\d ().-]*$"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _identity(entity: Column) -> Column:
    """What an entity stands for, however it is written: its start and digits, or its letters in lower case."""
    start = F.regexp_extract(entity, _START, 0)
    number = F.concat_ws(" ", F.nullif(start, F.lit("")), _digits(entity.substr(F.length(start) + 1, F.length(entity))))
    return F.when(entity.rlike(_NUMBER) & entity.startswith("+"), number).when(entity.rlike(_NUMBER), _digits(entity)).otherwise(F.lower(entity))


def _draws(identity: Column, attempt: Column, key: str) -> Column:
    """64 numbers from 0 to 255 that depend on the key, the identity and the attempt."""
    digest = F.sha2(F.concat_ws("\x00", F.lit(key), identity, attempt.cast("string"), F.lit(key)), 512)
    pairs = F.regexp_extract_all(digest, F.lit("(..)"), F.lit(1))
    return F.transform(pairs, lambda pair: F.conv(pair, 16, 10).cast("int"))


def _redrawn(text: Column, draws: Column, is_hex: Column, is_number: Column) -> Column:
    """Every letter and digit replaced by one of its own alphabet; other characters stay.

    Letters outside the alphabets become Latin ones.  In numbers only the digits count as places, so
    separators do not shift the draws.
    """

    def draw_at(place: Column) -> Column:
        # A second pass over the 64 draws shifts them, so long entities do not repeat.
        return F.get(draws, place % 64) + F.floor(place / 64).cast("int") * F.get(draws, (place + 7) % 64)

    def other(char: Column, draw: Column) -> Column:
        found = F.when(F.lit(False), char)
        for letters in ("abcdef", "ABCDEF"):
            found = found.when(is_hex & F.lit(letters).contains(char), F.substring(F.lit(letters), draw % 6 + 1, F.lit(1)))
        for alphabet in _ALPHABETS:
            pick = F.substring(F.lit(alphabet), draw % len(alphabet) + 1, F.lit(1))
            found = found.when(F.lit(alphabet).contains(char), pick)
        latin = F.substring(F.lit(_ALPHABETS[1]), draw % 26 + 1, F.lit(1))
        found = found.when(char.rlike(r"\p{Lu}"), F.upper(latin)).when(char.rlike(r"\p{L}"), latin)
        return found.otherwise(char)

    def place(whole: Column, i: Column) -> Column:
        return F.when(is_number, F.length(_digits(F.substring(whole, F.lit(1), i)))).otherwise(i)

    def redrawn(whole: Column) -> Column:
        characters = F.filter(F.split(whole, ""), lambda char: char != "")
        return F.array_join(F.transform(characters, lambda char, i: _let(draw_at(place(whole, i)), lambda draw: other(char, draw))), "")

    return _let(text, redrawn)


def _with_check_digit(number: Column) -> Column:
    """The card number with its last digit set so that the Luhn sum is a multiple of ten."""
    digits = F.reverse(F.split(_digits(number), ""))

    def weighed(digit: Column, i: Column) -> Column:
        value = digit.cast("int")
        double = F.when(value > 4, value * 2 - 9).otherwise(value * 2)
        return F.when(i == 0, 0).when(i % 2 == 1, double).otherwise(value)

    total = F.aggregate(F.transform(digits, weighed), F.lit(0), lambda a, b: a + b)
    return F.concat(number.substr(F.lit(1), F.length(number) - 1), F.pmod(-total, F.lit(10)).cast("string"))


def surrogate(entity: Column, attempt: Column, key: str) -> Column:
    """The replacement of a name part, number, address or secret."""
    return _let(attempt, lambda own: _let(_draws(_identity(entity), own, key), lambda draws: _replacement(entity, own, draws)))


def _replacement(entity: Column, attempt: Column, draws: Column) -> Column:
    start = F.regexp_extract(entity, _START, 0)
    # From the third draw on, words grow after their first letter, in their own script.
    second = F.lower(F.substring(entity, 2, 1))
    letter = F.when(F.lit("".join(_ALPHABETS[1::2])).contains(second) & (second != ""), second).otherwise("a")
    grown = F.concat(F.substring(entity, 1, 1), F.repeat(letter, F.greatest(attempt - 1, F.lit(0))), entity.substr(F.lit(2), F.length(entity)))

    def drawn(is_number: Column) -> Column:
        is_token = entity.rlike(f"^(?:{_TOKEN}|AKIA[0-9A-Z]{{16}})$")
        whole = F.when(is_number | is_token, entity.substr(F.length(start) + 1, F.length(entity))).otherwise(grown)
        return _let(entity.rlike(f"^{_TOKEN}$"), lambda is_hex: _redrawn(whole, draws, is_hex, is_number))

    address = F.concat_ws(".", *[(F.get(draws, F.lit(i)) % 254 + 1).cast("string") for i in range(4)])
    whole = F.concat(start, _let(entity.rlike(_NUMBER), drawn))
    return (
        F.when(entity.rlike(rf"^(?:{_IP})$"), address)
        .when(entity.rlike(r"^\d(?:[ -]?\d){12,18}$"), _let(whole, _with_check_digit))
        .otherwise(whole)
    )


def _given_names(names: DataFrame, key: str) -> Column:
    """The name table as a constant map from each name to the one it becomes."""
    kinds = {" ".join(kind): own.split() for kind, own in COMMON_NAMES.items()}
    first = F.regexp_extract("name", f"^{_GIVEN}", 0).alias("name")
    table = names.select(first, F.concat_ws(" ", "gender", "script").alias("kind")).where(F.col("name") != "")
    table = table.groupBy("name").agg(F.min("kind").alias("kind")).limit(MOST_NAMES + 1).collect()
    if len(table) > MOST_NAMES:
        raise ValueError(f"the name table has more than {MOST_NAMES} names")
    known = {row.name: row.kind for row in table}
    if unknown := set(known.values()) - set(kinds):
        raise ValueError(f"no surrogates for names like {', '.join(sorted(unknown))}; known are: {', '.join(kinds)}")
    # Common names fill up the circles, so that a table of one name has another to become.
    spare = {name: kind for kind, own in kinds.items() for name in own if name not in known}
    circle = names.sparkSession.createDataFrame([*known.items(), *spare.items()], "name string, kind string")
    circle = circle.orderBy("kind", F.sha2(F.concat_ws("\x00", F.lit(key), "name"), 256)).collect()
    places = {kind: [row.name for row in circle if row.kind == kind] for kind in kinds}
    after = {name: own[(i + 1) % len(own)] for own in places.values() for i, name in enumerate(own)}
    return F.from_json(F.lit(json.dumps({name: after[name] for name in known})), "map<string, string>")


def _names_within(text: Column, given: Column) -> Column:
    """The given names among the words of a text, with what they become; an empty map if there are none."""
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(rf"(?<!\p{{L}}){_GIVEN}"), F.lit(0))
    found = F.array_intersect(F.map_keys(given), words)
    return F.map_from_entries(F.transform(found, lambda name: F.struct(name, F.try_element_at(given, name))))


def _pattern(names: Column) -> Column:
    """What to look for in a text: persons only by the given names that it holds."""
    people = F.concat(F.lit(rf"{_DATA}|(?<!\p{{L}})(?:"), F.array_join(F.map_keys(names), "|"), F.lit(rf")(?![\p{{L}}\p{{M}}]){_FAMILY}"))
    return F.when(F.size(names) > 0, people).otherwise(_DATA)


def _is_person(entity: Column, names: Column) -> Column:
    return entity.rlike(f"^{_GIVEN}{_FAMILY}$") & F.map_contains_key(names, F.regexp_extract(entity, f"^{_GIVEN}", 0))


def _found_by_line(text: Column, names: Column) -> Column:
    """The entities of each line of a text; null if there can be none."""
    lines = F.split(text, "\n", -1)

    def in_line(line: Column) -> Column:
        extracted = F.regexp_extract_all(line, F.lit(_DATA), F.lit(0))
        return F.when(line.rlike(_HINT), extracted).otherwise(F.array().cast("array<string>"))

    people = F.transform(lines, lambda line: F.regexp_extract_all(line, _pattern(names), F.lit(0)))
    return F.when(F.size(names) > 0, people).when(text.rlike(_HINT), F.transform(lines, in_line))


def _drawn_parts(text: Column, names: Column) -> Column:
    """What a text holds that needs a drawn surrogate: all entities, of persons the parts the name table lacks."""

    def parts(entity: Column) -> Column:
        words = F.filter(F.regexp_extract_all(entity, F.lit(_WORD), F.lit(0)), lambda word: ~F.map_contains_key(names, word))
        return F.when(_is_person(entity, names), words).otherwise(F.array(entity))

    return F.flatten(F.transform(F.flatten(_found_by_line(text, names)), parts))


def _redraws(store: IterationStore, identities: DataFrame, key: str) -> DataFrame:
    """(identity, attempt) of the identities whose first surrogate clashes, at their first free attempt."""
    drawn = identities.withColumn("attempt", F.lit(0))
    new = F.lower(surrogate(F.col("identity"), F.col("attempt"), key)).alias("new")
    for _ in range(MOST_DRAWS):
        drawn = store.pin(drawn.select("identity", "attempt", new))
        # Of the identities that draw one surrogate the first keeps it, unless it is real data.
        claims = drawn.select(F.col("new").alias("name"), "identity", F.lit(False).alias("real")).union(
            drawn.select(F.col("identity").alias("name"), F.lit(None).cast("string"), F.lit(True))
        )
        owners = claims.groupBy("name").agg(F.min("identity").alias("owner"), F.count("identity").alias("n"), F.max("real").alias("real"))
        clashing = store.pin(owners.where((F.col("n") > 1) | (F.col("real") & (F.col("n") > 0))))
        if not clashing.take(1):
            return drawn.where(F.col("attempt") > 0).select("identity", "attempt")
        again = F.col("real") | (F.col("identity") != F.col("owner"))
        drawn = drawn.join(clashing, F.col("new") == F.col("name"), "left").select(
            "identity", (F.col("attempt") + F.coalesce(again, F.lit(False)).cast("int")).alias("attempt")
        )
    some = ", ".join(row.owner for row in clashing.limit(3).collect())
    raise RuntimeError(f"no free surrogates are left for numbers like {some}")


def with_surrogates(
    docs: DataFrame, key: str, text: str = "text", count: str | None = None, names: DataFrame | None = None
) -> DataFrame:
    """The documents with personal data in ``text`` replaced; other columns and rows are unchanged.

    ``count`` names a column to add with the number of replacements; it takes the place of one already called
    so.  ``key`` decides the surrogates: keep it secret, and the same for corpora that must agree.  ``names`` is the
    table of given names by which persons are found (``name``, ``gender``, ``script``; 50,000 at most), by default
    some hundred common ones; of a double name the first part counts.  Null texts stay null
    (with no replacements), as do texts without personal data.  Equal texts become equal texts, so
    repeated rows stay so.  An empty table gives an empty one.
    """
    spark = docs.sparkSession
    store = IterationStore(spark, "surrogates")
    given = _given_names(common_names(spark) if names is None else names, key)
    # The whole row is one value, so its columns cannot meet those used here.
    source = docs.select(F.struct("*").alias("row"), F.col(text).alias("text")).withColumn("names", _names_within(F.col("text"), given))
    parts = source.select("text", F.explode(_drawn_parts(F.col("text"), F.col("names"))).alias("part"))
    identity = _identity(F.col("part")).alias("identity")
    redraws = store.pin(_redraws(store, store.pin(parts.select(identity).distinct()), key))
    attempts = None
    if redraws.take(1):
        source = source.withColumn("hash", F.xxhash64("text"))
        clashes = parts.select(F.xxhash64("text").alias("hash"), identity).join(broadcast_if_small(redraws), "identity").groupBy("hash")
        clashes = clashes.agg(F.map_from_entries(F.collect_set(F.struct("identity", "attempt"))).alias("attempts"))
        source = source.join(broadcast_if_small(clashes.checkpoint(eager=True)), "hash", "left")
        attempts = F.col("attempts")
    store.close()

    def drawn(part: Column) -> Column:
        attempt = F.lit(0) if attempts is None else F.coalesce(F.try_element_at(attempts, _identity(part)), F.lit(0))
        return surrogate(part, attempt, key)

    def replaced(entity: Column) -> Column:
        words = F.transform(F.regexp_extract_all(entity, F.lit(_WORD), F.lit(0)), lambda word: F.coalesce(F.try_element_at("names", word), drawn(word)))
        between = F.regexp_extract_all(entity, F.lit("[ -]"), F.lit(0))
        person = F.array_join(F.zip_with(words, between, lambda word, sign: F.concat(word, F.coalesce(sign, F.lit("")))), "")
        return F.when(_is_person(entity, F.col("names")), person).otherwise(drawn(entity))

    def changed(line: Column, found: Column) -> Column:
        pieces = F.zip_with(
            F.split(line, _pattern(F.col("names")), -1), F.transform(found, replaced), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))
        )
        return F.when(F.size(found) > 0, F.array_join(pieces, "")).otherwise(line)

    source = source.withColumn("found", _found_by_line(F.col("text"), F.col("names")))
    number = F.coalesce(F.aggregate("found", F.lit(0), lambda n, line: n + F.size(line)), F.lit(0))
    source = source.withColumn("number", number)
    lines = F.zip_with(F.split("text", "\n", -1), "found", changed)
    new = F.when(F.col("number") > 0, F.array_join(lines, "\n")).otherwise(F.col("text"))
    # A name in the other case is the same column unless the session tells them apart.
    own = str if spark.conf.get("spark.sql.caseSensitive") == "true" else str.lower
    columns = [
        new.alias(name) if own(name) == own(text) else F.col("row")[name].alias(name) for name in docs.columns if not count or own(name) != own(count)
    ]
    return source.select(*columns, *([F.col("number").alias(count)] if count else []))
