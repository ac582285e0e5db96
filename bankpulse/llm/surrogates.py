"""Personal data replaced by surrogates of the same kind.

E-mail addresses, phone and card numbers, social security numbers, IP addresses and names (after a
title, or after a common first name) are found by pattern. Each distinct entity gets one surrogate
from a keyed hash: digits for digits in the entity's own layout, card numbers with a valid check
digit, names of the same gender and script. First names and surnames are entities of their own, so
Mr John Smith, Mr. Smith and John Smith stay one person. The same entity has the same surrogate in
all documents. Surrogates that two entities share, or that exist as real entities, are drawn again,
from a larger space each time, so that any number of entities finds free ones.
Only DataFrame functions are used.
"""

from __future__ import annotations

from itertools import count
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankpulse.llm.frames import bind, boxed, others, read_table, stored, unboxed

TITLES = {"m": "Mr|Herr|Señor|Monsieur|Господин", "f": "Mrs|Ms|Frau|Señora|Madame|Госпожа"}
#: First names that mark a name without a title.
GIVEN_NAMES = {
    "m": "Alexander Andrew Antonio Carlos Charles Daniel David Francisco Frank George Hans Henry Jack Jacques James Jean John José Juan Karl Klaus "
    "Louis Luis Manuel Michael Michel Miguel Paul Pedro Peter Philippe Pierre Richard Robert Stefan Thomas William Wolfgang",
    "f": "Alice Ana Andrea Anna Barbara Carmen Catherine Charlotte Christine Elena Elizabeth Emily Françoise Isabel Isabelle Jane Jennifer Karin "
    "Laura Linda Lucy Maria Marie Mary Monika Nathalie Patricia Petra Sabine Sarah Sofia Sophie Susan Ursula",
}
_TITLE = rf"(?:{TITLES['m']}|{TITLES['f']})\.?"
_GIVEN = "|".join(" ".join(GIVEN_NAMES.values()).split())
#: A first name or surname, with hyphens and apostrophes inside, but without a possessive s.
_PART = r"\p{Lu}(?:(?:['’](?!s(?!\p{L}))|-)?\p{L})++"
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": r"(?<![\p{N}.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "card": r"(?<![\p{L}\p{N}])\d{4}([ -]?)\d{4}[ -]?\d{4}[ -]?\d{4}(?![\p{L}\p{N}])",
    "ssn": r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}-])",
    # With a country code, an area code in brackets, a leading zero or hyphens; other rows of numbers are no phone numbers.
    "phone": r"(?<![\p{L}\p{N}])(?:\+\d{1,3}[ -]?(?:\(\d{2,4}\)[ -]?|\d{2,4}[ -])?\d{3,4}[ -]?\d{3,4}|\(\d{2,4}\)[ -]?\d{3,4}[ -]?\d{3,4}"
    r"|0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4}|\d{3}-\d{3}-\d{4})(?!\d)",
    "name": rf"(?<!\p{{L}})(?=\p{{Lu}})(?:{_TITLE} {_PART}(?: {_PART})?|(?:{_GIVEN}) {_PART})",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: Kinds whose surrogate is a row of digits that fills the entity's own layout.
DIGITS = ("card", "ssn", "phone")
FIRST_NAMES = {
    ("m", "latin"): "Adam Bruno Carl David Emil Felix Hugo Jonas Leon Martin".split(),
    ("f", "latin"): "Alma Berta Clara Diana Emma Flora Hanna Julia Laura Maria".split(),
    ("m", "cyrillic"): "Антон Борис Виктор Глеб Денис Иван Кирилл Максим Олег Павел".split(),
    ("f", "cyrillic"): "Анна Вера Галина Дарья Елена Ирина Ксения Мария Нина Ольга".split(),
}
SYLLABLES = {"latin": "ba den fel gor hal ker lin mar nor ros sten tal ver wal zim".split(), "cyrillic": "ба вер гор дан зим кол лен мар нов пет ров сан тор фед шин".split()}
#: Draws that keep the length of numbers and IP addresses; each later one adds a digit or a group.
SAME_LENGTH_DRAWS = 20


def _kind(entity: Column) -> Column:
    out = F.lit("phone")
    for kind in ("name", "ssn", "card", "ip", "email"):
        out = F.when(entity.rlike(f"^(?:{PATTERNS[kind]})$"), F.lit(kind)).otherwise(out)
    return out


def _units(entity: Column, kind: Column) -> Column:
    """The parts of an entity that get a surrogate, each with its kind and what its spellings have in common.

    These are the first name and surname of a name, else the digits or the lower-case text.
    """
    unit = lambda kind, canonical: F.struct(kind.alias("kind"), canonical.alias("canonical"))
    parts = F.split(F.regexp_replace(entity, f"^{_TITLE} ", ""), " ")
    female = entity.rlike(rf"^(?:(?:{TITLES['f']})\.? |(?:{'|'.join(GIVEN_NAMES['f'].split())}) )")
    surname = unit(F.lit("surname"), F.lower(F.element_at(parts, -1)))
    given = unit(F.when(female, F.lit("given_f")).otherwise(F.lit("given_m")), F.lower(parts[0]))
    other = F.when(kind.isin(*DIGITS), F.regexp_replace(entity, r"\D", "")).otherwise(F.lower(entity))
    return F.when(kind != "name", F.array(unit(kind, other))).when(F.size(parts) > 1, F.array(given, surname)).otherwise(F.array(surname))


def _number(digest: Column, place: int | Column, below: int) -> Column:
    """A number below a bound from four characters of a hexadecimal digest."""
    start = place * 4 + 1 if isinstance(place, Column) else F.lit(place * 4 + 1)
    return (F.conv(digest.substr(start, F.lit(4)), 16, 10).cast("int") % below).cast("int")


def _pick(values: list[str], number: Column) -> Column:
    return F.get(F.array(*map(F.lit, values)), number)


def _check_digit(digits: Column) -> Column:
    """The digit that makes fifteen digits a valid card number."""
    doubled = lambda d: F.when(d > 4, d * 2 - 9).otherwise(d * 2)
    parts = F.transform(F.split(digits, ""), lambda c, i: F.when(i % 2 == 0, doubled(c.cast("int"))).otherwise(c.cast("int")))
    return ((10 - F.aggregate(parts, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10) % 10).cast("string")


def _draw(kind: Column, canonical: Column, key: str, draw: int) -> Column:
    """The surrogate of an entity in a given draw; later draws have longer names and mail domains, at last also longer numbers."""
    longer = max(0, draw + 1 - SAME_LENGTH_DRAWS)

    def made(digest: Column) -> Column:
        digit = lambda k: _number(digest, k % 32, 10).cast("string")
        places = F.sequence(F.lit(1), F.greatest(F.length(canonical) - 1, F.lit(1)))
        digits = F.concat(canonical.substr(1, 1), F.array_join(F.transform(places, digit), ""))
        card = digits.substr(1, 15)
        more = [digit(30 - k) for k in range(draw)]
        local = F.split_part(canonical, F.lit("@"), F.lit(1))
        letters = F.transform(
            F.split(local, ""),
            lambda c, i: F.when(c.rlike(r"\d"), _number(digest, i % 32, 10).cast("string"))
            .when(c.rlike(r"\p{L}"), F.char(_number(digest, i % 32, 26) + 97))
            .otherwise(c),
        )
        email = F.concat(F.array_join(letters, ""), F.lit("@mail"), _number(digest, 31, 1000).cast("string"), *more, F.lit(".example.org"))
        ip = F.concat_ws(".", *[(_number(digest, k, 254) + 1).cast("string") for k in range(4)], *more[:longer])
        name = F.lit(None).cast("string")
        for script, syllables in SYLLABLES.items():
            fits = canonical.rlike(r"\p{IsCyrillic}$") == F.lit(script == "cyrillic")
            ending = lambda n, syllables=syllables: [_pick(syllables, _number(digest, k % 32, len(syllables))) for k in range(1, n + 1)]
            name = F.when(fits & (kind == "surname"), F.initcap(F.concat(*ending(4 + draw)))).otherwise(name)
            for gender in TITLES:
                first = F.concat(_pick(FIRST_NAMES[gender, script], _number(digest, 0, 10)), *ending(2 * draw))
                name = F.when(fits & (kind == f"given_{gender}"), first).otherwise(name)
        return (
            F.when(kind == "email", email).when(kind == "ip", ip).when(kind.isin("surname", "given_m", "given_f"), name)
            .when(kind == "card", F.concat(card, _check_digit(card), *more[:longer])).otherwise(F.concat(digits, *more[:longer]))
        )

    return bind(F.sha2(F.concat_ws("|", F.lit(key), F.lit(str(draw)), kind, canonical), 512), made)


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """kind, canonical and surrogate for every distinct entity, one to one within a kind."""
    known = stored(entities.select("kind", "canonical").distinct())
    real = known.select("kind", F.col("canonical").alias("used"))
    waiting, done = known, None
    for draw in count():
        first = F.row_number().over(Window.partitionBy("kind", "used").orderBy("canonical")) == 1
        drawn = waiting.withColumn("surrogate", _draw(F.col("kind"), F.col("canonical"), key, draw)).withColumn("used", F.lower("surrogate")).withColumn("first", first)
        taken = real if done is None else real.unionByName(done.select("kind", F.lower("surrogate").alias("used")))
        free = drawn.join(taken.withColumn("taken", F.lit(True)).distinct(), ["kind", "used"], "left")
        free = stored(free.withColumn("free", F.col("first") & F.col("taken").isNull()).select("kind", "canonical", "surrogate", "free"))
        new = free.where("free").drop("free")
        done = new if done is None else done.unionByName(new)
        waiting = free.where("NOT free").select("kind", "canonical")
        if waiting.isEmpty():
            return done


def _fill(entity: Column, kind: Column, surrogates: Column) -> Column:
    """The surrogates of an entity's units in its layout; digits that the layout has no place for follow at the end."""
    surrogate = surrogates[0]
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))
    step = lambda acc, c: F.when(c.rlike(r"\d"), F.struct(F.concat(acc["out"], surrogate.substr(acc["next"], F.lit(1))).alias("out"), (acc["next"] + 1).alias("next"))).otherwise(
        F.struct(F.concat(acc["out"], c).alias("out"), acc["next"].alias("next"))
    )
    digits = F.aggregate(F.split(entity, ""), start, step, lambda acc: F.concat(acc["out"], F.substring(surrogate, acc["next"], F.length(surrogate))))
    named = F.concat(F.regexp_extract(entity, f"^(?:{_TITLE} )?", 0), F.array_join(surrogates, " "))
    return F.when(kind.isin(*DIGITS), digits).when(kind == "name", named).otherwise(surrogate)


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """The documents with surrogates in `text` and n_replaced, the number of entities replaced.

    `docs` needs text; other columns stay, but for one called n_replaced. NULL and empty texts stay
    as they are. The same key gives the same surrogates again, as long as no new entity collides.
    """
    rest = boxed(docs, "text")
    # Most texts have none of these characters and names, which is quick to see.
    hint = F.col("text").rlike("[0-9@]")
    for title in "|".join(TITLES.values()).split("|"):
        hint = hint | F.col("text").contains(title)
    has = F.coalesce((hint | F.col("text").rlike(PATTERNS["name"])) & F.col("text").rlike(ANY), F.lit(False))
    hit = rest.where(has).withColumn("digest", F.sha2("text", 256)).withColumn("found", F.regexp_extract_all("text", F.lit(ANY), 0))
    found = hit.select("digest", F.explode("found").alias("entity")).distinct().withColumn("of", _kind(F.col("entity")))
    units = stored(found.select("digest", "entity", "of", F.posexplode(_units(F.col("entity"), F.col("of")))).select("digest", "entity", "of", "pos", "col.*"))
    filled = units.join(surrogate_table(units, key), ["kind", "canonical"]).groupBy("digest", "entity", "of").agg(F.array_sort(F.collect_list(F.struct("pos", "surrogate"))).alias("parts"))
    filled = filled.select("digest", "entity", _fill(F.col("entity"), F.col("of"), F.col("parts.surrogate")).alias("filled"))
    edits = filled.groupBy("digest").agg(F.map_from_entries(F.collect_list(F.struct("entity", "filled"))).alias("edits"))
    gaps = F.split("text", ANY, -1)
    whole = bind(
        F.transform(F.col("found"), lambda e: F.element_at("edits", e)),
        lambda new: F.array_join(F.transform(gaps, lambda gap, i: F.concat(gap, F.coalesce(F.get(new, i), F.lit("")))), ""),
    )
    changed = hit.join(edits, "digest").select("row", whole.alias("text"), F.size("found").cast("long").alias("n_replaced"))
    both = rest.where(~has).withColumn("n_replaced", F.lit(0).cast("long")).unionByName(changed)
    return unboxed(both, "text", "n_replaced").select(*others(docs, ["n_replaced"]), "n_replaced")


def replace_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates for personal data, keyed by the setting spark.bankpulse.surrogateKey.

    Without the setting, each run draws a key of its own, so that nobody can recompute the surrogates.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_entities(docs, spark.conf.get("spark.bankpulse.surrogateKey", None) or token_hex(32))
