"""Customer numbers that belong to one person, although the details were typed differently.

Numbers that agree in some rare combination of details are compared, detail by detail, on a few
levels (equal, similar, different, unknown). How much each level says is learned from pairs whose tax numbers
tell the truth. Every combination of levels is then judged once, however many pairs show it.
"""

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.operators.groups import connected_groups
from bankpulse.sources.inputs import table_path

#: Details that are compared, as normalised by `details`.
COMPARED = ("first", "last", "birth", "street", "town", "phone", "email")
#: Combinations of details on which two numbers must agree to be compared.
KEYS = (("email",), ("phone",), ("birthday", "last"), ("birthday", "first"), ("first", "last", "town"), ("street", "last"), ("street", "first"))
#: A combination shared by more numbers than this says little; such numbers must agree in one more detail.
MOST_SHARING = 100
LEVELS = 5


def read_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal details by customer number (``customer_register``)."""
    return spark.read.parquet(table_path(data_dir, "customer_register"))


def details(register: DataFrame) -> DataFrame:
    """Comparable details: letter case, blanks and slashes in phone numbers, and kinds of street don't count.

    Only odd tax numbers are used; the even ones are kept out, to measure the result with.
    """
    known = lambda text: F.when(text != "", text)
    name = lambda column: known(F.trim(F.translate(F.lower(column), "?", "")))
    street = F.lower("street")
    day, month = F.dayofmonth("birth_date"), F.month("birth_date")
    return register.select(
        F.col("CustomerId").alias("id"),
        name("first_name").alias("first"),
        name("surname").alias("last"),
        F.col("birth_date").alias("birth"),
        # The same for a date whose day and month were swapped.
        (F.year("birth_date") * 10_000 + F.least(day, month) * 100 + F.greatest(day, month)).alias("birthday"),
        known(F.concat(F.regexp_extract(street, r"^\s*(\S+)", 1), F.regexp_extract(street, r"( \d+)\s*$", 1))).alias("street"),
        name("town").alias("town"),
        known(F.regexp_replace(F.regexp_replace("phone", r"[\s/]", ""), "^0+", "")).alias("phone"),
        known(F.trim(F.lower("email"))).alias("email"),
        F.when(F.col("tax_id") % 2 != 0, F.col("tax_id")).alias("tax"),
    )


def _similar(a: Column, b: Column) -> Column:
    return F.levenshtein(a, b, 2) >= 0


def _levels(a: str, b: str) -> dict:
    """Per compared detail its level: 0 unknown, 1 different, then ever more alike."""
    out = {}
    for name in COMPARED:
        x, y = F.col(f"{a}.{name}"), F.col(f"{b}.{name}")
        level = F.when(x.isNull() | y.isNull(), 0).when(x == y, 4)
        if name == "first":
            short = lambda s: F.rtrim(s, F.lit("."))
            level = level.when(x.startswith(short(y)) | y.startswith(short(x)), 3).when(_similar(x, y), 2)
        elif name == "last":
            level = level.when(_similar(x, y), 3)
        elif name == "birth":
            level = level.when(F.col(f"{a}.birthday") == F.col(f"{b}.birthday"), 3).when(F.levenshtein(x.cast("string"), y.cast("string"), 1) >= 0, 2)
        elif name == "email":
            plain = lambda s: F.regexp_replace(F.substring_index(s, "@", 1), r"\d", "")
            level = level.when(plain(x) == plain(y), 3).when(_similar(plain(x), plain(y)), 2)
        out[name] = level.otherwise(1)
    return out


def compared_pairs(people: DataFrame) -> DataFrame:
    """Pairs a < b that agree in a combination of KEYS, with the level of each detail and `same`: whether their tax numbers agree (NULL if unknown)."""
    record = F.struct(*people.columns).alias("r")
    key = lambda number, names: F.when(reduce(Column.__and__, [F.col(n).isNotNull() for n in names]), F.xxhash64(F.lit(number), *names))
    keyed = people.select(record, F.explode(F.array_compact(F.array(*[key(i, names) for i, names in enumerate(KEYS)]))).alias("key"))
    sizes = lambda rows: rows.groupBy("key").count().where("count > 1")
    counted = keyed.join(sizes(keyed), "key")
    few = F.col("count") <= MOST_SHARING
    more = F.array_compact(F.array(*[F.when(F.col(f"r.{n}").isNotNull(), F.xxhash64("key", F.lit(n), f"r.{n}")) for n in COMPARED]))
    finer = counted.where(~few).select("r", F.explode(more).alias("key"))
    finer = finer.join(sizes(finer).where(few), "key")
    blocks = counted.where(few).unionByName(finer).select("key", "r")
    pairs = blocks.select("key", F.col("r").alias("x")).join(blocks.select("key", F.col("r").alias("y")), "key").where("x.id < y.id")
    same = (F.col("x.tax") == F.col("y.tax")).alias("same")
    return pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"), same, *[v.alias(n) for n, v in _levels("x", "y").items()]).dropDuplicates(["a", "b"])


def judged_patterns(pairs: DataFrame) -> DataFrame:
    """Every combination of levels with `chance`, the learned probability that such a pair is one person.

    Without known pairs of both kinds there is nothing to learn from, and the chance is 0.
    """
    patterns = pairs.groupBy(*COMPARED).agg(F.count_if("same").alias("yes"), F.count_if(~F.col("same")).alias("no")).checkpoint()
    totals = patterns.agg(F.sum("yes"), F.sum("no")).first()
    if not (totals[0] and totals[1]):
        return patterns.select(*COMPARED, F.lit(0.0).alias("chance"))
    encoded = [f"{n}_levels" for n in COMPARED]
    # The row of highest levels tells the encoder how many there are.
    top = patterns.sparkSession.createDataFrame([[LEVELS - 1] * len(COMPARED)], ", ".join(f"{n} int" for n in COMPARED))
    encoder = OneHotEncoder(inputCols=list(COMPARED), outputCols=encoded, dropLast=False).fit(top)
    features = VectorAssembler(inputCols=encoded, outputCol="features").transform(encoder.transform(patterns))
    known = features.select("features", F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("yes").alias("weight")), F.struct(F.lit(0.0).alias("label"), F.col("no").alias("weight")))).alias("k"))
    known = known.select("features", "k.label", F.col("k.weight").cast("double").alias("weight")).where("weight > 0")
    model = LogisticRegression(weightCol="weight", regParam=1e-4, standardization=False).fit(known)
    return model.transform(features).select(*COMPARED, vector_to_array("probability")[1].alias("chance"))


def same_person(register: DataFrame, least_chance: float = 0.5) -> DataFrame:
    """CustomerId and person_id, the smallest customer number of the same person."""
    people = details(register)
    pairs = compared_pairs(people).checkpoint()
    alike = judged_patterns(pairs).where(F.col("chance") >= least_chance)
    # At most LEVELS ** len(COMPARED) short rows. Known different tax numbers are different people.
    links = pairs.where("same IS NULL").join(F.broadcast(alike), list(COMPARED)).select("a", "b")
    taxed = people.where("tax IS NOT NULL").select("tax", "id")
    by_tax = taxed.join(taxed.groupBy("tax").agg(F.min("id").alias("a")), "tax").select("a", F.col("id").alias("b"))
    groups = connected_groups(links.unionByName(by_tax))
    return register.select("CustomerId").join(groups, F.col("CustomerId") == F.col("member"), "left").select("CustomerId", F.coalesce("group", "CustomerId").alias("person_id"))
