"""Find benchmark questions in documents, re-parameterised ones included.

Numbers, units and names become typed placeholders, so a question and its copy
with other values have the same template.  Windows of five template words are
hashed and joined with the benchmark's windows; a document that holds at least
80 % of an item's windows is a candidate.  The values behind the placeholders
must then correspond: within one occurrence, equal values in the item stand
for equal values in the document.

Names are told by their capital letter, which a copy may have lost or gained.
So every text is read in two forms, with names as placeholders and with names
as ordinary words, and either form may show the item.  A copy that has both
other names and other letter case is not found.

An item of fewer than five words could stand in any text.  It is one window as a
whole, and only a document that has the same words and values, and no others,
matches it.

Everything is column expressions and joins.  A null or empty text has no
windows.  Rows without an id are never reported.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import read, stored

WORDS = 5
CONTAINED = 0.8
CONSISTENT = 0.8
BROADCAST_WINDOWS = 1_000_000  # 24 bytes each; a larger benchmark is joined by shuffling
UNITS = (
    "mm cm m km g kg mg l ml s ms min h kb mb gb inch inches foot feet yard yards mile miles ounce ounces pound pounds "
    "second seconds minute minutes hour hours day days week weeks month months year years meter meters metre metres "
    "kilometer kilometers kilogram kilograms gram grams liter liters litre litres dollar dollars euro euros cent cents percent"
).split()
NAME_MARK = "\u0001"
NUMBER_MARK = "\u0002"
IN_NUMBER = r"(?:\.(?=\p{N})|,(?=\p{N}{3}(?!\p{N})))(?<=\p{N}.)"  # in 12.50 and 1,250, but not in the list 3,4
NAMED, PLAIN = 0, 1  # forms of a text: names as placeholders, or as ordinary words


def words(text: Column, names: bool) -> Column:
    """Lower-cased words; with ``names``, a capitalised word inside a sentence carries a mark in front.

    A number with its decimal point and thousands separators is one word, and
    so are names that follow each other.
    """
    for mark in (NAME_MARK, NUMBER_MARK):
        text = F.replace(text, F.lit(mark), F.lit(" "))
    text = F.regexp_replace(text, IN_NUMBER, NUMBER_MARK)
    if names:
        text = F.regexp_replace(text, r"(?<=[\p{Ll},;])[\s\p{Z}]+(?=\p{Lu}\p{Ll})", f" {NAME_MARK}")
        text = F.regexp_replace(text, rf"({NAME_MARK}[\p{{L}}\p{{N}}]+),? (?={NAME_MARK})", "$1")
    return F.array_remove(F.split(F.lower(text), rf"[^\p{{L}}\p{{N}}{NAME_MARK}{NUMBER_MARK}]+"), "")


def forms(df: DataFrame, key: str, value: Callable[[Column], Column]) -> DataFrame:
    """``(key, form, words)`` of every text, once with names marked and once without, each word replaced by its ``value``."""
    read_as = [F.struct(F.lit(form).alias("form"), F.transform(words(F.col("text"), form == NAMED), value).alias("words")) for form in (NAMED, PLAIN)]
    return df.where(F.col(key).isNotNull() & F.col("text").isNotNull()).select(key, F.inline(F.array(*read_as)))


def is_slot(word: Column) -> Column:
    return word.between("0", "9\uffff") | word.startswith(NAME_MARK) | word.isin(UNITS)


def template_hash(word: Column) -> Column:
    """Hash of a word, or of its placeholder."""
    kind = F.when(word.between("0", "9\uffff"), F.lit(1)).when(word.startswith(NAME_MARK), F.lit(2)).when(word.isin(UNITS), F.lit(3))
    return F.coalesce(kind.cast("long"), F.xxhash64(word))


def windows(form: Column, hashes: Column) -> Column:
    """Hash of every run of ``WORDS`` template words, or of all words where there are fewer; the forms share none."""
    at = F.when(F.size(hashes) > 0, F.sequence(F.lit(0), F.greatest(F.size(hashes) - WORDS, F.lit(0)))).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.xxhash64(form, *[F.get(hashes, i + k) for k in range(WORDS)]))


def template_windows(df: DataFrame, key: str) -> DataFrame:
    """``(key, form, n_words, position, window)`` of every text."""
    return forms(df, key, template_hash).select(key, "form", F.size("words").alias("n_words"), F.posexplode(windows(F.col("form"), F.col("words"))).alias("position", "window"))


def _slots(df: DataFrame, key: str) -> DataFrame:
    """``(key, form, position, value)`` of the words behind placeholders."""
    return forms(df, key, lambda word: word).select(key, "form", F.posexplode("words").alias("position", "value")).where(is_slot(F.col("value")))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item it contains, with the evidence of the form that shows more of the item."""
    items = stored(template_windows(benchmark.select("item_id", "text"), "item_id").withColumnRenamed("position", "item_position"), "benchmark-windows")
    small = items.count() <= BROADCAST_WINDOWS
    doc_windows = template_windows(docs.select("doc_id", "text"), "doc_id").drop("form", "n_words")
    hits = stored(doc_windows.join(F.broadcast(items) if small else items, "window"), "benchmark-hits")
    pair = ["doc_id", "item_id", "form"]
    sizes = items.groupBy("item_id", "form").agg(F.count_distinct("window").alias("item_windows"), (F.max("n_words") < WORDS).alias("short"))
    found = hits.groupBy(*pair).agg(F.count_distinct("window").alias("matched_windows")).join(sizes, ["item_id", "form"])
    found = stored(found.where(F.col("matched_windows") >= CONTAINED * F.col("item_windows")), "benchmark-candidates")

    # pair the value behind each placeholder of the item with the document's value at the same place
    item_slots = stored(_slots(benchmark.select("item_id", "text"), "item_id").withColumnsRenamed({"position": "item_position", "value": "item_value"}), "benchmark-slots")
    steps = F.explode(F.sequence(F.lit(0), F.lit(WORDS - 1))).alias("k")
    places = hits.join(found.select(*pair), pair).select(*pair, "position", "item_position", steps)
    places = places.select(*pair, (F.col("position") + F.col("k")).alias("position"), (F.col("item_position") + F.col("k")).alias("item_position"))
    places = stored(places.distinct().join(item_slots, ["item_id", "form", "item_position"]), "benchmark-places")
    doc_slots = _slots(docs.select("doc_id", "text").join(places.select("doc_id").distinct(), "doc_id"), "doc_id")
    shift = (F.col("position") - F.col("item_position")).alias("shift")
    values = places.join(doc_slots, ["doc_id", "form", "position"]).groupBy(*pair, shift, "item_value").agg(F.count_distinct("value").alias("n"), F.min("value").alias("value"))
    slots = values.groupBy(*pair).agg(F.count("*").alias("n_slots"), F.sum((F.col("n") == 1).cast("long")).alias("n_consistent"), F.min((F.col("n") == 1) & (F.col("value") == F.col("item_value"))).alias("same"))

    out = found.join(slots, pair, "left").fillna(0, ["n_slots", "n_consistent"]).where(F.col("n_consistent") >= CONSISTENT * F.col("n_slots"))
    out = out.where(~F.col("short") | F.coalesce("same", F.lit(True)))
    evidence = F.struct("matched_windows", "item_windows", "n_slots", "n_consistent")
    best = F.max_by(evidence, F.struct(F.col("matched_windows") / F.col("item_windows"), -F.col("form")))
    return out.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return benchmark_matches(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
