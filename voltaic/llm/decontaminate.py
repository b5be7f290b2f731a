"""Benchmark passages in documents, also with other numbers, names and units.

Both sides are brought into one form: words in lower case without punctuation, and a typed
placeholder for each number, name and unit.  Windows of five such words are hashed and
joined.  A document holds a benchmark item if enough of the item's windows stand in it in
the same order of places, where each value of the item always became the same value.  So a
question with new parameters is found, but not a text that merely shares a pattern.

The first word of a sentence is capitalised whether it is a name or not.  So both sides are
compared in two forms: with names in mid-sentence only, and with every capitalised word as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.session import materialize

WINDOW = 5
# Most words between the windows of a document that are looked up first.
STEP = 2
# Rows of benchmark windows or of found ids up to which they are broadcast (under 50 MB).
BROADCAST_ROWS = 1_000_000

UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ounce ounces pound pounds ton tons "
    "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years cent cents dollar dollars euro euros percent degree degrees watt watts volt volts mph"
).split()

# Begins a placeholder; a private character, so that no text holds it by chance.
SLOT = "\ue000"
NUMBER = rf"([0-9]+(?:[.,][0-9]+)*)(?:\s*({'|'.join(UNITS)})(?![\p{{L}}\p{{N}}]))?"
# A capitalised word in the middle of a sentence.
NAME = r"(?<=[\p{L}\p{N},] )(\p{Lu}\p{Ll}+)"
CAPITALISED = r"(?<![\p{L}\p{M}\p{N}])(\p{Lu}\p{Ll}+)"
FORMS = (NAME, CAPITALISED)


def canonical_words(text: Column, values: bool, names: str = NAME) -> Column:
    """The words of a text in canonical form, slots as ``n`` (number), ``u`` (unit) or ``p`` (name) behind SLOT.

    With ``values``, each slot carries what stood there, as in ``n=12``; a unit only counts
    as one behind a number.
    """
    number, unit, name = (
        (f" {SLOT}n=$1 ", f"{SLOT}u=$2 ", f" {SLOT}p=$1 ") if values else (f" {SLOT}n ", f"{SLOT}u ", f" {SLOT}p ")
    )
    text = F.regexp_replace(text, names, name)
    digits = F.regexp_replace(F.regexp_replace(text, NUMBER, number + unit), f"{SLOT}u= ", "") if values else F.regexp_replace(
        F.regexp_replace(text, NUMBER.removesuffix("?"), number + unit), "[0-9]+(?:[.,][0-9]+)*", number
    )
    text = F.when(text.rlike("[0-9]"), digits).otherwise(text)
    kept = rf"[^\p{{L}}\p{{M}}\p{{N}}{SLOT}=.,]+|[.,=]+(?![\p{{L}}\p{{N}}])|(?<!{SLOT}[nup])=|[.,](?![0-9])" if values else rf"[^\p{{L}}\p{{M}}\p{{N}}{SLOT}]+"
    return F.filter(F.split(F.lower(text), kept), lambda w: w != "")


def _hashes(words: str, step: int) -> Column:
    last = f"size({words}) - {WINDOW}"
    return F.expr(
        f"if({last} < 0, cast(array() as array<bigint>), transform(sequence(0, {last}, {step}), i -> xxhash64(slice({words}, i + 1, {WINDOW}))))"
    )


def _valued_windows(table: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, form, at, key, slots) of every window in each form; slots holds the slot values in order."""
    forms = F.array(*(F.struct(F.lit(i).alias("form"), canonical_words(F.col(text_col), True, names).alias("valued")) for i, names in enumerate(FORMS)))
    return (
        table.select(F.col(id_col).alias("id"), F.inline(forms))
        .withColumn("plain", F.transform("valued", lambda w: F.when(w.startswith(SLOT), F.left(w, F.lit(2))).otherwise(w)))
        .select("id", "form", "valued", F.posexplode(_hashes("plain", 1)).alias("at", "key"))
        .select("id", "form", "at", "key", F.expr(f"filter(slice(valued, at + 1, {WINDOW}), w -> startswith(w, '{SLOT}'))").alias("slots"))
    )


def _few(table: DataFrame) -> DataFrame:
    """``table`` marked for broadcast if it is small enough; a shuffle joins it otherwise."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", share: float = 0.8,
) -> DataFrame:
    """Which document holds which benchmark item: (id, item_id, share, first_word).

    ``share`` is the part of the item's five-word windows that the document holds, at least
    the argument of that name; first_word is where in the document's words it begins.

    An item's words must leave a window of five: shorter items and null or empty texts match
    nothing.  Rows with a null id take no part.  Rows that share an id count as one text;
    repeated items give a row for each item id.  Other columns are ignored.
    """
    items = materialize(_valued_windows(benchmark.where(F.col(item_col).isNotNull()), item_col, item_text_col).select(
        F.col("id").alias("item"), "form", F.col("at").alias("item_at"), "key", F.col("slots").alias("item_slots")
    ))
    sizes = items.groupBy("item").agg(F.count_distinct("item_at").alias("n_windows"))
    shortest = sizes.agg(F.min("n_windows")).first()[0] or 1
    step = max(1, min(STEP, shortest // 2))  # so that at least one window of a whole item is looked up

    named = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    forms = named.select("id", *(canonical_words(F.col("text"), False, names).alias(f"words{i}") for i, names in enumerate(FORMS)))
    looked_up = forms.select("id", F.explode(F.concat(*(_hashes(f"words{i}", step) for i in range(len(FORMS))))).alias("key"))
    hits = materialize(looked_up.join(_few(items.select("key").distinct()), "key", "left_semi").select("id").distinct())

    found = _valued_windows(named.join(_few(hits), "id", "left_semi"), "id", "text").join(_few(items), ["form", "key"])
    # One alignment: the same distance between the places in the document and in the item.
    slots = F.explode_outer(F.arrays_zip(F.col("item_slots").alias("was"), F.col("slots").alias("became")))
    aligned = found.select("id", "item", "form", (F.col("at") - F.col("item_at")).alias("shift"), "item_at", slots.alias("slot"))
    consistent = aligned.groupBy("id", "item", "form", "shift").agg(
        F.collect_set("item_at").alias("places"),
        F.count_distinct("slot.was").alias("n_values"), F.count_distinct("slot").alias("n_changes"),
    ).where("n_values = n_changes")
    return (
        consistent.select("id", "item", "form", "shift", F.explode("places").alias("place"))
        .groupBy("id", "item", "form").agg(F.count_distinct("place").alias("n"), F.min(F.col("shift") + F.col("place")).alias("first_word"))
        .groupBy("id", "item").agg(F.max("n").alias("n"), F.max_by("first_word", F.struct("n", -F.col("first_word"))).alias("first_word"))
        .join(_few(sizes), "item").withColumn("share", F.col("n") / F.col("n_windows")).where(F.col("share") >= share)
        .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "share", "first_word")
    )
