"""Quality rules for documents: length and repetition, and distance from the usual text of the document's language.

Each text is read once into a row of counts. The counts of all documents of a language, added up, are its reference: how
often each kind of character and each common word occurs. A document whose own shares lie too far from the reference, by
the Jensen-Shannon distance, is not kept. Short documents vary too much to be judged that way.

Defined results: a null text has no words; documents under LEAST_WORDS fail the base rules; documents without a language
are compared with the characters of all others without one; words are only compared for languages in COMMON_WORDS.
Repeated rows are judged each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.store import stored

LEAST_WORDS = 50
MOST_REPEATED = 50  #: percent of the words
WINDOW = 3  #: words that must come again together to count as repeated
#: Largest squared Jensen-Shannon distances (in nats) from the language: of the characters, and with common words added.
FAR_CHARACTERS, FAR_IN_ALL = 0.05, 0.06

#: Frequent short words by language; capitals are kept apart, so shouted text has none.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "for", "that", "with"],
    "de": ["der", "die", "und", "in", "den", "das", "von", "zu", "mit", "ist"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "del", "se"],
}
_PLACE_BITS = 31  # of a word in a text; arrays hold no more


def _repeated_words(df: DataFrame, words: str) -> DataFrame:
    """Add n_repeat_words: words inside a window of WINDOW words that the text has at least twice.

    Windows are first sorted by a short hash and their place, packed into one number. Only those beside an equal hash are
    then compared as text, so the count is exact and most texts end after the first, cheap step.
    """
    w, last = F.col(words), F.size(words) - WINDOW
    places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))

    def beside(array: str, key) -> Column:
        def same(x: Column, i: Column) -> Column:
            return (F.coalesce(key(F.get(array, i - 1)) == key(x), F.lit(False))
                    | F.coalesce(key(F.get(array, i + 1)) == key(x), F.lit(False)))
        return F.filter(array, same)

    def packed(i: Column) -> Column:
        h = F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])
        return F.shiftleft(h, _PLACE_BITS).bitwiseOR(i.cast("long"))

    def in_full(x: Column) -> Column:
        i = x.bitwiseAND((1 << _PLACE_BITS) - 1).cast("int")
        return F.struct(F.concat_ws(" ", *[F.get(w, i + k) for k in range(WINDOW)]).alias("window"), i.alias("place"))

    df = df.withColumn("_windows", F.sort_array(F.transform(places, packed)))
    df = df.withColumn("_windows", F.sort_array(F.transform(beside("_windows", lambda x: F.shiftright(x, _PLACE_BITS)), in_full)))
    covered = F.flatten(F.transform(beside("_windows", lambda x: x["window"]), lambda x: F.sequence(x["place"], x["place"] + WINDOW - 1)))
    return df.withColumn("n_repeat_words", F.size(F.array_distinct(covered)).cast("long")).drop("_windows")


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id, lang and the counts that the rules need, one row per document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    df = docs.select("doc_id", "lang", text.alias("text"))
    df = df.withColumn("_words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    df = df.withColumn("_lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    df = _repeated_words(df, "_words")
    common = F.create_map(*[x for lang, words in COMMON_WORDS.items() for x in (F.lit(lang), F.array(*map(F.lit, words)))])
    df = df.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "_digits": F.regexp_count("text", F.lit("[0-9]")),
        "_points": F.regexp_count("text", F.lit("[.,;:!?]")),
        "_common": F.transform(F.try_element_at(common, F.col("lang")),
                               lambda word: F.size("_words") - F.size(F.array_remove("_words", word))),
    })
    named = F.array("n_symbols", "_capitals", "_digits", "_points").cast("array<long>")
    rest = F.col("word_chars") - F.aggregate(named, F.lit(0).cast("long"), lambda a, x: a + x)
    others = F.col("n_words") - F.aggregate("_common", F.lit(0), lambda a, x: a + x)
    return df.select("doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                     F.concat(named, F.array(rest, F.length("text") - F.col("word_chars"))).alias("characters"),
                     F.concat(F.col("_common").cast("array<long>"), F.array(others)).alias("common_words"))


def divergence(counts: Column, reference: Column) -> Column:
    """Squared Jensen-Shannon distance between two histograms of counts; null if either is null or empty."""
    def shares(c: Column) -> Column:
        total = F.aggregate(c, F.lit(0.0), lambda a, x: a + x)
        return F.transform(c, lambda x: F.try_divide(x, total))

    def term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log(2 * p / (p + q))).otherwise(p)

    return F.aggregate(F.zip_with(shares(counts), shares(reference), lambda p, q: (term(p, q) + term(q, p)) / 2), F.lit(0.0), lambda a, x: a + x)


def language_references(counts: DataFrame) -> DataFrame:
    """The summed histograms of each language."""
    def total(column: str, size: int) -> Column:
        return F.array(*[F.sum(F.get(column, F.lit(i))) for i in range(size)]).alias(f"usual_{column}")

    return (counts.where(F.col("n_words") >= LEAST_WORDS).groupBy("lang")
            .agg(total("characters", 6), total("common_words", 1 + len(COMMON_WORDS["en"]))))


def judge(docs: DataFrame) -> DataFrame:
    """The counts of every document with base_failed, its distances from its language, and whether it is kept."""
    counts = stored(text_counts(docs), "text_counts")
    usual = language_references(counts).withColumnRenamed("lang", "_lang")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    characters, words = (F.coalesce(c, F.lit(0.0)) for c in ("far_characters", "far_words"))
    near = (characters <= FAR_CHARACTERS) & (characters + words <= FAR_IN_ALL)
    return (counts.join(usual, F.col("lang").eqNullSafe(F.col("_lang")), "left")
            .withColumns({"base_failed": failed, "far_characters": divergence(F.col("characters"), F.col("usual_characters")),
                          "far_words": divergence(F.col("common_words"), F.col("usual_common_words"))})
            .withColumn("kept", ~F.col("base_failed") & near)
            .drop("_lang", "characters", "common_words", "usual_characters", "usual_common_words"))
