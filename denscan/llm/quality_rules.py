"""Keep texts whose characters and common words are spread as in their language.

Each language has a reference: how its texts share their characters among a
few classes, and their words among its common ones.  A text is compared with
these by the Jensen-Shannon distance, which is 0 for equal distributions and
1 for those with nothing in common.  A text in capitals, a list of names or
words with stray signs lie far from every reference.  Few words make any
distribution look odd, so short texts are not judged by it.

Simple counts are checked before: too few words, or too many of them in
passages that the text repeats.

Everything runs on SQL functions.  What is measured of a text is one small
row, so the texts themselves are read once and never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from denscan.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Words of a window whose repetition counts.
WINDOW = 3

#: Common words by language.
COMMON_WORDS = {
    "en": "the of and to in a is that it for was on are as with be at this from have or by not but which you an were",
    "fr": "le la les de des du et un une en est que qui dans pour pas sur au par il elle ne se avec ce plus sont mais",
    "de": "der die das und in zu den von mit ist im für auf ein eine nicht dem des sich als auch es an werden aus er sie",
    "es": "el la los las de y que en un una es por con para no se su al lo como más pero del fue este ha sus o",
}
VOCABULARY = sorted({word for words in COMMON_WORDS.values() for word in words.split()})

#: Classes of characters, taken out of a text one after the other; what is left is a class too.
CHARACTER_CLASSES = {
    "lower": r"\p{Ll}+",
    "space": r"[\x20\x09-\x0D]+",
    "upper": r"\p{Lu}+",
    "mark": r"[.,;:!?'’\"()-]+",
    "digit": r"\p{N}+",
    "letter": r"[\p{L}\p{M}]+",
}


@dataclass(frozen=True)
class Limits:
    """What a text must meet to be kept."""

    #: Words of a text, and the part of them in repeated windows, in percent.
    min_words: int = 50
    max_repeated: int = 50
    #: Characters, and words, from which each distribution is judged; common words need more to settle.
    min_judged_chars: int = 200
    min_judged_words: int = 120
    #: Largest distances from the nearest reference.
    characters: float = 0.18
    words: float = 0.3


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """Counts of every text: one row for each of ``docs``, without its text.

    Returns ``key``, ``language``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in windows of three that occur twice or more),
    ``classes`` (characters of each class) and ``common`` (how often each
    common word occurs).  A null text has no words.  Other columns of ``docs``
    are left out, whatever their names.
    """
    rows = docs.select(
        F.col(key).alias("_key"), F.col(language).alias("_language"), F.coalesce(F.col(text), F.lit("")).alias("_text")
    )
    rows = rows.withColumn("_words", F.regexp_extract_all("_text", F.lit(WORD), 0))
    lines = F.filter(F.split("_text", "\n", -1), lambda line: line.rlike(WORD))
    hashes = F.transform(
        F.slice("_words", 1, F.greatest(F.size("_words") - WINDOW + 1, F.lit(0))),
        lambda word, i: F.xxhash64(word, *[F.get("_words", i + k) for k in range(1, WINDOW)]),
    )
    rows = rows.withColumns({
        "_lines": lines,
        "_hashes": hashes,
        "_found": F.sort_array(F.filter(F.transform("_words", F.lower), lambda word: word.isin(VOCABULARY))),
    })
    placed = F.transform("_hashes", lambda hash, i: F.struct(hash.alias("hash"), i.alias("at")))
    # Most texts repeat no window; only the others need them sorted.
    rows = rows.withColumn("_windows", F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), F.sort_array(placed)))
    rows = rows.withColumns({"_repeated": _repeated("_windows"), "_distinct": F.array_distinct("_found")})
    rows = rows.withColumn("_starts", F.transform("_distinct", lambda word: F.array_position("_found", word)))

    rest, counts = F.col("_text"), []
    for name, pattern in CHARACTER_CLASSES.items():
        rows = rows.withColumn(f"_{name}", F.regexp_replace(rest, pattern, ""))
        counts.append(F.length(rest) - F.length(f"_{name}"))
        rest = F.col(f"_{name}")
    ends = F.transform("_starts", lambda start, i: F.coalesce(F.get("_starts", i + 1), F.size("_found") + 1) - start)
    return rows.select(
        F.col("_key").alias(key),
        F.col("_language").alias("language"),
        F.size("_words").cast("long").alias("n_words"),
        (F.length("_text") - F.length("_lower") + F.length("_space")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_covered("_repeated"), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.array(*counts, F.length(rest)).alias("classes"),
        F.arrays_zip(F.col("_distinct").alias("word"), ends.alias("n")).alias("common"),
    )


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, n: total + n)


def _repeated(windows: str) -> Column:
    """Places, in order, of the windows that equal another; ``windows`` are sorted by their hashes."""
    def twice(window: Column, i: Column) -> Column:
        near = [F.get(windows, i + step)["hash"] == window["hash"] for step in (-1, 1)]
        return F.coalesce(near[0], F.lit(False)) | F.coalesce(near[1], F.lit(False))

    return F.sort_array(F.transform(F.filter(windows, twice), lambda window: window["at"]))


def _covered(places: str) -> Column:
    """Words in the windows at these places, each counted once."""
    return _total(F.transform(places, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - at, F.lit(WINDOW)))))


def base_failed(limits: Limits) -> Column:
    """True for a measured text with too few words or too many in repeated windows."""
    repeated = 100 * F.col("n_repeat_words") > limits.max_repeated * F.col("n_words")
    return (F.col("n_words") < limits.min_words) | repeated


@dataclass(frozen=True)
class Reference:
    """Shares of a language's texts: of each character class, and of each common word among all words."""

    classes: tuple[float, ...]
    words: dict[str, float]


def language_references(measured: DataFrame, limits: Limits = Limits()) -> dict[str, Reference]:
    """References of the languages with common words, from all texts that pass the simple counts.

    Every text has the same weight, however long it is.  Characters follow the
    median text, which odd ones don't move.  The result holds a number for each
    class and common word of a language; languages without texts have none.
    """
    texts = measured.where(F.col("language").isin(list(COMMON_WORDS)) & ~base_failed(limits))
    n_classes = len(CHARACTER_CLASSES) + 1
    total = _total(F.col("classes"))
    shares = texts.groupBy("language").agg(
        F.count("*").alias("texts"), *[F.percentile_approx(F.col("classes")[i] / total, 0.5).alias(f"c{i}") for i in range(n_classes)]
    )
    words = (
        texts.select("language", "n_words", F.inline("common"))
        .groupBy("language", "word")
        .agg(F.sum(F.col("n") / F.col("n_words")).alias("share"))
        .groupBy("language")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "share"))).alias("words"))
    )
    references = {}
    for row in shares.join(words, "language", "left").collect():
        classes = [row[f"c{i}"] for i in range(n_classes)]
        found = {word: share / row["texts"] for word, share in (row["words"] or {}).items()}
        references[row["language"]] = Reference(tuple(share / sum(classes) for share in classes), found)
    return references


def _term(share: Column, middle: Column) -> Column:
    return F.when(share > 0, share * F.log(share / middle)).otherwise(0.0)


def _divergence(p: Column, q: Column) -> Column:
    """What one outcome adds to the Jensen-Shannon divergence, in nats."""
    middle = (p + q) / 2
    return (_term(p, middle) + _term(q, middle)) / 2


def _distance(divergence: Column) -> Column:
    return F.sqrt(F.greatest(divergence, F.lit(0.0)) / log(2))


def class_distance(reference: Reference) -> Column:
    """Distance of a measured text's character classes from a reference."""
    total = F.greatest(_total(F.col("classes")), F.lit(1))
    parts = [_divergence(F.col("classes")[i] / total, F.lit(share)) for i, share in enumerate(reference.classes)]
    return _distance(sum(parts[1:], parts[0]))


def word_distance(reference: Reference) -> Column:
    """Distance of a measured text's common words from a reference; all other words are one outcome.

    A word that the text lacks adds half its share times log 2, so only those
    found are looked at one by one.
    """
    known = F.create_map(*[F.lit(x) for item in (reference.words or {"": 0.0}).items() for x in item])
    words = F.greatest(F.col("n_words"), F.lit(1))
    common = sum(reference.words.values())

    def add(sums: Column, found: Column) -> Column:
        p, q = found["n"] / words, F.coalesce(known[found["word"]], F.lit(0.0))
        return F.struct((sums["divergence"] + _divergence(p, q)).alias("divergence"), (sums["p"] + p).alias("p"), (sums["q"] + q).alias("q"))

    start = F.struct(*[F.lit(0.0).alias(name) for name in ("divergence", "p", "q")])

    def finish(sums: Column) -> Column:
        absent = (F.lit(common) - sums["q"]) * log(2) / 2
        return sums["divergence"] + absent + _divergence(1 - sums["p"], F.lit(1 - common))

    return _distance(F.aggregate("common", start, add, finish))


def judge(measured: DataFrame, references: dict[str, Reference], limits: Limits = Limits()) -> DataFrame:
    """Add ``base_failed``, the distances from the nearest reference and ``kept``.

    A text counts for whichever language it is nearest to, so a wrong label
    does no harm.  A text labelled with a language that has no reference is
    judged by the simple counts alone, and so are all without any reference.
    """
    def nearest(distance) -> Column:
        found = [distance(reference) for reference in references.values()]
        return F.least(*found) if len(found) > 1 else found[0] if found else F.lit(None).cast("double")

    judged = measured.withColumns({
        "base_failed": base_failed(limits),
        "class_distance": nearest(class_distance),
        "word_distance": nearest(word_distance),
    })
    comparable = F.col("language").isNull() | F.col("language").isin(list(references))
    odd_characters = (_total(F.col("classes")) >= limits.min_judged_chars) & (F.col("class_distance") > limits.characters)
    odd_words = (F.col("n_words") >= limits.min_judged_words) & (F.col("word_distance") > limits.words)
    odd = comparable & F.coalesce(odd_characters | odd_words, F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & ~odd)


def rate_quality(
    docs: DataFrame, limits: Limits = Limits(), key: str = "doc_id", text: str = "text", language: str = "lang"
) -> DataFrame:
    """Counts and verdict of every text of ``docs``, with references from all of them.

    Returns the columns of ``measure`` and ``judge``, one row for each of
    ``docs``.  Null and empty texts have too few words; an empty table gives
    an empty result.
    """
    measured = materialize(measure(docs, key, text, language), "text_counts")
    return judge(measured, language_references(measured, limits), limits)
