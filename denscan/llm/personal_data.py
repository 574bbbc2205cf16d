"""Replace personal data and secrets by surrogates of the same kind and format.

A surrogate follows from a secret key and the entity's plain form (a phone
number's digits, an address in lower case, each word of a name), so one entity has one surrogate
in all documents and spellings.  Digits stay digits and letters stay letters;
a name keeps its title, its script and the gender of that title.

Two entities never get one surrogate.  For numbers of fixed length, such as
phone, card and identity numbers and network addresses, the key picks a
permutation of all numbers of that form in which none stays itself.  That
needs no checks, however many of them the documents hold; a surrogate may be
the number of someone else.  Mail addresses, secrets and names are drawn, and
no surrogate is an entity of the documents.  Those that collide draw again
until none does.  Every further draw has more surrogates to choose from, so
they suffice for any number of entities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from denscan.functions.keys import join_on
from denscan.session import materialize

#: Titles before a name, by script and gender.
TITLES = {
    ("latin", "female"): "Mrs|Ms|Miss|Mme|Madame|Frau|Señora|Sra",
    ("latin", "male"): "Mr|Monsieur|Herr|Señor|Sr",
    ("latin", "any"): "Dr|Dra|Prof|Professor|Doctor|Docteur",
    ("cyrillic", "female"): "г-жа|госпожа",
    ("cyrillic", "male"): "г-н|господин",
}
#: Syllables of made-up names, with their endings by gender.
SYLLABLES = {
    "latin": ("bel dan fer gal hol jar kel lor mar nel por ral sel tor val win".split(), {"female": "ina", "male": "ov", "any": "an"}),
    "cyrillic": ("бел вол гор дар жел кор лав мир нов пол рад сел тар чер шан яр".split(), {"female": "ина", "male": "ов"}),
}

#: Words of a name: initials, double names and those with an apostrophe, after any of the small words before a surname.
NAME_WORD = (
    r"(?:(?:van|von|vom|zu|zur|der|den|de|del|della|di|da|du|des|dos|la|las|los|le) ++)*+(?:d['’])?"
    r"\p{Lu}(?:\.|[\p{L}\p{M}]*+(?:(?:-\p{L}|['’](?:\p{Lu}|\p{L}{3}))[\p{L}\p{M}]*+)*+)"
)
TITLE = r"(?:" + "|".join(TITLES.values()) + r")\.?"

#: A part of a key, token or hash: long, with both letters and digits.
MIXED = r"(?=[A-Za-z_]*+\d)(?=\d*+[A-Za-z_])\w{12}"
SECRETS = (
    rf"(?=[\w-]{{16}})(?:(?!{MIXED})\w++-++)*+{MIXED}[\w-]*+(?:\.[\w-]{{16,}}+)*+",
    r"[\dA-Fa-f]{8}(?:-[\dA-Fa-f]{4}){3}-[\dA-Fa-f]{12}(?!\w)",
    r"(?:sk|pk|rk|xox[a-z]|xapp|glpat)-(?=[\w-]*[\dA-Z])[\w-]{12,}+",
    # What follows the word for a password.
    r"(?<=[:=] ?)(?<=(?i:password|passwd|passwort|mot de passe|contraseña|пароль) ?[:=] ?)[^\s,;]{4,}+",
    # A network address in its long and short forms.
    r"(?:[\dA-Fa-f]{1,4}:){7}[\dA-Fa-f]{1,4}(?![\w:])",
    r"(?:[\dA-Fa-f]{1,4}:){1,6}(?::[\dA-Fa-f]{1,4}){1,6}(?![\w:])",
)
#: A bank account's international number.
ACCOUNT = r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?[A-Z\d]{1,4})?(?!\w)"
CARD = r"\d{4}(?:[ -]?\d{4}){3}(?!\w)"
NETWORK_ADDRESS = r"(?:\d{1,3}\.){3}\d{1,3}(?!\.?\w)"
#: Identity and social security numbers: American, Spanish, British, French and German.
IDENTITIES = (
    ACCOUNT,
    r"\d{3}[ -]\d\d[ -]\d{4}(?!\w)",
    r"(?:\d{8}|[XYZ]-?\d{7})-?[A-Z](?!\w)",
    r"[A-Z]{2} ?\d\d ?\d\d ?\d\d ?[A-D](?!\w)",
    r"[12] ?\d\d ?(?:0[1-9]|1[0-2]) ?\d[\dAB] ?\d{3} ?\d{3} ?\d\d(?!\w)",
    r"\d\d ?\d{6} ?[A-Z] ?\d{3}(?!\w)",
)
_DIGIT = r"(?:[ ./()-]{0,2}\d)"
PHONES = (
    # With a country's code: those of known length first, so that a number after them stays; else a long group ends it.
    r"\+\d{1,3}[ .-]?(?:\(\d{3}\)|\d{3})[ .-]\d{3}[ .-]\d{4}(?!\w)",
    rf"(?:\+|00)(?:[17]{_DIGIT}{{10}}|3[34](?: ?\(0\))?{_DIGIT}{{9}}|44(?: ?\(0\))?{_DIGIT}{{10}})(?!\w)",
    rf"(?:\+|00)(?=[1-9]{_DIGIT}{{7}})(?:\d{{8,15}}|\d{{1,6}}(?:[ ./()-]{{1,3}}\d{{1,4}}(?!\d)){{0,6}}+(?:[ ./()-]{{1,3}}\d{{5,12}}(?:-\d{{1,4}})?)?)(?!\w)",
    # American, with and without separators.
    r"(?:\d{1,3}[ .-])?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]?\d{4}(?!\w)",
    r"1?[2-9]\d\d[2-9]\d{6}(?![.,]?\w)",
    # French, then British and German.
    r"0[1-9](?:[ .-]?\d\d){4}(?!\w)",
    r"(?=\(?0[1-9](?:[ ()/-]{0,3}\d){7})(?:\(0\d{2,4}\)|0\d{2,4})"
    r"(?:[ /-]{0,3}\d{5,9}(?:-\d{1,4})?|[ /-]{0,3}\d{3,4}[ -]\d{3,4}|[ /-]{1,3}\d{2,3}(?:[ -]\d\d){2,4})(?!\w)",
    # Spanish, but no round millions, then Russian.
    r"[6-9]\d\d(?![ -]?\d{3}[ -]?000)(?:(?:[ -]?\d{3}){2}|(?:[ -]\d\d){3})(?![.,]?\w)",
    r"[89]\d[ -]\d{3}[ -]\d\d[ -]\d\d(?!\w)",
    r"8[ -]?(?:\(\d{3}\)|\d{3})[ -]?\d{3}[ -]?\d\d[ -]?\d\d(?!\w)",
)
#: What a surrogate keeps of a phone number: the country's code or the zero before an area's.
PHONE_PREFIX = (
    r"^(?:\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|00\d\d|0|[1-9]\d{0,2}(?=\d{10}$))"
)

#: What is looked for; each starts at the start of a word.
PATTERNS = (
    r"[\w.%+-]{1,64}+@[\w-]{1,63}(?:\.[\w-]{1,63}){1,8}",
    ACCOUNT,
    *SECRETS,
    CARD,
    *IDENTITIES[1:],
    NETWORK_ADDRESS,
    *PHONES,
    rf"(?:{TITLE} ++)++{NAME_WORD}(?: *+{NAME_WORD})*+",
)
ENTITY = r"(?<![\w.%+-])(?:" + "|".join(PATTERNS) + ")"

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def kind_of(entity: Column) -> Column:
    """The kind of a found entity; that of a name has its script and gender."""
    kind = F.when(entity.contains("@"), "email").when(entity.rlike(f"^{NETWORK_ADDRESS}$"), "address")
    kind = kind.when(entity.rlike(f"^{CARD}$"), "card").when(entity.rlike(f"^(?:{'|'.join(IDENTITIES)})$"), "identity")
    kind = kind.when(entity.rlike(r"^[+\d() ./-]+$"), "phone")
    for (script, gender), titles in TITLES.items():
        kind = kind.when(entity.rlike(rf"^({titles})\.? "), f"name {script} {gender}")
    return kind.otherwise("secret")


def plain_forms(kind: Column, entity: Column) -> Column:
    """What all spellings of an entity have in common; for a name, each of its words."""
    words = F.split(entity, " ")
    capitalised = F.filter(F.slice(words, 2, F.size(words)), lambda word: word.rlike(r"\p{Lu}") & ~word.rlike(f"^{TITLE}$"))
    number = F.regexp_replace(F.regexp_replace(entity, r"[^+\d]", ""), r"^(?=1\d{10}$)", "+")
    plain = (
        F.when(kind == "email", F.lower(entity))
        .when(kind == "phone", number)
        .when(kind.isin("card", "identity"), F.regexp_replace(entity, r"\W", ""))
        .when(kind == "address", F.regexp_replace(entity, r"\b0+(?=\d)", ""))
        .otherwise(entity)
    )
    return F.when(kind.startswith("name"), F.array_distinct(capitalised)).otherwise(F.array(plain))


def _draw(seed: Column, place: Column, choices: int) -> Column:
    """One of so many numbers, by the place-th byte of a hexadecimal seed."""
    byte = F.substring(seed, 2 * (place % 32) + 1, F.lit(2))
    return ((F.conv(byte, 16, 10).cast("int") + place) % choices).cast("int")


def _letter(hexadecimal: Column, seed: Column, place: Column) -> Column:
    """A letter, for a hexadecimal number one of its digits."""
    number = F.when(hexadecimal, _draw(seed, place, 6)).otherwise(_draw(seed, place, 26))
    return F.substring(F.lit(LETTERS), number + 1, F.lit(1))


#: Rounds of the permutation, each forth and back.
ROUNDS = 4


def permuted(kind: Column, plain: Column, secret: str) -> Column:
    """The number that a keyed permutation puts in the place of ``plain``.

    Every round adds a hash of one half of the signs to the other half, each
    sign within its own range, which can be undone.  After some rounds the
    first sign moves on by one, and then the rounds are undone.  So different
    numbers stay different and none stays itself, and what tells the form of
    a number (its length, where it has letters, a country's code) is kept.
    """
    account = plain.rlike(r"^[A-Z]{2}\d\d[A-Z\d]{4}\d{8}")
    head = F.when(kind == "phone", F.regexp_extract(plain, PHONE_PREFIX, 0)).when(account, F.left(plain, F.lit(2))).otherwise("")
    address = kind == "address"
    rest = F.substring(plain, F.length(head) + 1, F.length(plain))
    signs = F.when(address, F.split(plain, r"\.")).otherwise(F.filter(F.split(rest, ""), lambda sign: sign != ""))

    def span(sign: Column, place: Column) -> Column:
        """The first value of a sign's range, and how many there are."""
        number = sign.try_cast("int")
        # A phone number's first digit must not become the zero that starts an area's code.
        leading = (kind == "phone") & (place == 0) & head.isin("", "0") & (sign != "0")
        ranges = [
            (address & (number < 256), 0, 256), (address, 256, 744), (leading, 49, 9),
            (sign.rlike("[0-9]"), 48, 10), (sign.rlike("[A-Z]"), 65, 26),
        ]
        low, size = F.when(ranges[0][0], ranges[0][1]), F.when(ranges[0][0], ranges[0][2])
        for condition, start, count in ranges[1:]:
            low, size = low.when(condition, start), size.when(condition, count)
        low = low.otherwise(97)
        value = F.when(address, number).otherwise(F.ascii(sign)) - low
        return F.struct(value.cast("int").alias("value"), low.alias("low"), size.otherwise(26).alias("size"))

    def step(values: Column, at: Column) -> Column:
        turn = F.least(at, 2 * ROUNDS - at)
        fixed = F.transform(values, lambda v, i: F.when(i % 2 == turn % 2, "").otherwise(v["value"].cast("string")))
        seed = F.sha2(F.concat_ws("\n", F.lit(secret), kind, head, turn.cast("string"), F.array_join(fixed, ",")), 256)

        def move(v: Column, i: Column) -> Column:
            drawn = F.conv(F.substring(seed, 4 * (F.floor(i / 2).cast("int") % 16) + 1, F.lit(4)), 16, 10).cast("int")
            by = F.when(at == ROUNDS, (i == 0).cast("int")).when(i % 2 != turn % 2, 0).when(at < ROUNDS, drawn).otherwise(-drawn)
            return F.struct(F.pmod(v["value"] + by, v["size"]).cast("int").alias("value"), v["low"], v["size"])

        return F.transform(values, move)

    moved = F.aggregate(F.sequence(F.lit(0), F.lit(2 * ROUNDS)), F.transform(signs, span), step)
    octets = F.array_join(F.transform(moved, lambda v: (v["low"] + v["value"]).cast("string")), ".")
    number = F.array_join(F.transform(moved, lambda v: F.char(v["low"] + v["value"])), "")
    return F.when(address, octets).otherwise(F.concat(head, number))


def surrogate(kind: Column, plain: Column, seed: Column, draw: Column) -> Column:
    """A plain form of the same kind, drawn by ``seed``.

    The first ``draw``, 0, has the same length.  Mail addresses and secrets
    get one character more with each further draw and names one syllable.
    """
    once = F.struct(seed.alias("seed"), plain.rlike("^([0-9a-f:-]+|[0-9A-F:-]+)$").alias("hexadecimal"))
    # As a variable these are computed once, not for each character of a long secret.
    return F.transform(F.array(once), lambda o: _surrogate(kind, plain, o["seed"], o["hexadecimal"], draw))[0]


def _surrogate(kind: Column, plain: Column, seed: Column, hexadecimal: Column, draw: Column) -> Column:
    def other(char: Column, place: Column) -> Column:
        return (
            F.when(char.rlike("[0-9]"), _draw(seed, place, 10).cast("string"))
            .when(char.rlike("[a-z]"), _letter(hexadecimal, seed, place))
            .when(char.rlike("[A-Z]"), F.upper(_letter(hexadecimal, seed, place)))
            .when((kind == "email") & (place == 0), _letter(hexadecimal, seed, place))  # it may have signs only
            .otherwise(char)
        )

    drawn = F.array_join(F.transform(F.split(plain, ""), other), "")
    ending = F.regexp_extract(plain, r"\.[^.]+$", 0)
    more = F.right(seed, draw)
    result = F.when(kind == "email", F.concat(more, F.left(drawn, F.length(drawn) - F.length(ending)), ending))
    for script, (syllables, endings) in SYLLABLES.items():
        choices = F.array(*map(F.lit, syllables))
        parts = F.transform(F.sequence(F.lit(0), draw + 2), lambda i: choices[_draw(seed, i, 16)])
        for gender, end in endings.items():
            result = result.when(kind == f"name {script} {gender}", F.initcap(F.concat(F.array_join(parts, ""), F.lit(end))))
    return result.when(kind == "secret", F.concat(drawn, more)).otherwise(drawn)


def rendered(kind: Column, entity: Column, drawn: Column) -> Column:
    """The surrogates, a map by plain form, in the spelling of the entity they stand for."""
    only = F.map_values(drawn)[0]
    signs = F.regexp_replace(only, r"\W", "")

    def next_char(done: Column, char: Column) -> Column:
        sign = char.rlike("[0-9A-Za-z]")
        text = F.concat(done["text"], F.when(sign, F.substring(signs, done["n"] + 1, F.lit(1))).otherwise(char))
        return F.struct(text.alias("text"), (done["n"] + sign.cast("int")).alias("n"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("n"))
    in_format = F.aggregate(F.split(entity, ""), start, next_char, lambda done: done["text"])
    name = F.transform(F.split(entity, " "), lambda word, i: F.when(i > 0, F.coalesce(drawn[word], word)).otherwise(word))
    return (
        F.when(kind.isin("card", "identity", "phone"), in_format)
        .when(kind.startswith("name"), F.array_join(name, " "))
        .when((kind == "email") & (entity == F.upper(entity)), F.upper(only))
        .otherwise(only)
    )


#: Kinds whose surrogates have the same fixed length.
NUMBERS = ("phone", "card", "identity", "address")


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Distinct ``surrogate`` for distinct entities (``kind``, ``plain``).

    Numbers are permuted.  Of the others, the first to draw a surrogate keeps
    it, earlier draws and then smaller plain forms first; the rest draw again,
    and so does who drew an entity.
    """
    kind, plain = F.col("kind"), F.col("plain")
    numbers = entities.where(kind.isin(*NUMBERS)).select("kind", "plain", permuted(kind, plain, secret).alias("surrogate"))
    entities = entities.where(~kind.isin(*NUMBERS))
    seed = F.sha2(F.concat_ws("\n", F.lit(secret), "kind", "plain", "draw"), 256)
    new = surrogate(kind, plain, seed, F.col("draw"))
    drawn = entities.withColumn("draw", F.lit(0)).withColumn("surrogate", new)
    order = Window.partitionBy("kind", "surrogate").orderBy("draw", "plain")
    real = entities.select("kind", F.col("plain").alias("surrogate"), F.lit(True).alias("real"))
    while True:
        checked = drawn.withColumn("place", F.row_number().over(order)).join(real, ["kind", "surrogate"], "left")
        again = (F.col("place") > 1) | F.coalesce("real", F.lit(False))
        checked = materialize(checked.select("kind", "plain", "draw", "surrogate", again.alias("again")), "surrogates")
        if checked.where("again").isEmpty():
            return checked.select("kind", "plain", "surrogate").unionByName(numbers)
        drawn = checked.withColumn("draw", F.col("draw") + F.col("again").cast("int")).select(
            "kind", "plain", "draw", F.when(F.col("again"), new).otherwise(F.col("surrogate")).alias("surrogate")
        )


def _replaced(text: Column, pattern: Column, surrogates: Column) -> Column:
    """``text`` with each match of ``pattern`` replaced by what the map has for it."""
    new = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda hit: F.coalesce(surrogates[hit], hit))
    return F.array_join(F.zip_with(F.split(text, pattern, -1), new, lambda gap, hit: F.concat(gap, F.coalesce(hit, F.lit("")))), "")


def replace_personal_data(docs: DataFrame, secret: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with surrogates in place of personal data and secrets in ``text``.

    Looks for mail addresses, phone, card, account and identity numbers,
    network addresses, keys, tokens and passwords, and names after a title.
    Once a text gives a name with its title, the same words are replaced
    wherever they stand alone in it.  All other text and columns stay as they
    are, null and empty texts too.  Runs on SQL functions alone.
    """
    found = F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(ENTITY), 0))).alias("entity")
    mentions = docs.select(F.col(key).alias("_key"), found).distinct().withColumn("kind", kind_of(F.col("entity")))
    plain = F.explode(plain_forms(F.col("kind"), F.col("entity")))
    mentions = materialize(mentions.withColumn("plain", plain), "mentions")
    chosen = assign_surrogates(mentions.select("kind", "plain").distinct(), secret)
    new = rendered(F.col("kind"), F.col("entity"), F.col("drawn"))
    replacements = (
        mentions.join(chosen, ["kind", "plain"])
        .groupBy("_key", "kind", "entity")
        .agg(F.map_from_entries(F.collect_list(F.struct("plain", "surrogate"))).alias("drawn"))
        .withColumn("names", F.when(F.col("kind").startswith("name"), F.map_entries("drawn")))
        .groupBy("_key")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("entity", new))).alias("_surrogates"),
            F.array_sort(F.flatten(F.collect_list("names"))).alias("_names"),
        )
    )
    # A word that follows titles of different kinds has several surrogates; alone it takes the first of them.
    known = F.filter("_names", lambda name, i: (F.length(name["key"]) > 2)
                     & ~F.coalesce(F.get("_names", i - 1)["key"] == name["key"], F.lit(False)))
    words = F.array_join(F.transform(known, lambda name: F.concat(F.lit(r"\Q"), name["key"], F.lit(r"\E"))), "|")
    alone = F.concat(F.lit(r"(?<![\p{L}\p{M}\d])(?:"), words, F.lit(r")(?![\p{L}\p{M}\d])"))
    replacements = replacements.select("_key", "_surrogates", F.map_from_entries(known).alias("_known"), F.when(F.size(known) > 0, alone).alias("_alone"))
    both = join_on(docs.withColumn("_key", F.col(key)), replacements, ["_key"], "left")
    gaps, hits = F.split(text, ENTITY, -1), F.regexp_extract_all(text, F.lit(ENTITY), 0)
    surrogates = F.transform(hits, lambda hit: F.col("_surrogates")[hit])
    gaps = F.when(F.col("_alone").isNull(), gaps).otherwise(
        F.transform(gaps, lambda gap: _replaced(gap, F.col("_alone"), F.col("_known")))
    )
    pieces = F.zip_with(gaps, surrogates, lambda gap, hit: F.concat(gap, F.coalesce(hit, F.lit(""))))
    masked = F.when(F.col("_surrogates").isNull(), F.col(text)).otherwise(F.array_join(pieces, ""))
    return both.select(*[masked.alias(c) if c == text else F.col(c) for c in docs.columns])
