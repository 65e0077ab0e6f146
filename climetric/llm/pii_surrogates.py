"""Personal data replaced by keyed surrogates of the same type, format, gender and script.

An entity always gets the same surrogate, in every document, so who is who stays visible; different
entities get different ones, and none equals an entity that really occurs. Without the key the
surrogates can't be traced back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climetric.llm.text import SPANS, let, replace_spans, spans
from climetric.session import job_dir

# English job titles, before which "Sr" means senior; and months that are names as well
JOBS = "Account|Accountant|Administrator|Analyst|Architect|Associate|Business|Consultant|Data|Designer|Developer|Director|Engineer|Executive|" \
       "Manager|Marketing|Product|Program|Project|Research|Sales|Scientist|Software|Staff|Systems?|Technical|Vice"
MONTHS = "April|May|June|August|Mai|Juni|Juli|Avril|Abril|Julio|Junio|Augusto"
FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Mademoiselle|Mlle|Señora|Sra|Señorita|Srta|Signora|Госпожа|госпожа"
MALE = f"Mr|Mister|Herrn?|Monsieur|Señor|Sr(?!\\.? (?:{JOBS})\\b)|Signor|Господин|господин"
EITHER = "Dr|Prof|Professor|Professorin|Doctor|Doktor|Доктор|доктор|Профессор|профессор"
WORD = r"\p{Lu}\p{L}{1,24}+(?:[-'’]\p{Lu}\p{L}{1,24}+){0,2}+"
BETWEEN = r"(?:(?:von|van|der|den|de|del|della|di|da|la|le|zu|\p{Lu}\.) ){0,3}"
NAME = rf"({BETWEEN}{WORD}(?: {BETWEEN}{WORD}){{0,3}})"
# a titled person's full name by the kind of the first names in it
TITLES = {
    "female_name": rf"\b(?:{FEMALE})\.? (?:(?:{EITHER})\.? ){{0,3}}+{NAME}",
    "male_name": rf"\b(?:{MALE})\.? (?:(?:{EITHER})\.? ){{0,3}}+{NAME}",
    "first_name": rf"\b(?:(?:{EITHER})\.? ){{1,3}}+{NAME}",
}
GAP = r"(?:\) ?|[ -]\(?|[./(])?"  # between the digits of a phone number
PATTERNS = {
    "email": r"(?<![\w.+-])([\w.+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)",
    # international; with the area in brackets; national with a leading 0, but no date; three groups
    "phone": rf"(?=[+(0-9])(\+[0-9](?:{GAP}[0-9]){{7,14}}(?![0-9])|(?<!\w)\([0-9]{{2,5}}\) ?[0-9]{{2,4}}(?:[ -]?[0-9]{{2,4}}){{1,3}}(?![0-9])"
             r"|(?<![\w.,+/-])(?:(?![0-9]{2}[-/ ][0-9]{2}[-/ ][0-9]{4}(?![0-9]))0[1-9](?:[ /-]?[0-9]){7,10}|[2-9][0-9]{2}([-.])[0-9]{3}\2[0-9]{4})(?![\w-]))",
    "ip": r"(?=[0-9])(?<![0-9.])((?:[0-9]{1,3}\.){3}[0-9]{1,3})(?!\.?[0-9])",
    "card": r"(?=[0-9])(?<![0-9+])([0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\2[0-9]{4}\2[0-9]{4}(?:\2[0-9]{1,3})?|3[47][0-9]{2}([ -])[0-9]{6}\3[0-9]{5})(?![0-9])",
}
# a title before a name, without which a text has no name to look for
TITLED = rf"(?=[MFSHDPГгДдПп])(?:{FEMALE}|{MALE}|{EITHER})\.? [\p{{L}}]"
# syllables by script, and the endings of first names by gender
SYLLABLES = {
    "latin": ("ba", "de", "fi", "go", "ku", "la", "me", "ni", "po", "ru", "sa", "te", "vi", "wo", "ya", "ze"),
    "cyrillic": ("ба", "де", "фи", "го", "ку", "ла", "ме", "ни", "по", "ру", "са", "те", "ви", "во", "жа", "зе"),
    "greek": ("βα", "δε", "φι", "γο", "κα", "λα", "με", "νι", "πο", "ρυ", "σα", "τε", "μι", "δο", "θα", "ζε"),
}
ENDINGS = {"female_name": {"latin": "na", "cyrillic": "на", "greek": "να"}, "male_name": {"latin": "r", "cyrillic": "р", "greek": "ρης"},
           "first_name": {"latin": "l", "cyrillic": "л", "greek": "λι"}, "last_name": {"latin": "n", "cyrillic": "н", "greek": "νος"}}


def _name_spans(text: Column) -> Column:
    """Spans of every mention of the people who bear a title somewhere in the text."""
    titled = F.array(*[F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(1)), lambda name: F.filter(
        F.split(name, " "), lambda w: w.rlike(r"^\p{Lu}\p{L}"))) for pattern in TITLES.values()])

    def mentions(people: Column) -> Column:
        first = [F.flatten(F.transform(people[k], lambda p: F.slice(p, 1, F.size(p) - 1))) for k in range(len(TITLES))]
        last = F.flatten(F.transform(F.flatten(people), lambda p: F.slice(p, -1, 1)))
        # a word is one kind of name in a text, so that all its mentions get the same surrogate
        words = {"female_name": first[0], "male_name": F.array_except(first[1], first[0]),
                 "first_name": F.array_except(first[2], F.concat(first[0], first[1])), "last_name": F.array_except(last, F.concat(*first))}
        found = []
        for rank, (kind, names) in enumerate(words.items(), len(PATTERNS)):
            longest_first = F.reverse(F.array_sort(F.array_distinct(names)))
            pattern = F.concat(F.lit(rf"(?<!\p{{L}})(?<![0-9]\.? (?=(?:{MONTHS})\b))("), F.array_join(longest_first, "|"),
                               F.lit(rf")(?!\p{{L}})(?!(?<=\b(?:{MONTHS})),? [0-9])"))
            found.append(F.when(F.size(names) > 0, spans(text, rank, kind, pattern)).otherwise(F.from_json(F.lit("[]"), SPANS)))
        return F.concat(*found)

    return let(titled, mentions)


def personal_spans(text: Column) -> Column:
    """Sorted spans of all personal data in a text; a card number's value is its digits alone."""
    found = {kind: spans(text, rank, kind, pattern) for rank, (kind, pattern) in enumerate(PATTERNS.items())}
    found["card"] = F.transform(found["card"], lambda s: s.withField("value", F.translate(s["value"], " -", "")))
    email, none = found.pop("email"), F.from_json(F.lit("[]"), SPANS)
    return F.array_sort(F.concat(F.when(F.contains(text, F.lit("@")), email).otherwise(none), *found.values(),
                                 F.when(text.rlike(TITLED), _name_spans(text)).otherwise(none)))


def _grouped(digits: Column, like: Column) -> Column:
    """``digits`` with the separators of ``like``."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))
    return F.aggregate(F.split(like, ""), start, lambda acc, c: F.struct(
        F.concat(acc["out"], F.when(c.rlike("[0-9]"), digits.substr(acc["at"], F.lit(1))).otherwise(c)).alias("out"),
        (acc["at"] + c.rlike("[0-9]").cast("int")).alias("at")), lambda acc: acc["out"])


def _characters(value: Column, seed: Column) -> Column:
    """Each digit and ASCII letter swapped for another of its kind; all else stays."""
    pick = lambda i, n: F.pmod(F.xxhash64(seed, i), F.lit(n)).cast("int")
    letter = lambda c, i, first: F.char(F.lit(ord(first)) + pick(i, 26))
    return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(c.rlike("[0-9]"), pick(i, 10).cast("string"))
                                    .when(c.rlike("[a-z]"), letter(c, i, "a")).when(c.rlike("[A-Z]"), letter(c, i, "A"))
                                    .otherwise(c)), "")


def _card(value: Column, seed: Column) -> Column:
    """A number of the same length and first digit whose last digit is a valid check digit."""
    body = F.concat(F.substring(value, 1, 1), _characters(value.substr(F.lit(2), F.length(value) - 2), seed))

    def check(digits: Column) -> Column:
        double = lambda d: 2 * d - F.when(d > 4, 9).otherwise(0)
        total = F.aggregate(F.transform(F.reverse(digits), lambda c, i: F.when(i % 2 == 0, double(c.cast("int")))
                                        .otherwise(c.cast("int"))), F.lit(0), lambda a, d: a + d)
        return F.pmod(10 - total % 10, F.lit(10)).cast("string")

    return F.concat(body, check(F.split(body, "")))


def _name(kind: str, value: Column, seed: Column, attempt: int) -> Column:
    """A made-up name in the value's script with its gender's ending, longer at later attempts."""
    def build(script: str) -> Column:
        pool = F.array(*map(F.lit, SYLLABLES[script]))
        parts = [F.get(pool, F.pmod(F.xxhash64(seed, F.lit(k)), F.lit(len(SYLLABLES[script]))).cast("int"))
                 for k in range(3 + attempt // 2)]
        return F.initcap(F.concat(*parts, F.lit(ENDINGS[kind][script])))
    return F.when(value.rlike(r"\p{IsCyrillic}"), build("cyrillic")).when(value.rlike(r"\p{IsGreek}"), build("greek")).otherwise(build("latin"))


def surrogate(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """The candidate that ``key`` gives for an entity at an attempt."""
    seed = F.sha2(F.concat_ws("\0", F.lit(key), kind, value, F.lit(attempt)), 256)
    octets = F.transform(F.split(value, r"\."), lambda _, i: (1 + F.pmod(F.xxhash64(seed, i), F.lit(254))).cast("string"))
    local, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    ending = F.substring_index(domain, ".", -1)
    host = domain.substr(F.lit(1), F.length(domain) - F.length(ending))
    country = F.regexp_extract(value, r"^\+[0-9]{1,3}(?=[ (])|^\+[0-9]", 0)
    # a short or bare address has few forms, so later attempts are longer
    more = _characters(F.lit("x" * max(0, attempt - 2)), F.sha2(seed, 256))
    out = F.when(kind == "email", F.concat(_characters(local, seed), more, F.lit("@"), _characters(
        host, F.sha2(F.concat_ws("\0", F.lit(key), domain), 256)), ending))  # a domain keeps its surrogate, too
    out = out.when(kind == "phone", F.concat(country, _characters(value.substr(F.length(country) + 1, F.length(value)), seed)))
    out = out.when(kind == "ip", F.array_join(octets, ".")).when(kind == "card", _card(value, seed))
    for name in ENDINGS:
        out = out.when(kind == name, _name(name, value, seed, attempt))
    return out


ASSIGNED = "kind string, value string, surrogate string"


def assign_surrogates(entities: DataFrame, key: str, folder: str) -> DataFrame:
    """``kind, value, surrogate`` for all different entities, no surrogate twice in a kind.

    A candidate that is an entity of its own, or is taken, sends its entity to the next attempt; of
    several that meet, the smallest value keeps it. Each attempt is a table below ``folder``.
    """
    spark, attempt, done = entities.sparkSession, 0, []
    entities.select("kind", "value").distinct().write.parquet(f"{folder}/entities")
    waiting = known = spark.read.schema("kind string, value string").parquet(f"{folder}/entities")
    while True:
        drawn = waiting.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), key, attempt))
        taken = known.select("kind", F.col("value").alias("surrogate"))
        for path in done:
            taken = taken.unionByName(spark.read.schema(ASSIGNED).parquet(path).select("kind", "surrogate"))
        free = drawn.join(taken, ["kind", "surrogate"], "left_anti")
        done.append(f"{folder}/attempt={attempt}")
        free.groupBy("kind", "surrogate").agg(F.min("value").alias("value")).select("kind", "value", "surrogate") \
            .write.parquet(done[-1])
        assigned = spark.read.schema(ASSIGNED).parquet(*done)
        waiting = known.join(assigned, ["kind", "value"], "left_anti")
        if waiting.isEmpty():
            return assigned
        attempt += 1


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every email address, phone number, IP address, card number and titled person's
    name in ``text`` replaced by its surrogate, the name also where it stands without the title.

    Args:
        docs: ``doc_id, text``, ids unique; all columns are kept. Null and empty texts, and texts
            without personal data, stay as they are.
        key: secret that makes the surrogates; the same key gives the same ones where none collide.

    Adds n_entities, the number of places replaced, in place of a column of that name. A name that is
    also a month stays where a number stands beside it.
    """
    folder = job_dir(docs.sparkSession, "surrogates")
    # searched once: all that follows reads the places from this narrow table
    docs.select("doc_id", personal_spans(F.coalesce("text", F.lit(""))).alias("_found")).write.parquet(f"{folder}/places")
    found = docs.sparkSession.read.parquet(f"{folder}/places")
    places = found.select("doc_id", F.explode("_found").alias("s")).select("doc_id", F.col("s.kind").alias("found_as"), "s.value").distinct()
    # a first name behind a title of either gender is the same name as behind a title that tells it
    told = places.where(F.col("found_as").isin("female_name", "male_name")).groupBy("value").agg(F.min("found_as").alias("told"))
    told = told.withColumn("found_as", F.lit("first_name"))
    places = places.join(told, ["found_as", "value"], "left").withColumn("kind", F.coalesce("told", "found_as"))
    assigned = assign_surrogates(places, key, folder)
    # at most one entry for each entity of a document
    maps = places.join(assigned, ["kind", "value"]).groupBy("doc_id").agg(F.map_from_entries(F.collect_list(
        F.struct(F.concat_ws(":", "found_as", "value"), "surrogate"))).alias("_surrogates"))

    def replacement(s: Column) -> Column:
        new = F.coalesce(F.element_at("_surrogates", F.concat_ws(":", s["kind"], s["value"])), F.lit(""))
        written = F.col("text").substr(s["start"] + 1, s["end"] - s["start"])
        return F.when(s["kind"] == "card", _grouped(new, written)).otherwise(new)

    text = replace_spans(F.col("text"), F.col("_found"), replacement)
    return (docs.join(found.join(maps, "doc_id", "left"), "doc_id", "left").withColumn("text", text)
            .withColumn("n_entities", F.size("_found").cast("long")).select(*[c for c in docs.columns if c != "n_entities"], "n_entities"))
