"""Replacing personal data by consistent stand-ins.

E-mail addresses, phone and card numbers, IP addresses and personal names are
found by pattern, names by a first name or a title before them.  Surnames have
stand-ins of their own, so "Mary Walker", "Ms. Walker" and a later "Walker" still
belong together.  A keyed hash of an entity's plain form (its digits, or its
lower-case letters) yields the stand-in, so one person keeps one stand-in in the
whole corpus, however a number is grouped.  Signs, lengths, letter case, script,
the gender of a first name and the check digit of a card stay as they were.  A
check over all entities gives new stand-ins to those that would coincide with
another stand-in or with real data.  All steps are Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arcmirror.llm.storage import stored
from arcmirror.sources.tables import read_table

#: First names by gender and script; a name gets another one of its line.
FIRST_NAMES = {
    "female latin": "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Maria Sophie Claire Julia Katharina Carmen Lucia "
                    "Emma Olivia Anna Laura Emily Hannah Alice Helen Nancy Lisa Margaret Sandra Ashley Emilia Ingrid Isabel Camille Chloé",
    "male latin": "James Robert John Michael David William Richard Joseph Thomas Daniel Pierre Hans Jürgen Carlos Javier Antoine Stefan "
                  "Charles Paul Mark George Steven Andrew Kevin Brian Edward Peter Henry Jack Oliver Lukas Miguel Pablo Louis Jacques",
    "female cyrillic": "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана",
    "male cyrillic": "Иван Дмитрий Сергей Андрей Алексей Николай Михаил Владимир",
}
#: Syllables of invented surnames.
SYLLABLES = {
    "latin": "ba de fo gu ha ke lo mi nor pel ras tan ver wil",
    "cyrillic": "ба де фо гу ка ле мо ни пе ра со та ве зи",
}

#: Words before a surname, with or without a full stop.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Señor Señora"

_NAMES = "|".join(name for names in FIRST_NAMES.values() for name in names.split())
EMAIL = r"(?<![\p{L}\p{N}_.%+-])[\p{L}\p{N}_.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"
ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"
_HEX = "[0-9A-Fa-f]{1,4}"
LONG_ADDRESS = (rf"(?<![\w:])(?:(?:{_HEX}:){{7}}{_HEX}|(?=[A-Fa-f]*\d)(?:{_HEX}:){{1,6}}:(?:{_HEX}(?::{_HEX}){{0,5}})?)(?![\w:])")
CARD = r"(?<![\w.+-])(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5})(?![\w-])"
PHONE = r"(?<![\w.+-])(?:\+\d(?:[ .()/-]{0,2}\d){7,14}|(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4})(?![\w-])"
SURNAME = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}+(?:-?\p{Lu}\p{Ll}+)*(?!\p{L})"
NAME = rf"(?<!\p{{L}})(?:(?:{_NAMES})(?: \p{{Lu}}\.)?|(?:{TITLES.replace(' ', '|')})\.?) {SURNAME}"
PATTERN = "|".join((EMAIL, ADDRESS, LONG_ADDRESS, CARD, PHONE, NAME))


def kind_of(entity: Column) -> Column:
    return (F.when(entity.contains("@"), "email").when(entity.rlike(f"^{NAME}$"), "name")
            .when(entity.rlike(r"^[\d.]+$") & (F.length(F.regexp_replace(entity, r"[^.]", "")) == 3) & entity.rlike(f"^{ADDRESS}$"), "address")
            .when(entity.rlike(f"^{LONG_ADDRESS}$"), "long address").when(entity.rlike(f"^{CARD}$"), "card").otherwise("phone"))


def surname_of(name: Column) -> Column:
    return F.regexp_extract(name, r"([^ ]+)$", 1)


def plain_form(kind: Column, entity: Column) -> Column:
    """What equal entities have in common, however they are written; of a name,
    the surname."""
    return F.when(kind.isin("phone", "card"), F.regexp_replace(entity, r"\D", "")).when(kind == "name", F.lower(surname_of(entity))).otherwise(F.lower(entity))


def _draw(seed: Column, k: Column, size: int) -> Column:
    """The ``k``-th keyed number below ``size``."""
    return F.pmod(F.xxhash64(seed, k), F.lit(size)).cast("int")


def _signs(plain: Column, seed: Column) -> Column:
    """Digits for digits and letters for letters."""
    letters, digits = F.lit("abcdefghijklmnopqrstuvwxyz"), F.lit("0123456789")
    return F.array_join(F.transform(F.split(plain, ""), lambda c, k:
        F.when(c.rlike("[0-9]"), F.substr(digits, _draw(seed, k, 10) + 1, F.lit(1)))
        .when(c.rlike(r"\p{L}"), F.substr(letters, _draw(seed, k, 26) + 1, F.lit(1))).otherwise(c)), "")


def _luhn(digits: Column) -> Column:
    """The Luhn sum of a digit string, modulo 10; the last digit counts once."""
    twice = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), lambda c, k: F.when(
        k % 2 == 1, twice(c.cast("int"))).otherwise(c.cast("int"))), F.lit(0), lambda a, b: a + b) % 10


def stand_in(kind: Column, plain: Column, key: str, attempt: Column) -> Column:
    """A stand-in for each plain form, by kind."""
    seed = F.sha2(F.concat_ws("|", F.lit(key), kind, plain, attempt.cast("string")), 256)
    domain = F.regexp_extract(plain, r"@(.*)$", 1)
    labels = F.split(domain, r"\.")
    host = F.array_join(F.transform(labels, lambda label, k: F.when(
        (k == F.size(labels) - 1) | (label == "example"), label).otherwise(_signs(label, F.sha2(F.concat(F.lit(f"{key}|host|"), label), 256)))), ".")
    email = F.concat(_signs(F.regexp_extract(plain, "^([^@]*)@", 1), seed), F.lit("@"), host)
    numbers = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda k: (_draw(seed, k, 223) + 1).cast("string")), ".")
    card = F.concat(F.substr(plain, F.lit(1), F.lit(1)), _signs(F.substr(plain, F.lit(2), F.length(plain) - 2), seed))
    card = F.concat(card, ((_luhn(plain) - _luhn(F.concat(card, F.lit("0"))) + 10) % 10).cast("string"))
    phone = F.concat(F.substr(plain, F.lit(1), F.lit(1)), _signs(F.substr(plain, F.lit(2)), seed))
    hexadecimal = F.array_join(F.transform(F.split(plain, ""), lambda c, k: F.when(
        c == ":", c).otherwise(F.substr(F.lit("123456789abcdef"), _draw(seed, k, 15) + 1, F.lit(1)))), "")

    def surname(script: str) -> Column:
        parts = SYLLABLES[script].split()
        return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3) + attempt), lambda k: F.element_at(
            F.array(*map(F.lit, parts)), _draw(seed, k, len(parts)) + 1)), "")

    name = F.when(plain.rlike(r"\p{IsCyrillic}"), surname("cyrillic")).otherwise(surname("latin"))
    return (F.when(kind == "email", email).when(kind == "address", numbers).when(kind == "card", card).when(kind == "long address", hexadecimal)
            .when(kind == "name", name).otherwise(phone))


def first_name(entity: Column, other: Column) -> Column:
    """What stands before the surname: a title as it is, a first name as another
    one of its line.  The surname decides how far along the line, so two first
    names before one surname stay different."""
    before = F.regexp_extract(entity, r"^(.*) [^ ]+$", 1)
    first, out = F.split(before, " ")[0], before
    for names in FIRST_NAMES.values():
        line = F.array(*map(F.lit, names.split()))
        size = len(names.split())
        moved = F.element_at(line, ((F.array_position(line, first) + _draw(other, F.lit(0), size - 1)) % size + 1).cast("int"))
        out = F.when(first.isin(names.split()), F.concat(moved, F.substr(before, F.length(first) + 1))).otherwise(out)
    return out


def as_written(kind: Column, entity: Column, other: Column) -> Column:
    """The stand-in in the entity's own format: grouping, or letter case."""
    digits = F.transform(F.split(entity, ""), lambda c, k: F.when(c.rlike(r"\d"), F.substr(
        other, F.length(F.regexp_replace(F.substr(entity, F.lit(1), k + 1), r"\D", "")), F.lit(1))).otherwise(c))
    cased = F.when(entity == F.upper(entity), F.upper(other)).when(entity.rlike(r"^\p{Lu}"), F.initcap(other)).otherwise(other)
    name = F.concat_ws(" ", first_name(entity, other), F.initcap(other))
    return F.when(kind == "name", name).when(kind.isin("phone", "card"), F.array_join(digits, "")).when(kind == "address", other).otherwise(cased)


def assign(entities: DataFrame, key: str) -> DataFrame:
    """``kind``, ``plain`` and its ``other``, with no stand-in used twice or
    equal to a real entity.  Only clashing ones are drawn again, so nearly all
    stand-ins depend on the key and the entity alone."""
    chosen = entities.select("kind", "plain").distinct().withColumn("attempt", F.lit(0))
    while True:
        chosen = stored(chosen.withColumn("other", stand_in(F.col("kind"), F.col("plain"), key, F.col("attempt"))), "stand-ins")
        real = chosen.select("kind", F.col("plain").alias("other"), F.lit("").alias("first"))
        first = (chosen.groupBy("kind", "other").agg(F.min("plain").alias("first")).unionByName(real)
                 .groupBy("kind", "other").agg(F.min("first").alias("first")))
        checked = stored(chosen.join(first, ["kind", "other"]), "checked-stand-ins")
        if checked.where("first <> plain").isEmpty():
            return chosen.select("kind", "plain", "other")
        chosen = checked.select("kind", "plain", (F.col("attempt") + (F.col("first") != F.col("plain")).cast("int")).alias("attempt"))


def replace_personal_data(documents: DataFrame, key: str = "surrogates") -> DataFrame:
    """``doc`` (the row with its text rewritten) and ``n_replaced`` of each row.

    A surname that stands alone in a text with the full name is replaced too.
    Texts without personal data, null and empty ones stay as they are.  Whoever
    has ``key`` can test a guess, so keep it secret.
    """
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("doc"),
                            F.xxhash64(documents["text"]).alias("row"))
    entity = F.col("entity")
    found = stored(rows.select("row", F.explode(F.array_distinct(F.regexp_extract_all("doc.text", F.lit(PATTERN), F.lit(0)))).alias("entity"))
                   .distinct().withColumn("kind", kind_of(entity)).withColumn("plain", plain_form(F.col("kind"), entity)), "entities")
    swaps = (found.join(assign(found, key), ["kind", "plain"])
             .groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct(
                 "entity", as_written(F.col("kind"), entity, F.col("other"))))).alias("swaps"),
                                  F.array_sort(F.collect_set(F.when(F.col("kind") == "name", F.struct(
                                      F.concat(F.lit(r"(?<!\p{L})\Q"), surname_of(entity), F.lit(r"\E(?!\p{L})")).alias("surname"),
                                      F.initcap("other").alias("other"))))).alias("surnames")))
    between = F.split("doc.text", PATTERN, -1)
    entities = F.regexp_extract_all("doc.text", F.lit(PATTERN), F.lit(0))
    alone = F.transform("between", lambda piece: F.aggregate("surnames", piece, lambda t, n: F.regexp_replace(t, n.surname, n.other)))
    n_alone = F.aggregate("surnames", F.lit(0), lambda n, name: n + F.regexp_count(F.array_join("between", "\n"), name.surname))
    text = F.array_join(F.flatten(F.zip_with(alone, "entities", lambda a, b: F.array(
        a, F.coalesce(F.element_at("swaps", b), F.lit(""))))), "")
    return (rows.join(swaps, "row", "left")
            .withColumn("between", F.when(F.col("swaps").isNotNull(), between))
            .withColumn("entities", F.when(F.col("swaps").isNotNull(), entities))
            .select(F.when(F.col("swaps").isNull(), F.col("doc")).otherwise(F.col("doc").withField("text", text)).alias("doc"),
                    F.coalesce(F.when(F.col("swaps").isNotNull(), F.size("entities") + n_alone), F.lit(0)).alias("n_replaced")))


def private_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with stand-ins, and how many it has."""
    return replace_personal_data(read_table(spark, tables_dir, "documents")).select("doc.doc_id", "doc.text", "n_replaced")
