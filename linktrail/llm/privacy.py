"""Replacing personal data and secrets by surrogates of the same type and format.

A surrogate depends on a secret key and on the entity alone, so one person,
number or address gets one surrogate throughout the corpus. Letters stay letters
of the same script and kind, digits stay digits, given names keep their gender.
Surrogates that two entities share, or that are themselves in the corpus, are
drawn again until all are distinct. A name found once in a text is replaced
wherever one of its parts stands alone in that text, unless that part is also an
ordinary word. Long numbers that fail the check digit of payment cards, and
numbers of versions and sections, stay as they are.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktrail.session import work_dir

# Common given names: gender and script of a surrogate follow the name's list.
GIVEN_NAMES = {
    "female latin": "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Karen Sarah Nancy Margaret Emily Anna "
    "Laura Julia Sophie Claire Camille Ingrid Ursula Sabine Carmen Lucia Isabel Pilar Lisa Betty Sandra Ashley Kimberly "
    "Donna Michelle Carol Amanda Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Shirley Brenda "
    "Pamela Nicole Helen Samantha Katherine Christine Rachel Carolyn Janet Maria Catherine Heather Diane Olivia Emma "
    "Hannah Megan Andrea Monika Petra Heike Birgit Katharina Johanna Marie Nathalie Isabelle Sylvie Ana Teresa Elena",
    "male latin": "James Robert John Michael David William Richard Joseph Thomas Charles Daniel Matthew Peter Paul Hans "
    "Klaus Wolfgang Pierre Jacques Antoine Carlos Javier Miguel Pablo Kevin Brian George Edward Ronald Timothy Jason "
    "Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Steven Larry Justin Scott Brandon Benjamin Samuel Gregory "
    "Alexander Patrick Jack Dennis Jerry Tyler Aaron Adam Nathan Henry Douglas Kenneth Andrew Anthony Donald Mark Tom "
    "Jürgen Stefan Andreas Martin Markus Jean Michel Philippe Nicolas José Juan Luis Antonio Manuel Francisco",
    "female cyrillic": "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина",
    "male cyrillic": "Александр Сергей Дмитрий Андрей Алексей Иван Михаил Николай Владимир",
}
# Names that are also ordinary words: one that stands alone can begin a sentence or name a month.
ORDINARY_NAMES = (
    "April August May June March Winter Summer Day Young Old Long Short Small Little Strong Good Rich Wise White Black Brown "
    "Green Gray Grey Red Hill Wood Woods Stone Rose Lake Rivers Field Fields Banks Church Park Parks Moon King Hope Faith Joy "
    "Will Love Price Power West North East South Street Ball Case Cross Page Post Best Noble"
).split()
TITLES = r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora)\.?"
GIVEN = "|".join(" ".join(GIVEN_NAMES.values()).split())
# Scripts whose words are written without a space before a foreign word or number.
JOINED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}ー\p{IsHangul}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
START = rf"(?<![\p{{L}}\p{{N}}&&[^{JOINED}]])"
# A part of a name that can stand alone; single letters cannot.
NAME_WORD = START + r"\p{Lu}[\p{L}\p{M}]++"
# Words that begin a sentence or a heading's next part, not a name.
NO_NAME = r"(?!(?:The|And|Of|In|On|At|For|To|With|From|By|Is|Was|Has|He|She|It|They|We|You|But|Or|An|As|If|This|That|When|Der|Die|Das|Und|Er|Sie|Le|Les|Et|El|Los|Y)(?!\p{L}))"
CAPITALISED = r"\p{Lu}[\p{L}\p{M}]*+(?:['’-]\p{Lu}[\p{L}\p{M}]*+)*+"
PARTICLE = r"(?:von|van|vom|zu|de|del|della|der|den|di|da|dos|du|la|le|al|bin|ben|ibn) "
NEXT_NAMES = rf"(?: (?:{PARTICLE}){{0,3}}+{NO_NAME}(?:\p{{Lu}}\.(?= \p{{Lu}})|{CAPITALISED}))"
# Words before a number with dots that is no address.
NUMBERED = (
    r"(?:version|versión|release|build|firmware|ver\.?|v\.?|section|sect?\.?|sección|abschnitt|chapter|chapitre|capítulo|kapitel"
    r"|clause|paragraph|article|figure|table|§)"
)
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
SECRET_NAME = r"(?i:password|passwd|secret|token|api[_-]?key)\s{0,3}[=:]"

MAIL_TEXT = rf"[\p{{L}}\p{{M}}\p{{N}}_.%+\-&&[^{JOINED}]]"
MAIL_HOST = rf"(?:[\p{{L}}\p{{M}}\p{{N}}_\-&&[^{JOINED}]]++|[{JOINED}]++)"

PATTERNS = (
    rf"(?:{MAIL_TEXT}++|[{JOINED}]{{1,64}}+)@{MAIL_HOST}(?:\.{MAIL_HOST})+",  # mail address
    SECRET_NAME + r"""\s{0,3}["']?[A-Za-z0-9+/_-]{8,}""",
    rf"(?<!\d\.)(?<!(?<!\p{{L}})(?iu:{NUMBERED})[ :]{{0,2}})(?:{OCTET}\.){{3}}{OCTET}(?!\.?\d)",  # internet address
    r"[2-6]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{5})(?!\d)",  # payment card, if its check digit is right
    r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)",  # phone with country code
    r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\d)",  # phone without
    r"\d{3}-\d{2}-\d{4}(?!\d)",  # social security number
    rf"{TITLES}(?: {TITLES}(?= ))*+{NEXT_NAMES}++",
    rf"(?:{GIVEN})(?:-{CAPITALISED})?{NEXT_NAMES}++",
)
# An entity starts where no word or number is under way. What its first character
# can be comes first, which spares most attempts.
PERSONAL = (
    START + r"(?:(?=[\d+(])(?:" + "|".join(PATTERNS[2:7]) + r")|(?=\p{Lu})(?:" + "|".join(PATTERNS[7:]) + ")|"
    r"(?=[aApPsStT])" + PATTERNS[1] + "|" + PATTERNS[0] + ")"
)
# Cheap signs, at least one of which is in every text with an entity.
SIGNS = (
    r"[0-9][0-9 ().-]{5}",
    r"(?=[A-ZÀ-ÞА-Я])(?:" + TITLES + "|(?:" + GIVEN + rf")(?:-{CAPITALISED})?) (?:{PARTICLE}|\p{{Lu}})",
    r"[=:]\s{0,3}[\"']?[A-Za-z0-9+/_-]{8}",
)

# Characters that stand in for one another.
KINDS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "AEIOU",
    "BCDFGHJKLMNPQRSTVWXYZ",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "АЕИОУЭЮЯ",
    "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    "äöüáéíóúàèìòùâêîôûëïãõåæøœ",
    "çñßšžčřłśćńźżýğş",
    "ÄÖÜÁÉÍÓÚÀÈÌÒÙÂÊÎÔÛËÏÃÕÅÆØŒ",
    "ÇÑŠŽČŘŁŚĆŃŹŻÝĞŞ",
    "αεηιουωάέήίόύώ",
    "βγδζθκλμνξπρσςτφχψ",
    "ΑΕΗΙΟΥΩΆΈΉΊΌΎΏ",
    "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
)


def kind_of(entity: Column) -> Column:
    """The type of an entity that ``PERSONAL`` found; null for a long number that is no payment card."""
    digits = F.regexp_replace(entity, r"\D", "")
    is_card = entity.rlike(r"^[\d -]+$") & (F.length(digits) > 12)
    return (
        F.when(is_card & (with_check_digit(digits) != digits), F.lit(None))
        .when(entity.rlike("^" + SECRET_NAME), "secret")
        .when(entity.contains("@"), "email")
        .when(entity.rlike(r"^(?:\d+\.){3}\d+$"), "ip")
        .when(entity.rlike(r"\d"), "number")
        .otherwise("name")
    )


def canonical_form(entity: Column, kind: Column) -> Column:
    """What all spellings of one entity share: a number's digits, a name in small letters."""
    digits = F.regexp_replace(entity, r"\D", "")
    return (
        F.when(kind == "secret", F.regexp_extract(entity, "[A-Za-z0-9+/_-]+$", 0))
        .when(kind == "email", F.lower(entity))
        .when(kind == "number", F.regexp_replace(digits, r"^1(?=\d{10}$)", ""))
        .when(kind == "name", F.lower(entity))
        .otherwise(entity)
    )


def parts_of(entity: Column, kind: Column) -> Column:
    """What is replaced on its own: each part of a name, or else the whole entity."""
    names = F.regexp_replace(entity, rf"^(?:{TITLES} )+(?=\P{{Ll}}|{PARTICLE})", "")
    parts = F.regexp_extract_all(names, F.lit(NAME_WORD), F.lit(0))
    return F.when((kind == "name") & (F.size(parts) > 0), parts).otherwise(F.array(entity))


def renamed(text: Column, names: Column) -> Column:
    """``text`` with each word that is a key of ``names`` replaced by its value, also in capitals."""

    def new(word: Column) -> Column:
        in_capitals = F.when(word == F.upper(word), F.upper(F.try_element_at(names, F.initcap(word))))
        return F.coalesce(F.try_element_at(names, word), in_capitals, word, F.lit(""))

    words = F.regexp_extract_all(text, F.lit(NAME_WORD), F.lit(0))
    mended = F.zip_with(F.split(text, NAME_WORD, -1), words, lambda a, b: F.concat(a, new(b)))
    return F.when(F.size(names) > 0, F.array_join(mended, "")).otherwise(text)


def listed_names(key: str) -> dict[str, str]:
    """The surrogate of each listed given name: the next one of its list in an order drawn by ``key``."""
    pairs = {}
    for pool in GIVEN_NAMES.values():
        order = sorted(pool.split(), key=lambda name: hashlib.sha256(f"{key}\x01{name}".encode()).digest())
        pairs |= zip(order, order[1:] + order[:1])
    return pairs


def swapped(text: Column, seed: Column) -> Column:
    """Each letter and digit replaced by one of its kind, chosen by the seed and its place."""

    def swap(c: Column, i: Column) -> Column:
        out = c
        for kind in KINDS:
            pick = F.substring(F.lit(kind), (F.pmod(F.xxhash64(seed, i), F.lit(len(kind))) + 1).cast("int"), F.lit(1))
            out = F.when(F.instr(F.lit(kind), c) > 0, pick).otherwise(out)
        return F.when(c == "", c).otherwise(out)

    return F.array_join(F.transform(F.split(text, ""), swap), "")


def with_check_digit(digits: Column) -> Column:
    """A card number whose last digit is right by Luhn's rule."""
    n = F.length(digits)

    def worth(i: Column) -> Column:
        d = F.substring(digits, i, F.lit(1)).cast("int")
        return F.when((n - i) % 2 == 1, F.when(d > 4, 2 * d - 9).otherwise(2 * d)).otherwise(d)

    total = F.aggregate(F.sequence(F.lit(1), n - 1), F.lit(0), lambda acc, i: acc + worth(i))
    return F.concat(F.substring(digits, F.lit(1), n - 1), ((10 - total % 10) % 10).cast("string"))


def surrogate_of(key: str) -> Column:
    """Surrogate of a canonical form, beside columns ``kind, canonical, attempt``.

    From the third attempt on, texts also grow, so that short ones never run out.
    """
    kind, canonical, attempt = F.col("kind"), F.col("canonical"), F.col("attempt")
    seed = F.sha2(F.concat_ws("\x01", F.lit(key), kind, canonical, attempt.cast("string")), 256)
    letters = F.translate(F.substring(seed, F.lit(1), attempt), "0123456789", "ghijklmnop")
    longer = F.when(attempt > 2, letters).otherwise("")
    domain = F.sha2(F.concat_ws("\x01", F.lit(key), F.substring_index(canonical, "@", -1)), 256)

    def part(i: int, n: int) -> Column:
        return F.pmod(F.xxhash64(seed, F.lit(i)), F.lit(n)).cast("string")

    return (
        # Reserved names and addresses, which belong to nobody.
        F.when(
            kind == "email",
            F.concat(swapped(F.regexp_replace(F.substring_index(canonical, "@", 1), r"[^\x00-\x7f]", "x"), seed), longer, F.lit("@mail-"), F.substring(domain, 1, 8), F.lit(".example")),
        )
        .when(kind == "ip", F.concat_ws(".", (F.lit(240) + part(0, 16).cast("int")).cast("string"), part(1, 256), part(2, 256), part(3, 256)))
        .when((kind == "number") & (F.length(canonical) > 12), with_check_digit(swapped(canonical, seed)))
        .when(kind == "number", swapped(canonical, seed))
        .otherwise(F.concat(swapped(canonical, seed), longer))
    )


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each ``kind, canonical``; no two are equal, and none is an entity itself.

    Of entities that drew the same surrogate, the one that drew first keeps it, and
    the others draw again. Each round is written to shared storage.
    """
    spark = entities.sparkSession
    # Drawing costs far more than the size of the rows suggests.
    entities = entities.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "kind", "canonical")

    def stored(df: DataFrame) -> DataFrame:
        path = work_dir(spark, "surrogates")
        df.write.parquet(path)
        return spark.read.parquet(path)

    real = entities.select("kind", F.col("canonical").alias("surrogate"), F.lit(True).alias("real"))
    drawn = stored(entities.withColumn("attempt", F.lit(0)).withColumn("surrogate", surrogate_of(key)))
    while True:
        first = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "canonical")).alias("first"))
        judged = drawn.join(first, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
        again = F.col("real").isNotNull() | (F.col("canonical") != F.col("first.canonical"))
        judged = judged.select("kind", "canonical", "attempt", "surrogate", again.alias("again"))
        if judged.where("again").isEmpty():
            return drawn.select("kind", "canonical", "surrogate")
        judged = judged.withColumn("attempt", F.col("attempt") + F.col("again").cast("int"))
        fresh = F.when(F.col("again"), surrogate_of(key)).otherwise(F.col("surrogate"))
        drawn = stored(judged.withColumn("surrogate", fresh).drop("again"))


def written_like(key: str) -> Column:
    """The surrogate in the format of the text, beside ``entity, kind, canonical, surrogate``."""
    entity, kind, surrogate = F.col("entity"), F.col("kind"), F.col("surrogate")

    def digit(c: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substring(entity, F.lit(1), i + 1), r"\D", ""))
        kept = F.length(F.regexp_replace(entity, r"\D", "")) - F.length(surrogate)  # a country code
        return F.when(c.rlike(r"\d") & (before > kept), F.substring(surrogate, before - kept, F.lit(1))).otherwise(c)

    capital = F.concat(F.upper(F.substring(surrogate, 1, 1)), F.substring(surrogate, F.lit(2), F.length(surrogate)))
    in_capitals = (F.length(entity) > 1) & (entity == F.upper(entity))
    listed = F.create_map(*(F.lit(x) for pair in listed_names(key).items() for x in pair))
    plain = F.coalesce(F.try_element_at(listed, F.initcap(entity)), capital)
    name = F.when(in_capitals, F.upper(plain)).otherwise(plain)
    return (
        F.when(kind == "number", F.array_join(F.transform(F.split(entity, ""), digit), ""))
        .when(kind == "secret", F.concat(F.substring(entity, F.lit(1), F.length(entity) - F.length("canonical")), surrogate))
        .when(kind == "name", name)
        .otherwise(surrogate)
    )


def replace_personal_data(docs: DataFrame, key: str, count_column: str | None = None) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced; all other columns and all rows stay.

    ``key`` is the secret that surrogates depend on. Null texts stay null. With
    ``count_column``, a column of that name tells how many entities were replaced;
    parts of a name that stand alone elsewhere in the text are not counted again.
    An empty ``key`` is refused, since anybody could then undo the surrogates.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    spark = docs.sparkSession
    rows = docs.select(F.struct("*").alias("row"))
    text = F.col("row.text")
    likely = F.contains(text, F.lit("@"))
    for sign in SIGNS:
        likely = likely | text.rlike(sign)
    holds = F.coalesce(likely & text.rlike(PERSONAL), F.lit(False))
    # Names a row's text for the join below; equal rows have equal surrogates.
    row_id = F.concat_ws("-", F.col("row.doc_id").cast("string"), F.md5(text))
    path = work_dir(spark, "entities")
    (
        rows.where(likely)
        .select("row", F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)).alias("found"))
        .where(F.size("found") > 0)
        .select(row_id.alias("row_id"), F.posexplode("found").alias("at", "whole"))
        .withColumn("kind", kind_of(F.col("whole")))
        .withColumn("entity", F.explode(parts_of(F.col("whole"), F.col("kind"))))
        .withColumn("canonical", canonical_form(F.col("entity"), F.col("kind")))
        .write.parquet(path)
    )
    found = spark.read.parquet(path)
    surrogates = distinct_surrogates(found.where("kind IS NOT NULL").select("kind", "canonical").distinct(), key)
    is_name = F.coalesce(F.col("kind") == "name", F.lit(False))
    value = F.when(F.col("kind").isNull(), F.col("whole")).otherwise(written_like(key))
    part = F.struct(
        "at",
        F.when(is_name, F.col("whole")).alias("name"),
        F.when(~is_name, F.col("value")).alias("value"),
        F.col("kind").isNotNull().alias("replaced"),
    )
    values = (
        found.join(surrogates, ["kind", "canonical"], "left")
        .withColumn("value", value)
        .select("row_id", part.alias("part"), F.when(is_name, F.struct("entity", "value")).alias("name"))
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_set("part")).alias("parts"), F.map_from_entries(F.collect_set("name")).alias("names"))
    )
    pieces = F.split(text, PERSONAL, -1)
    alone = F.map_filter("names", lambda name, _: ~F.initcap(name).isin(ORDINARY_NAMES))
    mended = F.zip_with(
        pieces,
        F.col("parts"),
        lambda a, b: F.concat(renamed(a, alone), F.coalesce(renamed(b["name"], F.col("names")), b["value"], F.lit(""))),
    )
    changed = rows.where(holds).withColumn("row_id", row_id).join(values, "row_id")
    count = F.size(F.filter("parts", lambda p: p["replaced"]))
    changed = changed.select(F.col("row").withField("text", F.array_join(mended, "")).alias("row"), count.alias("count"))
    result = rows.where(~holds).select("row", F.lit(0).alias("count")).unionByName(changed)
    counted = [F.col("count").alias(count_column)] if count_column else []
    return result.select("row.*", *counted)
