"""Replace personal data by surrogates of the same type and form.

A keyed hash picks each surrogate, so the same entity gets the same one in every
document.  Before texts are changed, all entities of the corpus are compared:
where two would share a surrogate, or one would equal a real entity, one of
them draws again.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.session import saved, ship_package
from loomstat.sources.tables import read_table

TITLES = {"m": "Mr|Herr|Monsieur|Señor|Господин", "f": "Mrs|Ms|Miss|Frau|Madame|Señora|Госпожа"}
#: Names by gender and script.
NAMES = {
    ("m", "latin"): "Adam Bruno Carlo David Emil Felix Georg Henri Ivan Jonas Karl Leon Marco Nils Oscar Paul Remy Simon Tom Victor".split(),
    ("f", "latin"): "Anna Berta Clara Diana Emma Flora Greta Helen Irene Julia Karla Laura Maria Nora Olga Paula Rosa Sofia Tina Vera".split(),
    ("m", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Семён".split(),
    ("f", "cyrillic"): "Анна Белла Вера Галина Дарья Елена Жанна Инна Клара Лидия Мария Нина Ольга Полина Раиса".split(),
}
NAMES |= {
    ("m", "greek"): "Ανδρέας Γιώργος Δημήτρης Κώστας Λεωνίδας Μιχάλης Νίκος Πέτρος Σπύρος Στέφανος".split(),
    ("f", "greek"): "Άννα Βασιλική Δήμητρα Ελένη Ιωάννα Κατερίνα Μαρία Νίκη Σοφία Χριστίνα".split(),
    ("m", "han"): list("伟强磊军勇杰涛明超刚"), ("f", "han"): list("芳娜敏静丽艳娟霞秀玲"),
}
#: Letters of the syllables that lengthen a name, and its last letters for a man and a woman.
SYLLABLES = {"latin": ("bdfglmnrstvz", "aeiou", "n", "na"), "cyrillic": ("бвгдзлмнрст", "аеиоу", "н", "на"), "greek": ("βγδλμνπρστ", "αειο", "ς", "να"),
             "han": ("王李张刘陈杨黄赵吴周", "国文志建海云春雪梅林", "", "")}
SCRIPTS = {"latin": "[A-Za-zÀ-ɏḀ-ỿ]", "cyrillic": "[Ѐ-ԯ]", "greek": "[Ͱ-Ͽἀ-῿]", "han": "[㐀-鿿]"}
#: Given names that mark a person without a title when another capitalised word follows.
GIVEN = {
    "man": "Alexander Andrew Anthony Antonio Benjamin Brian Carlos Charles Christopher Daniel David Edward Eric Francisco Frank George Hans Henry "
           "Jack Jacob James Jason Jean Jeffrey John Jonathan Joseph José Juan Jürgen Kevin Klaus Larry Luis Manuel Matthew Michael Michel Nicholas "
           "Patrick Paul Peter Philippe Pierre Richard Robert Ronald Ryan Samuel Scott Stefan Stephen Steven Thomas Timothy William Wolfgang",
    "woman": "Amanda Amy Andrea Angela Anna Barbara Brigitte Carmen Carol Catherine Christine Claudia Cynthia Deborah Donna Elizabeth Emily Emma "
             "Gabriele Helen Isabel Jane Janet Jennifer Jessica Julie Karen Kathleen Laura Linda Lisa Lucía Margaret Maria María Marie Martha Mary "
             "Melissa Michelle Monika Nancy Nathalie Nicole Pamela Patricia Petra Rachel Rebecca Ruth Sabine Sandra Sarah Sharon Stephanie Susan Teresa Ursula",
}
#: Calling codes of countries: one or two digits as listed, else three.
CALLING_CODE = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}|\d+)")
LOWER = "".join(c for c in map(chr, range(0x2000)) if c.islower())
#: A word that starts with a capital or a letter without case, but for the English "I".
CAPITALISED = rf"(?!I\b(?!\.))(?![{LOWER}])[^\W\d_]+"
PARTICLE = r"(?:(?:van|von|vom|der|den|de|del|della|di|da|dos|du|la|le|ter|ten|zu|zur|bin|ibn|al|el|y|af|av) |(?:d|l|al|el)['’-])"
#: All capitalised words in a row, with particles and initials between them; else the one word that follows the title.
NAME = (rf"{PARTICLE}*{CAPITALISED}(?:(?:(?<=\b[^\W\d_])\. ?| |['’-]){PARTICLE}*(?!(?:{TITLES['m']}|{TITLES['f']})\b){CAPITALISED})*"
        r"|[^\W\d_]+")
#: What may follow a phone number after a space and is no group of it: an address, a secret or a card number.
OTHER = r"[\w.+-]+@[\w-]|(?:\d{1,3}\.){3}\d|[0-9a-fA-F]{40}(?![0-9a-fA-F])|\d{4}(?:[ -]?\d{4}){3}(?!\w)"
#: A given name and up to two more words, with initials and particles between them.
UNTITLED = rf"(?:{{}})(?: [A-Z]\.)?(?: {PARTICLE}*{CAPITALISED}){{{{1,2}}}}"
STREET = "Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Dr|Boulevard|Blvd|Court|Ct|Square"
PATTERN = re.compile("|".join((
    r"(?P<email>[\w.+-]++@[\w-]+(?:\.[\w-]+)+)",
    r"(?P<ip>(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w.]*\w))",
    # numbers under +1 have ten more digits; others have two or three groups after the area code
    r"(?P<phone>\+1[ -]?(?:\(\d{3}\)|\d{3})[ -]?\d{3}[ -]?\d{4}(?!\d)"
    rf"|\+\d{{1,3}}[ -]?\(?\d{{2,4}}\)?(?:[ -]?\d{{2,4}}(?!\.\d)){{2}}(?:[ -]?(?!{OTHER})\d{{2,4}}(?!\.\d))?(?!\d))",
    r"(?P<card>(?<![\w.])\d{4}(?:[ -]?\d{4}){3}(?!\w))",
    r"(?P<secret>(?<![0-9a-fA-F])[0-9a-fA-F]{40}(?![0-9a-fA-F]))",
    # all others begin where a word does, which is asked once
    r"(?<!\w)(?:" + "|".join((
        r"(?P<iban>[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z0-9]{4}){2,6}(?: ?\d[A-Z0-9]{0,2})?(?!\w))",
        r"(?P<ssn>(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-]))",
        rf"(?P<street>(?<![\w.,])\d{{1,5}}[A-Za-z]?(?: [A-Z][a-z]+){{1,3}} (?:{STREET})(?!\w)"
        r"|[A-ZÄÖÜ][a-zäöüß]+(?:straße|strasse|weg|platz|gasse|allee) \d{1,4}[a-z]?(?!\w))",
        rf"(?:(?:{TITLES['m']})\.? (?P<man>{NAME})|(?:{TITLES['f']})\.? (?P<woman>{NAME}))",
        r"(?=[A-Z]\w+ )(?:" + "|".join(f"(?P<untitled_{kind}>{UNTITLED.format(names.replace(' ', '|'))})" for kind, names in GIVEN.items()) + ")",
    )) + ")",
)))
#: The O of O'Brien stays.
PART = re.compile(rf"(?<![^\W\d_])(?!\w['’]){CAPITALISED}")
#: Also finds words that may be part of a name given elsewhere in the text; a single letter only as an initial.
PATTERN_WITH_PARTS = re.compile(rf"{PATTERN.pattern}|(?P<part>(?<!\w){CAPITALISED}(?!\w)(?:(?<=\w\w)|(?=\. ?\w)))")


def _draws(key: bytes, kind: str, entity: str, turn: int) -> Iterator[int]:
    """An endless row of numbers from 0 to 255 that hangs on the key and the entity."""
    block = 0
    while True:
        yield from hmac.new(key, f"{kind}|{entity}|{turn}|{block}".encode(), hashlib.sha256).digest()
        block += 1


def _with_check_digit(digits: str) -> str:
    """The card number with its last digit changed so that the checksum of card issuers holds."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(d for d in reversed(digits[:-1]) if d.isdigit())]
    return digits[:-1] + str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def _with_iban_check(iban: str) -> str:
    """The account number with its third and fourth character changed so that its checksum holds."""
    moved = "".join(c for c in iban[4:] + iban[:2] if c != " ") + "00"
    return f"{iban[:2]}{98 - int(''.join(str(int(c, 36)) for c in moved)) % 97:02d}{iban[4:]}"


def _name(pick, kind: str, entity: str, turn: int) -> str:
    """A name of the entity's script; each turn adds a syllable, so there are enough for any number of people."""
    script = next((name for name, letter in SCRIPTS.items() if re.match(letter, entity)), None)
    if script is None:  # letters from the same stretch of the character table keep any other script
        near = lambda c: [x for x in map(chr, range(ord(c) & ~31, (ord(c) | 31) + 1)) if x.isalpha() and x.islower() == c.islower()]
        letters = entity + entity[-1] * turn
        return "".join(own[pick(len(own))] if (own := near(c)) else c for c in letters)
    names, (first, second, man, woman) = NAMES["m" if kind == "man" else "f", script], SYLLABLES[script]
    name = names[pick(len(names))] + "".join(first[pick(len(first))] + second[pick(len(second))] for _ in range(turn))
    if turn:
        name += man if kind == "man" else woman
    return name.upper() if entity.isupper() and len(entity) > 1 else name


def surrogate(key: bytes, kind: str, entity: str, turn: int = 0) -> str:
    """A replacement of the same type: letters, digits and signs stay in place, upper and lower case too.

    A name keeps its gender and script, a phone number its country, a card or bank account number a valid
    checksum, a street its kind; an address keeps a reserved domain; numbers of an IP address stay under 256.
    """
    draws = _draws(key, kind, entity.lower() if kind == "secret" else entity, turn)
    pick = lambda n: (next(draws) << 16 | next(draws) << 8 | next(draws)) % n
    if kind in ("man", "woman"):
        return _name(pick, kind, entity, turn)
    if kind == "ip":
        return ".".join(str(pick(256)) for _ in range(4))
    if kind == "secret":  # one value in either case keeps one surrogate
        drawn = ["0123456789abcdef"[pick(16)] for _ in entity]
        return "".join(d.upper() if c.isupper() or entity.isupper() else d for c, d in zip(entity, drawn))
    if kind == "ssn":
        return f"{1 + pick(665):03d}-{1 + pick(99):02d}-{1 + pick(9999):04d}"
    if kind == "street":
        number = lambda m: str(1 + pick(10 ** max(2, len(m[0])) - 1))
        if entity[0].isdigit():
            house, kept = re.match(r"\d+", entity), entity.rpartition(" ")[2]
            return f"{number(house)}{entity[house.end():].partition(' ')[0]} {_name(pick, 'man', 'A', turn + 1)} {kept}"
        kept = re.search(r"(straße|strasse|weg|platz|gasse|allee) ", entity)
        return f"{_name(pick, 'man', 'A', turn + 1)}{kept[0]}{re.sub('[0-9]+', number, entity[kept.end():])}"
    letters = "abcdefghijklmnopqrstuvwxyz"
    local, at, _ = entity.partition("@")
    fixed = {"phone": lambda: CALLING_CODE.match(entity).end(), "iban": lambda: 4, "card": lambda: 1}.get(kind, lambda: 0)()
    drawn = local[:fixed] + "".join(str(pick(10)) if c.isdigit() else letters[pick(len(letters))] if c.isalnum() else c for c in local[fixed:])
    if kind == "iban":
        return _with_iban_check(drawn.upper())
    if kind == "card":
        return _with_check_digit(drawn)
    # short local parts leave few choices, so later turns add a letter
    return drawn + ("".join(letters[pick(26)] for _ in range(turn)) + "@mail.example" if at else "")


def _parts(name: str) -> list[re.Match]:
    """The words of a name that are replaced: the capitalised ones, or all of a name without any."""
    return list(PART.finditer(name)) or [re.match(".+", name)]


def _known_as(word: str) -> str:
    """The form under which a word of a name has its surrogate, the same for SMITH and Smith."""
    return word if word[0] in LOWER else word.capitalize()


def _kind(found: re.Match) -> str:
    return found.lastgroup.removeprefix("untitled_")


def _entities_of(text: str) -> Iterator[tuple[str, str]]:
    for m in PATTERN.finditer(text):
        if _kind(m) in ("man", "woman"):
            yield from ((_kind(m), _known_as(part[0])) for part in _parts(m[m.lastgroup]))
        else:
            yield m.lastgroup, m[m.lastgroup]


def _with_surrogates(text: str, known: dict[tuple[str, str], str]) -> tuple[str, int]:
    """The text with its entities replaced, and their number.

    Words of a name after a title are replaced wherever they recur.  One that a man and a woman share goes with
    the name it stands in, and alone with the first of them.
    """
    kinds: dict[str, str] = {}
    for kind, entity in _entities_of(text):
        if kind in ("man", "woman") and entity[0] not in LOWER:
            kinds.setdefault(entity, kind)
    out, done, found, last, last_kind = [], 0, 0, 0, ""
    for m in (PATTERN_WITH_PARTS if kinds else PATTERN).finditer(text):
        kind, (start, stop) = _kind(m), m.span(m.lastgroup)
        if kind not in ("man", "woman", "part"):
            pieces = [(start, stop, known[kind, m[kind]])]
        else:
            pieces = []
            for part in _parts(m[m.lastgroup]):
                word, own = _known_as(part[0]), kind
                if kind == "part":
                    own = last_kind if text[last:start] in (" ", ". ", "-") and (last_kind, word) in known else kinds.get(word)
                    if own is None:
                        continue
                new = known[own, word]
                pieces.append((start + part.start(), start + part.end(), new.upper() if part[0].isupper() and len(part[0]) > 1 else new))
                last, last_kind = start + part.end(), own
        for a, z, new in pieces:
            out += text[done:a], new
            done, found = z, found + 1
    return "".join(out) + text[done:], found


def _entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(key, *entity) for key, text in zip(batch.column("_key").to_pylist(), batch.column("text"))
                for entity in _entities_of(text.as_py() or "")]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*set(rows))], names=["_key", "kind", "entity"])


def _surrogates(key: bytes):
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, entities, turns = (batch.column(c).to_pylist() for c in ("kind", "entity", "turn"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([surrogate(key, *x) for x in zip(kinds, entities, turns)], pa.string())],
                                             names=["kind", "entity", "turn", "surrogate"])
    return draw


def assign_surrogates(entities: DataFrame, key: bytes, most_turns: int = 50) -> DataFrame:
    """``kind, entity, surrogate``, distinct for distinct entities and never equal to one of them.

    Raises ValueError if some names still clash after ``most_turns`` draws.
    """
    entities = saved(entities.select("kind", "entity").distinct(), "surrogates")
    drawn = "kind string, entity string, turn int, surrogate string"
    now = saved(entities.withColumn("turn", F.lit(0)).mapInArrow(_surrogates(key), drawn), "surrogates")
    for _ in range(most_turns):
        owners = now.groupBy("surrogate").agg(F.min(F.struct("turn", "kind", "entity")).alias("owner"))
        # a later turn never takes what an earlier one holds, so settled entities stay settled
        real = entities.select(F.col("entity").alias("surrogate")).distinct().withColumn("real", F.lit(True))
        clash = F.coalesce("real", F.lit(False)) | (F.struct("turn", "kind", "entity") != F.col("owner"))
        marked = saved(now.join(owners, "surrogate").join(real, "surrogate", "left").select("kind", "entity", "turn", "surrogate", clash.alias("clash")), "surrogates")
        if marked.where("clash").isEmpty():
            return marked.select("kind", "entity", "surrogate")
        again = marked.where("clash").select("kind", "entity", (F.col("turn") + 1).alias("turn")).mapInArrow(_surrogates(key), drawn)
        now = saved(marked.where("NOT clash").drop("clash").unionAll(again), "surrogates")
    raise ValueError(f"surrogates still clash after {most_turns} draws")


def _replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts = [], []
        for text, pairs in zip(batch.column("text").to_pylist(), batch.column("pairs").to_pylist()):
            known, found = {(p["kind"], p["entity"]): p["surrogate"] for p in pairs or ()}, 0
            if known:
                text, found = _with_surrogates(text, known)
            texts.append(text)
            counts.append(found)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64())], names=["id", "text", "n_replaced"])


def replace_personal_data(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, text, n_replaced`` with all e-mail, IP and street addresses, phone, card, bank account and
    social security numbers, secrets and names replaced.

    A name follows a title or begins with a common given name; its words are replaced wherever they recur in the text.
    Null and empty texts stay as they are; repeated rows, and rows without an id, each give a row.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.xxhash64(id_col, text_col).alias("_key"), F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    entities = saved(rows.select("_key", "text").mapInArrow(_entities, "_key long, kind string, entity string").distinct(), "surrogates")
    pairs = (entities.join(assign_surrogates(entities, key), ["kind", "entity"])
             .groupBy("_key").agg(F.collect_list(F.struct("kind", "entity", "surrogate")).alias("pairs")))  # those of one text
    return rows.join(pairs, "_key", "left").select("id", "text", "pairs").mapInArrow(_replace, "id long, text string, n_replaced long").withColumnRenamed("id", id_col)


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced.  The key of a real corpus is a secret; this one is public."""
    return replace_personal_data(read_table(spark, tables_dir, "documents"), b"public example key")
