"""Replace personal data by surrogates of the same kind and format.

E-mail and network addresses, phone, card, account and identity numbers, access
keys, street addresses and personal names are found in a text and replaced by
values derived from a secret key, so an entity gets the same surrogate wherever
it occurs, and nobody without the key can undo it. A surrogate keeps what its
kind needs: digits, letters and their case, separators, valid check digits if
there were any, and for names the script and the gender. Names are recognised
by a title or a common given name; what any text tells about the gender of a
name holds in all of them.

Two entities could still draw the same surrogate, or one that is a real value
elsewhere. All distinct entities are therefore checked against each other, and
those that collide draw again, from a larger space each time. Texts in which
that happened carry a small list of the extra draws; all others need no look-up.
"""

from __future__ import annotations

import hashlib
import hmac
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.frames import staged

_EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+")
_NUMBERS = re.compile(
    r"(?<![\w.])(?:"
    r"(?P<identity>\d{3}-\d{2}-\d{4})(?![\d-])"
    r"|(?P<address>(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){3})(?![\d.]*\d)"
    r"|(?P<card>\d(?:[ -]?\d){12,18})(?!\d)"
    r"|(?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]\d{3,4})(?!\d)"
    r"|(?P<phone2>\+\d{9,15})(?!\d))")
_TOKEN = re.compile(r"(?<![0-9A-Za-z])(?=[0-9A-Fa-f]*\d)(?=\d*[A-Fa-f])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z])")
#: Account numbers (IBAN), version 6 network addresses, access keys with a known beginning, and street addresses.
_ACCOUNT = re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_ADDRESS6 = re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){2,7}(?::?[0-9A-Fa-f]{1,4}){1,6}(?![\w:])")
_ACCESS = re.compile(r"(?<![\w-])(?:AKIA|ASIA|gh[opsu]_|github_pat_|glpat-|sk[-_]|pk[-_]|xox[abp]-|AIza)[\w-]{16,}")
_STREET = re.compile(r"\b\d{1,5} (?:[A-Z][a-z]+ ){1,3}(?:Street|St|Road|Rd|Avenue|Ave|Lane|Ln|Drive|Boulevard|Blvd|Square)\b")
#: Titles and the gender they tell: m, f, or n where they leave it open.
TITLES = {"Mr": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Dr": "n", "Prof": "n", "Herr": "m", "Frau": "f",
          "Monsieur": "m", "Madame": "f", "Señor": "m", "Señora": "f", "Господин": "m", "Госпожа": "f"}
_PERSON = re.compile(r"\b(" + "|".join(TITLES) + r")\b\.? (?=((?:[^\W\d_]+[ -]){0,2}[^\W\d_]+))")
#: Common given names that are no other words, by the gender they tell; with a family name they need no title.
GIVEN_NAMES = {
    "m": "Andrew Anthony Brian Charles Christopher Daniel David Edward Eric George Gregory Hans Heinrich James Jean-Pierre Jeffrey "
         "John Jonathan Joseph José Juan Jürgen Karl Kenneth Kevin Klaus Matthew Michael Nicholas Patrick Paul Pedro Peter Philippe "
         "Richard Robert Ronald Stefan Stephen Steven Thomas Timothy William Wolfgang",
    "f": "Amanda Andrea Angela Anna Barbara Betty Carmen Carol Catherine Christine Deborah Donna Dorothy Elizabeth Emily Helen "
         "Ingrid Isabel Jennifer Jessica Karen Katharina Kimberly Laura Linda Lisa Lucía Margaret Maria María Marie Mary Michelle "
         "Monika Nancy Patricia Rebecca Sabine Sandra Sarah Sharon Stephanie Susan Ursula"}
_GENDER = {name: gender for gender, names in GIVEN_NAMES.items() for name in names.split()}
_GIVEN = re.compile(r"\b(" + "|".join(_GENDER) + r") ((?:[A-Z]\. )?[^\W\d_]+)\b")
#: Syllables and endings that surrogate names are made of, by script.
_SYLLABLES = {"latin": ("ba be bo da de do fa fe ga ka ke la le lo ma me mo na ne no ra re ro sa se ta te va ve zo",
                        {"m": "rin den mar", "f": "lia na ra", "n": "el is or"}),
              "cyrillic": ("ба бе бо да де до га ка ла ле ло ма ме мо на не но ра ре ро са се та те ва ве зо",
                           {"m": "рин ден мар", "f": "лия на ра", "n": "ель ис ор"})}


def find_entities(text: str | None) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of the entities in a text, in order and without overlaps.

    ``value`` is the normal form by which two mentions count as one entity.
    Kinds of names are name-m, name-f and name-n. Other mentions of the name's
    parts belong to it.
    """
    if not text:
        return []
    found = []
    if "@" in text:
        found += [(m.start(), m.end(), "email", m[0].lower()) for m in _EMAIL.finditer(text)]
    if any(digit in text for digit in "0123456789"):
        for m in _NUMBERS.finditer(text):
            kind = m.lastgroup.removesuffix("2")
            value = m[0] if kind == "address" else re.sub(r"\D", "", m[0])
            # Thirteen digits are more often a time in milliseconds than a card.
            if kind != "card" or len(value) != 13 or value[0] == "4" and _luhn(value) == 0:
                found.append((m.start(), m.end(), kind, value))
        found += [(m.start(), m.end(), "token", m[0].lower()) for m in _TOKEN.finditer(text)]
        found += [(m.start(), m.end(), "account", value) for m in _ACCOUNT.finditer(text)
                  if _check_digits(value := m[0].replace(" ", "")) == value[2:4]]
        found += [(m.start(), m.end(), "street", m[0].lower()) for m in _STREET.finditer(text)]
        if ":" in text:
            found += [(m.start(), m.end(), "address6", m[0].lower()) for m in _ADDRESS6.finditer(text)
                      if "::" in m[0] or m[0].count(":") == 7]
        found += [(m.start(), m.end(), "access", m[0]) for m in _ACCESS.finditer(text) if any(map(str.isdigit, m[0]))]
    names: dict[str, str] = {}
    for m in _GIVEN.finditer(text):
        family = m[2].split(" ")[-1]
        if family[0].isupper():
            names.setdefault(m[1], f"name-{_GENDER[m[1]]}")
            names.setdefault(family, "name-n")
    for m in _PERSON.finditer(text):
        for part in re.finditer(r"[^\W\d_]+", m[2]):
            if not part[0][0].isupper() or part[0] in TITLES:
                break
            names.setdefault(part[0], f"name-{TITLES[m[1]]}")
    if names:
        whole = re.compile(r"\b(?:" + "|".join(sorted(names, key=lambda n: (-len(n), n))) + r")\b")
        found += [(m.start(), m.end(), names[m[0]], m[0].lower()) for m in whole.finditer(text) if m[0] not in TITLES]
    found.sort(key=lambda x: (x[0], -x[1]))
    kept, end = [], 0
    for entity in found:
        if entity[0] >= end:
            kept.append(entity)
            end = entity[1]
    return kept


def _numbers(key: bytes, kind: str, value: str, draw: int):
    """An endless stream of bytes fixed by key, entity and draw."""
    block = 0
    while True:
        yield from hmac.new(key, f"{kind}\0{value}\0{draw}\0{block}".encode(), hashlib.sha256).digest()
        block += 1


def _luhn(digits: str) -> int:
    """The Luhn sum of a number, 0 modulo 10 if its check digit is right."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def _check_digits(account: str) -> str:
    """The two check digits that an account number should have after its country."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account[4:] + account[:2] + '00')) % 97:02d}"


def surrogate(key: bytes, kind: str, value: str, draw: int = 0) -> str:
    """The normal form of the surrogate of an entity. It differs from ``value``.

    Later draws have more characters, so there is always a surrogate left."""
    # What is known about a name's gender shows in the ending only.
    stream = _numbers(key, kind.partition("-")[0], value, draw)
    longer = draw % 1_000_003 // 4
    if kind.startswith("name"):
        script = "cyrillic" if "Ѐ" <= value[0] <= "ӿ" else "latin"
        syllables, endings = _SYLLABLES[script]
        syllables, ends = syllables.split(), endings[kind[-1]].split()
        made = "".join(syllables[next(stream) % len(syllables)] for _ in range(3 + longer)) + ends[next(stream) % len(ends)]
    elif kind == "address" and not longer:
        made = ".".join(str(1 + next(stream) % 254) for _ in range(4))
    elif kind in ("address", "address6"):  # from the range kept for documentation
        made = "2001:db8:" + ":".join(f"{next(stream) * 256 + next(stream) or 1:x}" for _ in range(6))
    elif kind == "street":
        number, *_, last = value.split()
        syllables = _SYLLABLES["latin"][0].split()
        name = "".join(syllables[next(stream) % len(syllables)] for _ in range(3 + longer))
        made = f"{_digits(len(number), stream)} {name} {last}"
    elif kind == "account":
        rest = _alike(value[4:], stream).upper() + _digits(longer, stream)
        made = value[:2] + _check_digits(value[:2] + "00" + rest) + rest
    elif kind == "access":
        begin = re.match(r"[A-Z]{4}|[a-z]+[-_]|", value)[0]
        made = begin + "".join(own.upper() if c.isupper() else own for c, own in zip(
            value[len(begin):], _alike(value[len(begin):], stream))) + _digits(longer, stream)
    elif kind == "email":
        local, _, domain = value.rpartition("@")
        made = f"{_alike(local, stream)}{_digits(longer, stream)}@{_alike(domain.split('.')[0], stream)}.example.com"  # reaches nobody
    elif kind == "token":
        made = "".join("0123456789abcdef"[next(stream) % 16] for _ in value)
    else:
        made = _digits(len(value) + longer, stream)
        if kind == "card" and _luhn(value) == 0:
            made = next(made[:-1] + d for d in "0123456789" if _luhn(made[:-1] + d) == 0)
    return made if made != value else surrogate(key, kind, value, draw + 1_000_003)


def _digits(count: int, stream) -> str:
    """A number of ``count`` digits that doesn't start with 0."""
    return "".join(str(next(stream) % 10 if i else 1 + next(stream) % 9) for i in range(count))


def _alike(text: str, stream) -> str:
    """Digits for digits, letters for letters, everything else as it is."""
    return "".join(str(next(stream) % 10) if c.isdigit() else "abcdefghijklmnopqrstuvwxyz"[next(stream) % 26]
                   if c.isalpha() else c for c in text)


def _in_format(made: str, mention: str, kind: str) -> str:
    """Write a surrogate's normal form the way the mention was written."""
    if kind in ("card", "phone", "identity", "account"):
        rest = iter(made)
        return "".join(next(rest) if c.isalnum() else c for c in mention) + "".join(rest)
    if mention.isupper() and kind != "access":
        return made.upper()
    return made.title() if kind.startswith("name") or kind == "street" else made


def replace_entities(text: str | None, key: bytes, draws: dict[tuple[str, str], tuple[str, int]]) -> str | None:
    """The text with every entity replaced; ``draws`` has the kind and draw of those that differ from what the text tells."""
    pieces, end = [], 0
    for start, stop, kind, value in find_entities(text):
        kind, draw = draws.get((kind, value), (kind, 0))
        made = surrogate(key, kind, value, draw)
        pieces += [text[end:start], _in_format(made, text[start:stop], kind)]
        end = stop
    return "".join([*pieces, text[end:]]) if pieces else text


def _entities_of(text: Column) -> Column:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())]))

    @F.arrow_udf("array<struct<kind: string, value: string>>")
    def of(column: pa.Array) -> pa.Array:
        return pa.array([[{"kind": k, "value": v} for k, v in dict.fromkeys(x[2:] for x in find_entities(value))]
                         for value in column.to_pylist()], kind)

    return of.asNondeterministic()(text)  # so that a filter on the result does not run it twice


def _settle_draws(entities: DataFrame, key: bytes) -> DataFrame:
    """(kind, value, settled, draw) of the entities that a text alone would give another surrogate.

    ``entities``: distinct (kind, value). A name has the gender that some text
    tells, and none if texts disagree; ``settled`` is its kind with that gender.
    Of the entities that drew the same surrogate, the first keeps it; nobody
    keeps a value that occurs in the corpus.
    """
    told = entities.withColumn("family", F.regexp_replace("kind", "-.*", ""))
    genders = F.array_remove(F.collect_set("kind"), "name-n")
    entities = staged(told.groupBy("family", "value").agg(
        F.when(F.col("family") != "name", F.col("family")).when(F.size(genders) == 1, F.get(genders, F.lit(0)))
        .otherwise("name-n").alias("kind")), "entities")
    @F.arrow_udf("string")
    def drawn(kinds: pa.Array, values: pa.Array, draws: pa.Array) -> pa.Array:
        return pa.array([surrogate(key, *row) for row in zip(kinds.to_pylist(), values.to_pylist(), draws.to_pylist())],
                        pa.string())

    now = staged(entities.withColumn("draw", F.lit(0))
                 .withColumn("made", drawn("kind", "value", "draw")), "surrogates")
    while True:
        real = now.select("family", F.col("value").alias("made"), F.lit(True).alias("real")).distinct()
        order = Window.partitionBy("family", "made").orderBy("draw", "kind", "value")
        # Few share a surrogate: it is drawn from a space far larger than the corpus.
        checked = now.withColumn("place", F.row_number().over(order)).join(real, ["family", "made"], "left")
        clash = (F.col("place") > 1) | F.col("real").isNotNull()
        settled = staged(checked.select("kind", "value", "family", F.when(clash, F.col("draw") + 1)
                                        .otherwise(F.col("draw")).alias("draw"), "made", clash.alias("clash")),
                         "surrogates")
        if settled.filter("clash").isEmpty():
            return told.join(settled.withColumnRenamed("kind", "settled"), ["family", "value"]).filter(
                "draw > 0 or settled <> kind").select("kind", "value", "settled", "draw")
        now = staged(settled.withColumn("made", F.when(F.col("clash"), drawn("kind", "value", "draw"))
                                        .otherwise(F.col("made"))).drop("clash"), "surrogates")


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced; rows and other columns stay as they are.

    Null and empty texts are returned unchanged, equal texts get equal results.
    """
    secret = key.encode()
    digest = F.sha2(F.col(text_col), 256)
    mentions = staged(docs.select(digest.alias("digest"), _entities_of(F.col(text_col)).alias("entities"))
                      .filter(F.size("entities") > 0).select("digest", F.explode("entities").alias("e"))
                      .select("digest", "e.kind", "e.value"), "mentions")
    again = _settle_draws(mentions.select("kind", "value").distinct(), secret)
    by_text = staged(mentions.join(again, ["kind", "value"]).groupBy("digest").agg(
        F.collect_set(F.struct("kind", "value", "settled", "draw")).alias("draws")), "draws")

    @F.arrow_udf("string")
    def replaced(texts: pa.Array, draws: pa.Array) -> pa.Array:
        return pa.array([replace_entities(text, secret, {(d["kind"], d["value"]): (d["settled"], d["draw"]) for d in own or ()})
                         for text, own in zip(texts.to_pylist(), draws.to_pylist())], pa.string())

    # by_text is usually empty or tiny and then broadcast by its size; otherwise texts are shuffled once.
    rows = docs.select(F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("row"), digest.alias("digest"))
    joined = rows.join(by_text, "digest", "left")
    text = replaced(F.col("row")[text_col], F.col("draws"))
    return joined.select(*[(text if name == text_col else F.col("row")[name]).alias(name) for name in docs.columns])
