"""Personal data replaced by keyed surrogates of the same type, format, script and gender.

The same person, number or address gets the same surrogate everywhere, however
it is written, and different ones get different surrogates. A surrogate follows
from the key and the entity alone. The distinct entities of the corpus are then
checked: where two share a surrogate, or a surrogate is somebody's real entity,
one of them gets the next. Only these exceptions are joined to documents.

Names are found behind titles, and from then on each of their words counts: "Mr
John Smith", "Mr Smith" and a later "Smith" or "John" in the same text get the
same words again. Given names and surnames have surrogates of their own.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import blake2b
from ipaddress import IPv6Address

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.texts import readable, staged, text_key

#: Titles by the gender they tell. A person's name has to stand behind a title once in a text.
TITLES = {
    "m": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин", "Κύριος"],
    "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "Κυρία"],
}
#: Given names by gender and script.
GIVEN_NAMES = {
    ("m", "latin"): ["Adrian", "Bruno", "Colin", "Daniel", "Emil", "Felix", "Hugo", "Ivan", "Leon", "Martin", "Oscar", "Victor"],
    ("f", "latin"): ["Alma", "Clara", "Diana", "Elena", "Flora", "Greta", "Irene", "Julia", "Laura", "Nina", "Olivia", "Vera"],
    ("m", "cyrillic"): ["Антон", "Борис", "Виктор", "Глеб", "Егор", "Иван", "Олег", "Роман"],
    ("f", "cyrillic"): ["Алла", "Вера", "Дарья", "Елена", "Инна", "Мария", "Ольга", "Юлия"],
    ("m", "greek"): ["Αλέξης", "Γιώργος", "Νίκος", "Πέτρος", "Στέφανος"],
    ("f", "greek"): ["Άννα", "Ελένη", "Ιωάννα", "Μαρία", "Σοφία"],
}
#: Small letters that surrogates are made of, by script.
SCRIPT_LETTERS = {"latin": "abcdefghijklmnoprstuvwz", "cyrillic": "абвгдежзиклмнопрстуф", "greek": "αβγδεζηθικλμνοπρστυφ"}
#: Attempts at a surrogate of one length before it grows by a letter.
ATTEMPTS_PER_LENGTH = 3

#: Small words inside surnames; they stay as they are.
PARTICLES = ["al", "bin", "da", "de", "del", "der", "di", "la", "le", "van", "von", "zu"]
_NAME = r"(?:[^\W\d_a-z]\.|[^\W\d_a-z]\w*(?:['’-]\w+)+|[^\W\d_a-z]\w+)"
_NAME_WORD = re.compile(rf"(?<!\w){_NAME}")
_GENDER = {title: gender for gender, titles in TITLES.items() for title in titles}
PATTERNS = {
    "email": re.compile(r"(?<![\w.%+-])[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"),
    "phone": re.compile(r"\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}(?!\d)"),
    # North American numbers without a country code, and numbers that begin with a trunk 0.
    "national": re.compile(
        r"(?<![\w.+/-])(?:(?:1[ .-])?(?:\([2-9]\d\d\) ?\d{3}[ .-]|[2-9]\d\d([.-])\d{3}\1)\d{4}"
        r"|0\d(?:([ .-])\d\d)(?:\2\d\d){3}|(?:\(0\d{2,4}\) ?|0\d{2,4}[ /-])\d{3,4}[ -]?\d{3,4})(?![\w/-]|\.\d)"
    ),
    "card": re.compile(r"(?<![\d.+-])\d{4}(?:\d{12}|(?: \d{4}){3}|(?:-\d{4}){3})(?![\d-])"),
    "card15": re.compile(r"3(?<![\d.+-]3)[47]\d\d(?:\d{11}|([ -])\d{6}\1\d{5})(?![\d-])"),
    "ip": re.compile(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)"),
    "ip6": re.compile(r"[23Ff](?<![\w:.].)[0-9A-Fa-f]{0,3}:(?:[0-9A-Fa-f]{0,4}:){1,6}[0-9A-Fa-f]{0,4}(?![\w:])"),
    "name": re.compile(rf"\b({'|'.join(_GENDER)})(\.? )({_NAME}(?:(?: (?:{'|'.join(PARTICLES)}))* {_NAME}){{0,3}})"),
}
#: A character without which a text holds none of the kind.
_NEEDED = {"email": "@", "phone": "+", "ip": ".", "ip6": ":"}
#: Kinds of patterns that find another form of the same data.
_SAME_KIND = {"national": "phone", "card15": "card", "ip6": "ip"}


def _identity(pattern: str, written: str) -> str | None:
    """What stays the same however the entity is written; none if it only looks like one."""
    if pattern == "email":
        return written.lower()
    if pattern == "ip":
        return written
    if pattern == "ip6":
        try:
            address = IPv6Address(written)
        except ValueError:
            return None
        # Addresses of hosts: global, of a private network or of one link.
        known = address.packed[0] >> 5 == 1 or address.packed[0] >> 1 == 0x7E or address.is_link_local
        return str(address) if known else None
    digits = re.sub(r"\D", "", written)
    if pattern == "card15" and _luhn(digits):
        return None
    return "1" + digits if pattern == "national" and len(digits) == 10 and digits[0] != "0" else digits


def _name_parts(gender: str, name: str) -> list[str]:
    """An identity for each word of a full name: ``gender:given name``, ``:surname``, or ``-`` for a particle."""
    *given, last = name.split(" ")
    surname = next((k for k, word in enumerate(given) if word in PARTICLES), len(given))
    parts = [f"{gender}:{w.casefold()}" if k < surname else f":{w.casefold()}" for k, w in enumerate([*given, last])]
    return ["-" if w in PARTICLES else part for w, part in zip([*given, last], parts)]


def _mentions(text: str, titled: list[re.Match]) -> list[tuple[int, int, str, str]]:
    """All places with words of the names behind titles; the identity has that of each word."""
    found, meaning = [], {}
    for m in titled:
        parts = _name_parts(_GENDER[m[1]], m[3])
        found.append((m.start(3), m.end(3), "name", " ".join(parts)))
        for word, part in zip(m[3].split(" "), parts):
            # A word that is somebody's surname is read as such where it stands alone.
            if part != "-" and not word.endswith(".") and (part[0] == ":" or word not in meaning):
                meaning[word] = part
    covered, others = iter(sorted(found)), []
    current = next(covered, None)
    for m in _NAME_WORD.finditer(text) if meaning else ():
        while current and current[1] <= m.start():
            current = next(covered, None)
        if m[0] not in meaning or (current and m.start() >= current[0]):
            continue
        if others and others[-1][1] + 1 == m.start() and text[m.start() - 1] == " ":
            first, _, kind, parts = others.pop()
            others.append((first, m.end(), kind, f"{parts} {meaning[m[0]]}"))
        else:
            others.append((m.start(), m.end(), "name", meaning[m[0]]))
    return found + others


def entities(text: str) -> list[tuple[int, int, str, str]]:
    """``(start, stop, kind, identity)`` of all entities in order; the identity leaves out how they are written."""
    found = []
    for kind, pattern in PATTERNS.items():
        if _NEEDED.get(kind, "") not in text:
            continue
        if kind == "name":
            found += _mentions(text, list(pattern.finditer(text)))
            continue
        for m in pattern.finditer(text):
            identity = _identity(kind, m[0])
            if identity is not None:
                found.append((m.start(), m.end(), _SAME_KIND.get(kind, kind), identity))
    out: list[tuple[int, int, str, str]] = []
    for one in sorted(found, key=lambda e: (e[0], -e[1])):
        if not out or one[0] >= out[-1][1]:
            out.append(one)
    return out


def _draws(key: bytes, *parts: object) -> Callable[[int], int]:
    """An endless keyed sequence of numbers below a given bound."""
    state, at = b"", 0

    def draw(bound: int) -> int:
        nonlocal state, at
        if at + 4 > len(state):
            state, at = blake2b(state + "\x1f".join(map(str, parts)).encode("utf-8", "replace"), key=key).digest(), 0
        at += 4
        return int.from_bytes(state[at - 4 : at], "big") % bound

    return draw


def _luhn(digits: str) -> int:
    """The remainder that is 0 for a valid card number."""
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10


def _script(text: str) -> str:
    return "cyrillic" if re.search("[Ѐ-ӿ]", text) else "greek" if re.search("[Ͱ-Ͽ]", text) else "latin"


def _reshaped(text: str, draw: Callable[[int], int]) -> str:
    """Small letters for letters and digits for digits; everything else stays."""
    letters = SCRIPT_LETTERS[_script(text)]
    return "".join(str(draw(10)) if c.isdigit() else letters[draw(len(letters))] if c.isalpha() else c for c in text)


def surrogate(key: bytes, kind: str, identity: str, attempt: int = 0) -> str:
    """The identity that stands in for another one; every attempt gives a new one.

    Mailboxes and surnames gain a letter every few attempts, and given names another
    name, so free ones never run out.
    """
    draw = _draws(key, kind, identity, attempt)
    more = "x" * (attempt // ATTEMPTS_PER_LENGTH)
    if kind == "email":
        local, _, domain = identity.partition("@")
        host, _, top = domain.rpartition(".")
        return f"{_reshaped(local + more, draw)}@{_reshaped(host, _draws(key, 'host', domain))}.{top}"
    if kind == "phone":
        country = max(1, len(identity) - 10)
        return identity[:country] + str(2 + draw(8)) + "".join(str(draw(10)) for _ in identity[country + 1 :])
    if kind == "card":
        kept = 1 if len(identity) == 16 else 2
        made = identity[:kept] + "".join(str(draw(10)) for _ in identity[kept + 1 :])
        return next(made + str(d) for d in range(10) if _luhn(made + str(d)) == _luhn(identity))
    if kind == "ip" and ":" in identity:
        groups = [int(g, 16) for g in IPv6Address(identity).exploded.split(":")]
        first = 0x2000 + draw(0x2000) if groups[0] >> 13 == 1 else groups[0]
        rest = [1 + draw(0xFFFF) if g or attempt >= ATTEMPTS_PER_LENGTH else 0 for g in groups[1:]]
        return str(IPv6Address(":".join(f"{g:x}" for g in (first, *rest))))
    if kind == "ip":
        return ".".join(str(n) for n in (11 + draw(115), draw(256), draw(256), 1 + draw(254)))
    gender, _, name = identity.partition(":")
    if not gender:
        return f":{_reshaped(name + more, draw)}"
    names = GIVEN_NAMES[gender, _script(name)]
    return f"{gender}:{'-'.join(names[draw(len(names))].casefold() for _ in more + 'x')}"


def _as_written(written: str, kind: str, made: str) -> str:
    """The surrogate in the format of the text that it replaces."""
    if kind in ("phone", "card"):
        digits = iter(made[-sum(c.isdigit() for c in written) :])
        return re.sub(r"\d", lambda _: next(digits), written)
    if kind == "name":
        made = made.partition(":")[2].title()
        return f"{made[0]}." if written.endswith(".") else made.upper() if written.isupper() else made
    if kind == "email" and len(made) == len(written):
        return "".join(m.upper() if w.isupper() else m for w, m in zip(written, made))
    return made


def _stand_in(key: bytes, written: str, kind: str, identity: str, attempts: dict[str, int]) -> str:
    """What replaces an entity as it is written; ``attempts`` has those whose first surrogate is taken."""
    one = lambda text, part: _as_written(text, kind, surrogate(key, kind, part, attempts.get(f"{kind}:{part}", 0)))
    if kind != "name":
        return one(written, identity)
    return " ".join(w if part == "-" else one(w, part) for w, part in zip(written.split(" "), identity.split(" ")))


def _exceptions(docs: DataFrame, key: bytes) -> DataFrame:
    """``(doc_id, text_key, attempts)`` of documents with an entity whose first surrogate is taken."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = enumerate(readable(batch.column("text")).to_pylist())
            found = [(k, kind, identity) for k, t in texts for _, _, kind, identity in entities(t)]
            found = [(k, kind, part) for k, kind, whole in found for part in (whole.split(" ") if kind == "name" else [whole]) if part != "-"]
            row = pa.array([f[0] for f in found], pa.int64())
            kinds, names = (pa.array([f[k] for f in found], pa.string()) for k in (1, 2))
            own = [batch.column(c).take(row) for c in ("doc_id", "text_key")]
            yield pa.RecordBatch.from_arrays([*own, kinds, names], ["doc_id", "text_key", "kind", "identity"])

    @F.pandas_udf("string")
    def made(kind: pd.Series, identity: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(key, *x) for x in zip(kind, identity, attempt)], dtype=object)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    found = staged(rows.mapInArrow(listed, f"doc_id {id_type}, text_key long, kind string, identity string"), "entities")
    known = staged(found.select("kind", "identity").distinct(), "distinct-entities")
    chosen = known.withColumn("attempt", F.lit(0))
    while True:
        chosen = staged(chosen.withColumn("made", made("kind", "identity", "attempt")), "surrogates")
        owner = chosen.groupBy("kind", "made").agg(F.min("identity").alias("owner"))
        real = known.select("kind", F.col("identity").alias("made"), F.lit(True).alias("real"))
        judged = chosen.join(owner, ["kind", "made"]).join(real, ["kind", "made"], "left")
        taken = F.col("real").isNotNull() | (F.col("identity") != F.col("owner"))
        judged = staged(judged.select("kind", "identity", "attempt", taken.alias("taken")), "judged-surrogates")
        if judged.where("taken").isEmpty():
            break
        chosen = judged.select("kind", "identity", (F.col("attempt") + F.col("taken").cast("int")).alias("attempt"))
    later = judged.where("attempt > 0").select("kind", "identity", "attempt")
    attempts = F.map_from_entries(F.collect_set(F.struct(F.concat_ws(":", "kind", "identity"), "attempt"))).alias("attempts")
    return found.join(later, ["kind", "identity"]).groupBy("doc_id", "text_key").agg(attempts)


def pseudonymised(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and with a column ``entities``.

    ``docs`` needs columns ``doc_id`` and ``text``; ``key`` has up to 64 bytes.
    ``entities`` lists ``(kind, start, stop)`` in code points of the new text.
    Null texts stay null. Rows that repeat are treated alike, and an empty table
    gives an empty result. A column ``entities`` that ``docs`` has is replaced.
    """
    exceptions = staged(_exceptions(docs, key), "surrogate-exceptions")
    e = exceptions.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("attempts").alias("_attempts"))
    keyed = docs.withColumn("_text_key", text_key(F.col("text")))
    rows = keyed.join(e, keyed["doc_id"].eqNullSafe(e["_id"]) & (keyed["_text_key"] == e["_key"]), "left")
    others = [c for c in docs.columns if c not in ("text", "entities")]
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, listed = [], []
            missing = np.array(batch.column("text").is_null())
            for text, later in zip(readable(batch.column("text")).to_pylist(), batch.column("_attempts").to_pylist()):
                attempts, parts, places, at, size = dict(later or ()), [], [], 0, 0
                for start, stop, kind, identity in entities(text):
                    new = _stand_in(key, text[start:stop], kind, identity, attempts)
                    parts += [text[at:start], new]
                    size += start - at
                    places.append({"kind": kind, "start": size, "stop": size + len(new)})
                    size, at = size + len(new), stop
                texts.append("".join([*parts, text[at:]]) if parts else text)
                listed.append(places)
            columns = [*(batch.column(c) for c in others), pa.array(texts, pa.string(), mask=missing), pa.array(listed, spans)]
            yield pa.RecordBatch.from_arrays(columns, [*others, "text", "entities"])

    schema = docs.select(*others, "text").withColumn("entities", F.array().cast("array<struct<kind:string,start:int,stop:int>>")).schema
    return rows.select(*others, "text", "_attempts").mapInArrow(replace, schema)
