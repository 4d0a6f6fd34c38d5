"""Replace personal data in texts by surrogates of the same kind and format.

A surrogate is a keyed permutation of the entity within its own kind: digits
stay digits, vowels stay vowels of the same script and case, a man's first name
becomes another man's, a valid card number another valid one. As permutations
are one to one, different entities never share a surrogate, and one entity has
the same surrogate in every document, without a table of entities. A result
that fails its check (unchanged, or not of its kind) is permuted again, which
keeps the mapping one to one.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from concord.llm.tables import documents

KEY = "documents"

# Letters that replace each other: hardly any word changes its look.
ALPHABETS = [
    "0123456789",
    "aeiou", "bcdfghjklmnpqrstvwxyz",
    "áéíóúàèâêîôûäöü", "ñçß",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ",
    "αειουηω", "βγδζθκλμνξπρστφχψ",
]
HEX = "0123456789abcdef"

# First names by gender and script. Names that are common words or places are left out.
FIRST_NAMES = [
    ["James", "John", "Robert", "Michael", "David", "Thomas", "Daniel", "Peter", "Paul", "Hans",
     "Karl", "Pierre", "Jean", "Luc", "Carlos", "Juan", "Miguel", "Pedro", "William", "Richard",
     "Joseph", "Andrew", "Matthew", "Steven", "Kevin", "Brian", "Jürgen", "Wolfgang", "Stefan",
     "Klaus", "Jacques", "François", "Antoine", "Javier", "Luis", "Giovanni", "Marco", "Ahmed",
     "Mohammed", "Omar", "Ali", "Hassan", "Ibrahim", "Raj", "Arjun", "Sanjay", "Rahul", "Vikram",
     "Hiroshi", "Kenji", "Wei", "Kwame", "Olumide", "Piotr", "Tomasz"],
    ["Mary", "Linda", "Susan", "Karen", "Emma", "Anna", "Laura", "Julia", "Helga", "Greta",
     "Marie", "Claire", "Sophie", "Camille", "Carmen", "Lucia", "Elena", "Rosa", "Jennifer",
     "Elizabeth", "Patricia", "Barbara", "Sarah", "Jessica", "Margaret", "Nancy", "Ursula",
     "Ingrid", "Sabine", "Monika", "Chloé", "Amélie", "Isabel", "Francesca", "Giulia", "Fatima",
     "Aisha", "Layla", "Zainab", "Maryam", "Priya", "Anjali", "Deepika", "Sunita", "Yuki",
     "Sakura", "Mei", "Ngozi", "Agnieszka", "Katarzyna"],
    ["Иван", "Пётр", "Сергей", "Дмитрий", "Николай", "Павел", "Алексей", "Андрей", "Михаил",
     "Владимир", "Борис", "Юрий"],
    ["Анна", "Мария", "Ольга", "Елена", "Наталья", "Ирина", "Татьяна", "Светлана", "Екатерина",
     "Людмила", "Юлия", "Дарья"],
]


# Words within family names, which stay.
PARTICLES = ["van", "von", "der", "den", "ter", "de", "del", "della", "di", "da", "dos", "du", "la",
             "le", "bin", "al", "el", "y"]


def permuted(index: int, size: int, key: str, back: bool = False) -> int:
    """A keyed one-to-one mapping of ``range(size)``, or its inverse: a Feistel
    network, walked until it is back in range."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1

    def digest(step: int, part: int) -> int:
        return int.from_bytes(hashlib.blake2b(
            f"{step}:{part}".encode(), key=key.encode()[:64],
            digest_size=half // 8 + 1).digest(), "big") & mask

    while True:
        left, right = index >> half, index & mask
        for step in reversed(range(6)) if back else range(6):
            if back:
                left, right = right ^ digest(step, left), left
            else:
                left, right = right, left ^ digest(step, right)
        index = left << half | right
        if index < size:
            return index


def successor(index: int, size: int, key: str) -> int:
    """What follows ``index`` when ``range(size)`` lies in a circle in a keyed order.

    This is one-to-one as well, and never the index itself if there is another.
    """
    return permuted((permuted(index, size, key) + 1) % size, size, key, back=True)


@lru_cache(maxsize=100_000)
def alphabet_of(c: str) -> str:
    """Letters that may replace ``c`` in a script without an alphabet above: those
    of its kind among the 128 characters around it."""
    start, kind = ord(c) & ~127, unicodedata.category(c)
    near = [chr(code) for code in range(start, start + 128)]
    if kind not in ("Lo", "Ll") or any(n in a for n in near for a in ALPHABETS):
        return c
    like = "".join(n for n in near if unicodedata.category(n) == kind
                   and len(n.upper()) == 1 and n.upper().lower() == n)
    return like if c in like else c


def permuted_text(text: str, key: str, valid: Callable[[str], bool] = lambda _: True,
                  alphabets: list[str] = ALPHABETS) -> str:
    """``text`` with every letter and digit replaced within its alphabet.

    Case does not count: spellings that differ in it have surrogates that
    differ in the same way.
    """
    lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    own = [next((a for a in alphabets if c in a), None) or alphabet_of(c) for c in lower]
    size = 1
    for alphabet in own:
        size *= len(alphabet)
    if size == 1:
        return text
    shape = "".join(a[0] for a in own)
    index = 0
    for c, alphabet in zip(lower, own):
        index = index * len(alphabet) + alphabet.index(c)
    start = index
    while True:
        index = successor(index, size, f"{key}:{hashlib.md5(shape.encode()).hexdigest()}")
        rest, out = index, []
        for alphabet in reversed(own):
            rest, at = divmod(rest, len(alphabet))
            out.append(alphabet[at])
        found = "".join(reversed(out))
        if index == start or index != start and valid(found):
            break
    return "".join(new.upper() if old != low else new
                   for new, old, low in zip(found, text, lower))


def _luhn(digits: str) -> int:
    return sum(int(d) if k % 2 else sum(divmod(2 * int(d), 10))
               for k, d in enumerate(digits, start=len(digits) % 2 == 1)) % 10


def _laid_out(new: str, like: str) -> str:
    """The letters and digits ``new`` with the spaces and marks of ``like``."""
    rest = iter(new)
    return "".join(next(rest) if c.isalnum() else c for c in like)


def _email(text: str, key: str) -> str:
    name, _, ending = text.rpartition(".")
    return f"{permuted_text(name, key)}.{ending}"


def _card(text: str, key: str) -> str | None:
    digits = re.sub(r"\D", "", text)
    if _luhn(digits):
        return None
    body = digits[0] + permuted_text(digits[1:-1], key)
    return _laid_out(body + next(d for d in "0123456789" if not _luhn(body + d)), text)


# Country codes of one and two digits; all others have three.
COUNTRY_CODE = re.compile(
    r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")


def _phone(text: str, key: str) -> str:
    """Another number of the same country, equal for all spellings of one number.

    Numbers without a country code are in the North American format. A "(0)",
    dialled only within the country, is no part of the number.
    """
    digits = re.sub(r"\D", "", text.replace("(0)", ""))
    country = COUNTRY_CODE.match(digits)[0] if text[0] == "+" else ""
    number = digits[len(country):]
    trunk = number[:1] in ("0", "1")
    new = permuted_text(number, f"{key}:{country or 1}",
                        valid=lambda new: (new[:1] in ("0", "1")) == trunk)
    return _laid_out(country + new, text.replace("(0)", "()")).replace("()", "(0)")


def _number(text: str, key: str) -> str:
    return _laid_out(permuted_text(re.sub(r"\D", "", text), key), text)


def _check_digits(country: str, body: str) -> int:
    """The two check digits that make an international account number valid."""
    return 98 - int("".join(str(int(c, 36)) for c in f"{body}{country}00")) % 97


def _account(text: str, key: str) -> str:
    """Another account number of the country: valid if ``text`` is, else as far from valid."""
    plain = text.replace(" ", "")
    country, check, body = plain[:2], int(plain[2:4]), plain[4:]
    new = permuted_text(body, f"{key}:{country}")
    check = (check - _check_digits(country, body) + _check_digits(country, new)) % 100
    return _laid_out(f"{country}{check:02}{new}", text)


def _address(text: str, key: str) -> str | None:
    parts = [int(part) for part in text.split(".")]
    if max(parts) > 255:
        return None
    usual = 0 < parts[0] < 224
    start = number = int.from_bytes(bytes(parts), "big")
    while True:
        number = successor(number, 1 << 32, key)
        parts = number.to_bytes(4, "big")
        if number == start or (0 < parts[0] < 224) == usual:
            return ".".join(map(str, parts))


def _secret(text: str, key: str) -> str:
    if set(text) <= set(HEX):
        return permuted_text(text, key, alphabets=[HEX])
    return permuted_text(text, key)


def _person(text: str, key: str) -> str:
    out = []
    for name in text.split(" "):
        known = next((names for names in FIRST_NAMES if name in names), None)
        if name.lower() in PARTICLES:
            out.append(name)
        elif known:
            out.append(known[successor(known.index(name), len(known), key)])
        else:
            out.append(permuted_text(name, key, valid=lambda new: not any(
                new.capitalize() in names for names in FIRST_NAMES)))
    return " ".join(out)


# A capitalised name, or one in a script without capitals; initials may precede it.
CAPITAL = r"[^\W\d_a-zß-öø-ÿа-џά-ώ]"
NAME = rf"{CAPITAL}[^\W\d_]*(?:['’-][^\W\d_]+)*"
FULL_NAME = rf"(?:{CAPITAL}\. ?)*{NAME}(?:(?: (?:{'|'.join(PARTICLES)}))* {NAME}){{0,3}}"

# Kind, characters of which every match has one (none: always sought), pattern and
# surrogate. A group named "own" is replaced alone; earlier kinds take precedence.
KINDS = [
    ("email", "@", re.compile(r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,}"), _email),
    ("secret", "=:", re.compile(
        r"(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)"
        # After a colon alone, plain words are prose.
        r"(?:[\"']?\s*=\s*[\"']?|[\"']?\s*:\s*[\"']|[\"']?\s*:\s*(?=[\w+/.~-]*(?:\d|[a-z][A-Z])))"
        r"(?P<own>[\w+/.~-]{8,})"), _secret),
    ("secret", "AgsxX", re.compile(
        r"\b(?:AKIA|ASIA|gh[pousr]_|sk-|xox[abp]-)(?P<own>[A-Za-z0-9-]{16,})"), _secret),
    ("address", ".", re.compile(r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d)"), _address),
    ("card", "3456", re.compile(r"(?<![\w+])[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w)"), _card),
    ("account", "", re.compile(
        r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"), _account),
    ("phone", "+(-.", re.compile(
        r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
        r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)"), _phone),
    ("number", "-", re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"), _number),
    ("person", "", re.compile(
        r"\b(?:(?:Mrs?|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Mlle|Sra?|Srta|[Гг]-(?:н|жа)|[Дд]-р"
        r"|[Гг]оспо(?:дин|жа)|[Κκ](?:ος|α|ύριος|υρία))\.?|[Κκ]\.) "
        rf"(?P<own>{FULL_NAME})"), _person),
    ("person", "", re.compile(
        rf"\b(?={CAPITAL})(?:{'|'.join(name for names in FIRST_NAMES for name in names)})"
        rf" {FULL_NAME}"), _person),
]


def replace_entities(text: str, key: str) -> tuple[str, int]:
    """``text`` with surrogates, and how many entities were replaced."""
    found: list[tuple[int, int, str]] = []
    for kind, needs, pattern, surrogate in KINDS:
        if needs and not any(c in text for c in needs):
            continue
        for match in pattern.finditer(text):
            start, end = match.span("own" if "own" in pattern.groupindex else 0)
            if all(end <= a or b <= start for a, b, _ in found):
                new = surrogate(text[start:end], f"{key}:{kind}")
                if new is not None and new != text[start:end]:
                    found.append((start, end, new))
    parts, at = [], 0
    for start, end, new in sorted(found):
        parts += [text[at:start], new]
        at = end
    return "".join([*parts, text[at:]]), len(found)


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """All rows and columns, with personal data in ``text_col`` replaced.

    E-mail and network addresses, card, account, phone and social security
    numbers, secrets, and names after a title or with a known first name are
    replaced, and counted in a new column ``n_replaced`` (which takes the place
    of one of that name). Equal entities have equal surrogates everywhere,
    phone and account numbers in any spelling, and different ones different
    ones. A null or empty text stays as it is; an empty table gives no rows.
    """
    docs = docs.drop("n_replaced")
    at = docs.columns.index(text_col)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(None, 0) if text is None else replace_entities(text, key)
                     for text in batch.column(at).to_pylist()]
            columns = list(batch.columns)
            columns[at] = pa.array([text for text, _ in pairs], pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([n for _, n in pairs], pa.int32())],
                [*batch.schema.names, "n_replaced"])

    schema = StructType([*docs.schema, StructField("n_replaced", IntegerType())])
    return docs.mapInArrow(replace, schema)


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced, ready to be shared."""
    return replace_personal_data(documents(spark, tables_dir), KEY)
