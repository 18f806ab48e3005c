"""Personal data in texts: plain e-mail addresses, IPs, card and phone numbers, and disguised ones.

Plain ones follow four patterns. For disguised ones a transducer reads the text once and writes
a plain version: look-alike and full-width characters become ASCII, spelled digits become
digits, and forms like "(at)" or "dot" become signs. It notes for each character written which
source characters it stands for. The same patterns run on the plain version, and what they find
is mapped back to spans of the source.
"""

import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.llm.spans import Span, SpanIndex, by_rule, count_kind, find_spans, listed
from payrail.llm.storage import table

KINDS = ["email", "ip", "card", "phone"]

ADDRESS = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
# An address begins where its run of characters does, or where the last address ended.
EMAIL_HERE, EMAIL = re.compile(ADDRESS), re.compile(rf"(?<![A-Za-z0-9._%+-]){ADDRESS}")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

# Cyrillic and Greek letters that look like the ASCII letters below them.
LOOK_ALIKES = str.maketrans("АВЕКМНОРСТХаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧο",
                            "ABEKMHOPCTXaeopcyxijsABEZHIKMNOPTYXo")
DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
               "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_DIGIT_WORD = "|".join(DIGIT_WORDS)
_OPEN, _CLOSE = r"\s{0,3}[\[({<]\s{0,3}", r"\s{0,3}[\])}>]\s{0,3}"
_DOT = rf"{_OPEN}(?:dot|\.){_CLOSE}|\s{{1,3}}dot\s{{1,3}}"
# A bare "at" counts only before a host name. After a spelled dot any ending will do, except words
# that end no host; articles begin none.
_SPELLED_HOST = (rf"(?!(?:the|an?|this|that|each|every)\b)[\w-]{{1,63}}(?:(?:{_DOT})[\w-]{{1,63}}){{0,3}}"
                 rf"(?:{_DOT})(?!(?:on|or|of|if|an|the|and|for|with|from|that|was|und)\b)[a-z]{{2,24}}\b")
# After a plain dot the ending must be a known one; country codes that are mostly file endings
# (md, py, rs, sh, so, ps) are left out.
_ENDINGS = "|".join("""com org net edu gov mil int info biz name pro io app dev online site shop eu
ac ad ae af ag ai al am ao ar at au az ba bb bd be bf bg bh bi bj bn bo br bs bt bw by bz ca cd cf cg
ch ci cl cm cn co cr cu cv cy cz de dj dk dm do dz ec ee eg es et fi fj fm fo fr ga ge gh gi gl gm gn
gq gr gt gw gy hk hn hr ht hu id ie il im in iq ir is it je jm jo jp ke kg kh km kr kw ky kz la lb lc
li lk lr ls lt lu lv ly ma mc me mg mk ml mm mn mo mr mt mu mv mw mx my mz na ne ng ni nl no np nz om
pa pe pf pg ph pk pl pr pt pw qa re ro ru rw sa sb sc sd se sg si sk sl sm sn sr st sv sy sz td tg th
tj tl tm tn to tr tt tv tw tz ua ug uk us uy uz va vc ve vn vu ws ye za zm zw""".split())
_PLAIN_HOST = rf"[\w-]{{1,63}}(?:\.[\w-]{{1,63}}){{0,3}}\.(?:{_ENDINGS})\b(?![\w@-])"
# "More at example.com" names a site and no mailbox.
_NO_MAILBOX = "".join(rf"(?<!\b{x})" for x in """us me it him her them more online site website page
store shop blog available here find found look looked visit now out live hosted read is are and
""".split())
DISGUISES = re.compile(
    rf"(?P<at>{_OPEN}(?:at|@){_CLOSE}|\s{{1,3}}at\s{{1,3}}(?={_SPELLED_HOST})"
    rf"|(?=\s{{1,3}}at\s)(?<!\s){_NO_MAILBOX}\s{{1,3}}at\s{{1,3}}(?={_PLAIN_HOST}))"
    rf"|(?P<dot>{_DOT})"
    rf"|(?P<plus>\bplus\s{{1,3}}(?=(?:{_DIGIT_WORD})\b))"
    rf"|\b(?P<digit>{_DIGIT_WORD})\b(?:[\s-]{{1,3}}(?=(?:{_DIGIT_WORD})\b))?", re.IGNORECASE)
CUES = re.compile(
    rf"[\[({{<]\s{{0,3}}(?:at|dot|@|\.)\s{{0,3}}[\])}}>]|\sdot\s|\sat\s{{1,3}}[\w-]{{1,63}}\.[a-z]"
    rf"|\b(?:{_DIGIT_WORD})[\s-]{{1,3}}(?:{_DIGIT_WORD})\b", re.IGNORECASE)
# Greek, Cyrillic, Arabic-Indic and Devanagari digits, full-width forms, mathematical letters.
FOREIGN = re.compile("[Ͱ-ӿ٠-٩۰-۹०-९！-～"
                     "\U0001d400-\U0001d7ff]")


def _luhn(digits: str) -> bool:
    doubled = (int(x) * 2 for x in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(x - 9 * (x > 9) for x in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at = 0
    while found := at and EMAIL_HERE.match(text, at) or EMAIL.search(text, at):
        yield found.span()
        at = found.end()


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of what the four patterns find, by kind and then start."""
    spans = [(0, *x) for x in _emails(text)] if "@" in text else []
    if not DIGIT.search(text):
        return spans
    for found in IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x[-3:]) <= 255 for x in found[0].split(".")):
            spans.append((1, *found.span()))
    for kind, pattern, least, most in ((2, CARD, 13, 19), (3, PHONE, 9, 15)):
        for found in pattern.finditer(text):
            digits = "".join(DIGIT.findall(found[0]))
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                spans.append((kind, *found.span()))
    return spans


def _ascii(char: str) -> str:
    """The ASCII character that a foreign one stands for; one character always gives one."""
    plain = unicodedata.normalize("NFKC", char)
    digit = unicodedata.digit(char, None)
    return str(digit) if digit is not None else plain if len(plain) == 1 else char


def without_disguise(text: str) -> tuple[str, list[int], list[int]]:
    """The plain version, and for each of its characters the source's start and end."""
    same_length = FOREIGN.sub(lambda x: _ascii(x[0]), text).translate(LOOK_ALIKES)
    parts, starts, ends, at = [], [], [], 0
    for found in DISGUISES.finditer(same_length):
        begin, end = found.span()
        parts.append(same_length[at:begin])
        starts.extend(range(at, begin))
        ends.extend(range(at + 1, begin + 1))
        sign = {"at": "@", "dot": ".", "plus": "+"}.get(
            found.lastgroup or "") or DIGIT_WORDS[found["digit"].lower()]
        parts.append(sign)
        starts.append(begin)
        # White space after a spelled digit joins it to the next, but isn't part of it.
        ends.append(found.end("digit") if found["digit"] else end)
        at = end
    parts.append(same_length[at:])
    starts.extend(range(at, len(text)))
    ends.extend(range(at + 1, len(text) + 1))
    return "".join(parts), starts, ends


def personal_spans(text: str) -> list[Span]:
    """All spans of a text, by kind and then start; plain ones are marked as found by rule."""
    spans = [(*x, True) for x in plain_spans(text)]
    if CUES.search(text) or not text.isascii() and FOREIGN.search(text):
        plain, starts, ends = without_disguise(text)
        more = [(kind, starts[a], ends[b - 1], False) for kind, a, b in plain_spans(plain)]
        # A plain span may be only the end of a disguised one; then both stay.
        found = SpanIndex(spans)
        spans += [x for x in more if not found.cover(x[1], x[2])]
        spans.sort()
    return spans


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for each row of ``docs`` (doc_id, text), in code points, ends exclusive.

    Each span has its kind (a position in ``KINDS``) and whether a plain pattern found it. Null
    and empty texts have none; rows that repeat have their spans each.
    """
    return find_spans(docs, lambda: lambda texts: [personal_spans(x) for x in texts])


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    return find_personal_data(table(spark, root, "documents")).select(
        "doc_id", *[count_kind(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)],
        F.sha2(listed(by_rule(), KINDS), 256).alias("base_sha256"),
        listed("spans", KINDS).alias("spans"))


def masked(text: str) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping ones by the first's."""
    parts, at = [], 0
    for start, end, kind in sorted((a, b, kind) for kind, a, b, _ in personal_spans(text)):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text`` and ``n_chars``, if there, brought up to date.

    Null texts stay null, and all other columns as they are.
    """
    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(masked, na_action="ignore")

    result = docs.withColumn("text", mask("text"))
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return result.select(docs.columns)
