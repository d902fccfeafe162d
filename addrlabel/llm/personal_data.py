"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Exact rules find the usual spellings.  A character-level tagger (bidirectional
LSTM with a CRF layer) adds spellings that the rules miss, such as
``ann (at) mail (dot) example`` or a phone number without its plus sign.  It
learns from spans that the rules found in a bounded sample of the texts: each is
learned as it stands and in rewritten forms.

An added span must also hold up as its kind, e.g. a card number needs a valid
checksum, and an address needs an "at" and a "dot" in one of many spellings.  The
tagger therefore reads every stretch of a text that such a span could lie in, with
its surroundings, and no others: nothing found elsewhere could hold up.  Stretches
have any length.  A possible address is taken whole if the tagger recognizes most of
it.  So that it leaves ``look at this dot pattern`` alone, it also learns from such phrases,
made of the texts' own words, and from plain lists of numbers.  Longer spans win over shorter ones, and nothing may overlap what the
rules found.

Null texts count as empty.  Positions are code points, ends exclusive.  Texts of
any length are searched whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from addrlabel.llm.sequence_tagger import PADDING, Tagger, character_classes
from addrlabel.llm.textio import read_table

KINDS = ("email", "ip", "card", "phone")
SPAN_TYPE = "array<struct<kind: string, start: int, end: int, by_rule: boolean>>"
WINDOW = 80
AROUND = 24               # characters read on both sides of a stretch
SAMPLE_TEXTS = 4_000      # texts searched for spans to learn from, at most
PART_CHARACTERS = 4_000   # characters of a long text to learn from
SAMPLE_SPANS = 600        # spans learned from, at most
TRAINING_STEPS = 480
READ_AT_ONCE = 40_000     # characters

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANCHOR = re.compile(r"[0-9@]")
# Addresses in disguise: an "at" as a word or sign, what may stand before it (read backwards) and after it.
_AT = re.compile(r"[@aA](?:(?<=@)|(?<![^\W_].)[tT](?![^\W_]))")
_BEFORE_AT = re.compile(r" ?[(\[{<]? ?[\w.%+-]+(?:(?: ?[)\]}>] ?tod ?[(\[{<] ?| tod )[\w.%+-]+)*", re.I)
_AFTER_AT = re.compile(r" ?[)\]}>]? ?[\w-]+(?:(?:\.| ?[(\[{<] ?dot ?[)\]}>] ?| dot )[\w-]+)+", re.I)
_NUMBERS = re.compile(r"[0-9(][0-9 ()\[\]./_-]{6,}+")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_WORDS = re.compile(r"\b[^\W\d_]+\b")

# What an added span must look like as a whole.
_FORMS = {
    "email": re.compile(r"[\w.%+-]+ ?(?:@|[(\[]at[)\]]) ?[\w-]+(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]+)+"),
    "ip": re.compile(r"[0-9]{1,3}(?:(?: ?\. ?|\[\.\])[0-9]{1,3}){3}"),
    "card": re.compile(r"[0-9](?:[ ./_-]{0,3}[0-9]){12,18}"),
    "phone": re.compile(r"\(?[0-9]{1,4}\)?(?:[ ./-]{1,2}\(?[0-9]{2,5}\)?){2,5}"),
}

# Other spellings of "@" and "." in addresses.
_SPELLINGS = ((" (at) ", " (dot) "), ("[at]", "."), (" [at] ", "[dot]"), (" (AT) ", " (DOT) "), (" at ", " dot "),
              (" {at} ", " {dot} "), (" AT ", " DOT "), (" at ", "."))


def valid_card(digits: str) -> bool:
    """13 to 19 digits whose Luhn checksum is right."""
    if not 13 <= len(digits) <= 19:
        return False
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches, found from each ``@`` outwards, so that long runs of letters cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        local = _LOCAL.match(text[done:at][::-1]).end()
        domain = _DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield at - local, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans in the usual spellings: by kind, then by start."""
    spans = [("email", *span) for span in _emails(text)]
    if not _ANCHOR.search(text):
        return spans
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    spans += [("card", *m.span()) for m in _CARD.finditer(text) if valid_card(_NOT_DIGIT.sub("", m[0]))]
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return spans


def disguised_emails(text: str) -> Iterator[tuple[int, int]]:
    """What could be an address with its signs written out, found from each "at" outwards."""
    done = 0
    for at in _AT.finditer(text):
        if at.start() < done:
            continue
        after = _AFTER_AT.match(text, at.end())
        before = _BEFORE_AT.match(text[done:at.start()][::-1]) if after else None
        if before:
            yield at.start() - before.end(), after.end()
        done = after.end() if before else at.end()


def holds_up(kind: str, text: str) -> bool:
    """Whether an added span is a possible value of its kind."""
    if kind == "email" and next(disguised_emails(text), None) == (0, len(text)):
        return True
    if not _FORMS[kind].fullmatch(text):
        return False
    digits = _NOT_DIGIT.sub("", text)
    if kind == "ip":
        return all(int(n) <= 255 for n in re.findall("[0-9]+", text))
    if kind == "phone":
        # Nine digits parted by blanks alone are as likely a list of numbers.
        return 9 + (not re.search("[-()./]", text)) <= len(digits) <= 15
    return kind == "email" or valid_card(digits)


def rewritten(kind: str, value: str, draw: np.random.Generator, words: list[str] = ()) -> str:
    """Another spelling of a value that the rules would miss.

    Where brackets give an address away, it may consist of any ``words``, so that more than
    the usual names and domains are learned.
    """
    if kind == "email":
        at, dot = _SPELLINGS[draw.integers(0, len(_SPELLINGS))]
        if words and not at.strip().isalpha() and draw.integers(0, 2):
            name, *labels = [words[k] for k in draw.integers(0, len(words), draw.integers(3, 8))]
            value = f"{name}.{labels[0]}@{'.'.join(labels[1:])}" if draw.integers(0, 2) else f"{name}@{'.'.join(labels)}"
        elif draw.integers(0, 2):
            # Shorter relatives of the address: without digits, and maybe without its last label.
            plain = re.sub(r"\.[0-9]+(?=@)|[0-9]+", "", value)
            value = plain.rpartition(".")[0] if plain.partition("@")[2].count(".") > 1 and draw.integers(0, 2) else plain
        return value.replace("@", at).replace(".", dot)
    pick = draw.integers(0, 3)
    if kind == "ip":
        return value.replace(".", ("[.]", " . ", ". ")[pick])
    digits = _NOT_DIGIT.sub("", value)
    if kind == "card":
        return (".", "/", "  ")[pick].join(digits[i:i + 4] for i in range(0, len(digits), 4))
    head, a, b, c = digits[:-10], digits[-10:-7], digits[-7:-4], digits[-4:]
    return ((f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{head} {a} {b} {c}".strip())[pick]
            if len(digits) >= 10 else f"{digits[:3]}-{digits[3:6]}-{digits[6:]}")


def look_alike(words: list[str], draw: np.random.Generator) -> str:
    """Ordinary text that resembles a rewritten value: words around "at" and "dot", or a list of numbers."""
    pick, first = draw.integers(0, 5), int(draw.integers(1, 40))
    some = [words[k] for k in draw.integers(0, len(words), 4)] if words else ["this"] * 4
    if pick < 3:
        return (f"{some[0]} at {some[1]} dot {some[2]}", f"{some[0]} at the dot {some[1]} {some[2]}",
                f"{some[0]} at {some[1]} {some[2]} dot {some[3]}")[pick]
    if pick == 3:
        return ". ".join(str(first + k) for k in range(4))
    return " ".join(str(100 * (first % 6 + k + 1)) for k in range(int(draw.integers(3, 6))))


def training_windows(texts: list[str], max_spans: int = SAMPLE_SPANS, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Windows and tags: spans as they stand, rewritten ones, and text with other digits in it."""
    draw = np.random.default_rng(seed)
    inputs, tags = [], []

    def add(text: str, spans: list[tuple[str, int, int]], around: int) -> None:
        low = max(0, around - int(draw.integers(8, WINDOW - 8)))
        x, y = np.full(WINDOW, PADDING), np.zeros(WINDOW, np.int64)
        part = character_classes(text[low:low + WINDOW])
        x[:len(part)] = part
        for kind, start, end in spans:
            a, b = max(start - low, 0), min(end - low, WINDOW)
            if a < b:
                y[a:b] = 2 * KINDS.index(kind) + 2
                if start >= low:
                    y[a] -= 1
        inputs.append(x)
        tags.append(y)

    learned = 0
    for text in texts:
        spans, words = rule_spans(text), _WORDS.findall(text)
        for kind, start, end in spans[:20]:
            if learned >= max_spans:
                break
            learned += 1
            near = [s for s in spans if abs(s[1] - start) < 2 * WINDOW]
            add(text, near, start)
            for _ in range(6 if kind == "email" else 2):
                other = rewritten(kind, text[start:end], draw, words)
                left, right = text[max(0, start - WINDOW):start], text[end:end + WINDOW]
                alone = _ANCHOR.sub("x", left) + other + _ANCHOR.sub("x", right)
                add(alone, [(kind, len(left), len(left) + len(other))], len(left))
            for _ in range(2):
                add(f"{_ANCHOR.sub('x', left)} {look_alike(words, draw)} {_ANCHOR.sub('x', right)}", [], len(left) + 1)
        covered = [s for s in spans]
        free = [m.start() for m in _ANCHOR.finditer(text) if not any(a <= m.start() < b for _, a, b in covered)]
        free = free[::16][:3] + [a for a, b in disguised_emails(text) if all(b <= s[1] or s[2] <= a for s in spans)][:3]
        for at in free:
            add(text, spans, at)
        if text and learned < max_spans and len(inputs) % 4 == 0:
            add(text, spans, int(draw.integers(0, len(text))))
    if not learned:
        return np.empty((WINDOW, 0), np.int64), np.empty((WINDOW, 0), np.int64)
    return np.stack(inputs, 1), np.stack(tags, 1)


def learn(texts: list[str], steps: int = TRAINING_STEPS) -> Tagger | None:
    """A tagger from a bounded list of texts; None if the rules find nothing in them."""
    inputs, tags = training_windows(texts)
    if not inputs.shape[1]:
        return None
    tagger = Tagger(2 * len(KINDS) + 1)
    tagger.train(inputs, tags, steps)
    return tagger


def open_stretches(text: str, spans: list[tuple[str, int, int]]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Where a span besides those given could lie: possible addresses, and runs of digits and their separators."""
    parts, done = [], 0
    for start, end in sorted(s[1:] for s in spans):
        if end > done:
            parts += [text[done:start], "\0" * (end - max(start, done))]
            done = end
    rest = "".join([*parts, text[done:]])
    numbers = [m.span() for m in _NUMBERS.finditer(rest)
               if m[0].count(".") >= 3 or len(_NOT_DIGIT.sub("", m[0])) >= 9]
    return list(disguised_emails(rest)), numbers


def with_surroundings(stretches: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """The parts of a text to read for these stretches, without overlaps."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(stretches):
        start, end = max(0, start - AROUND), min(length, end + AROUND)
        if out and start <= out[-1][1]:
            start, end = out[-1][0], max(end, out.pop()[1])
        out.append((start, end))
    return out


def tagged_spans(tags: np.ndarray) -> Iterator[tuple[str, int, int]]:
    """Spans in the tags of one part of a text."""
    start, kind = -1, 0
    for i, tag in enumerate([*tags.tolist(), 0]):
        if start >= 0 and tag != 2 * kind + 2:
            yield KINDS[kind], start, i
            start = -1
        if tag and start < 0:
            start, kind = i, (tag - 1) // 2


def reconcile(text: str, known: list[tuple[str, int, int]], found: set[tuple[str, int, int]]) -> list[tuple]:
    """All spans of a text: the rules' and those added ones that hold up, longest first, without overlaps."""
    kept = list(known)
    for kind, start, end in sorted(found, key=lambda s: (s[1] - s[2], s[1])):
        end = min(end, len(text))
        while start < end and text[start].isspace():
            start += 1
        while start < end and text[end - 1] in " \n.,;:":
            end -= 1
        whole = (start == 0 or not text[start - 1].isalnum()) and (end == len(text) or not text[end].isalnum())
        if whole and holds_up(kind, text[start:end]) and all(end <= a or b <= start for _, a, b in kept):
            kept.append((kind, start, end))
    rules = set(known)
    return [(*s, s in rules) for s in sorted(kept, key=lambda s: (KINDS.index(s[0]), s[1]))]


def find_all(texts: list[str], tagger: Tagger | None) -> list[list[tuple[str, int, int, bool]]]:
    """All spans of each text; parts of many texts are tagged together, a bounded number at a time."""
    known = [rule_spans(text) for text in texts]
    found: dict[int, set] = {}
    waiting: list[tuple[int, int, int, list[tuple[int, int]]]] = []
    email = 2 * KINDS.index("email") + 1

    def decode() -> None:
        read = tagger.tag([character_classes(texts[row][start:end]) for row, start, end, _ in waiting], WINDOW)
        for (row, low, _, emails), tags in zip(waiting, read):
            spans = found.setdefault(row, set())
            spans.update((kind, a + low, b + low) for kind, a, b in tagged_spans(tags))
            is_email = (tags == email) | (tags == email + 1)
            spans.update(("email", a, b) for a, b in emails if 2 * is_email[a - low:b - low].sum() > b - a)
        waiting.clear()

    size = 0
    for row, text in enumerate(texts if tagger else []):
        emails, numbers = open_stretches(text, known[row])
        for start, end in with_surroundings(emails + numbers, len(text)):
            waiting.append((row, start, end, [s for s in emails if start <= s[0] < end]))
            size += end - start
            if size >= READ_AT_ONCE:
                decode()
                size = 0
    if waiting:
        decode()
    return [reconcile(text, known[row], found.get(row, set())) for row, text in enumerate(texts)]


def _texts(column: pa.Array) -> list[str]:
    return [t or "" for t in column.to_pylist()]


def span_column(spark: SparkSession, text: str | Column, tagger: Tagger | None) -> Column:
    """The spans of a text column."""
    shared = spark.sparkContext.broadcast(tagger)
    row = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                              ("by_rule", pa.bool_())]))

    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([[dict(zip(("kind", "start", "end", "by_rule"), s)) for s in spans]
                            for spans in find_all(_texts(texts), shared.value)], row)

    return F.arrow_udf(spans, SPAN_TYPE)(text)


def masked(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """``text`` with a placeholder such as ``<email>`` for each span; overlapping spans share one."""
    out, done = [], 0
    for start, end, kind in sorted((s[1], s[2], s[0]) for s in spans):
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def masked_column(spark: SparkSession, text: str | Column, tagger: Tagger | None) -> Column:
    """The text column with its personal data replaced; null stays null."""
    shared = spark.sparkContext.broadcast(tagger)

    def mask(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            texts = _texts(column)
            found = find_all(texts, shared.value)
            yield pa.array([masked(t, s) if v else None for t, s, v in zip(texts, found, column.is_valid().to_pylist())],
                           pa.string())

    return F.arrow_udf(mask, "string")(text)


def learn_from_documents(docs: DataFrame, max_texts: int = SAMPLE_TEXTS) -> Tagger | None:
    """A tagger from up to ``max_texts`` texts that hold an ``@`` or a digit, drawn by a hash of the text.

    A long text gives the part around its first ``@`` or digit.  Copies of a text count once.
    """
    start = F.greatest(F.regexp_instr("text", F.lit("[0-9@]")) - PART_CHARACTERS // 2, F.lit(1))
    held = docs.where(F.col("text").rlike("[0-9@]"))
    # Only about as many texts as wanted leave their tasks.
    share = min(1.0, 2 * max_texts / max(held.count(), 1))
    parts = (held.withColumn("drawn", F.pmod(F.xxhash64("text"), F.lit(1 << 40))).where(F.col("drawn") < int(share * (1 << 40)))
             .select("drawn", F.substring("text", start, F.lit(PART_CHARACTERS)).alias("text")).distinct()
             .orderBy("drawn", "text").limit(max_texts))
    return learn([row["text"] for row in parts.toLocalIterator()])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", span_column(spark, "text", learn_from_documents(docs)).alias("found"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, KINDS), F.sha2(written(F.filter("found", lambda s: s["by_rule"])), 256)
                        .alias("base_sha256"), written(F.col("found")).alias("spans"))
