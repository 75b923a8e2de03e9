"""Finding and masking e-mail addresses, IP addresses, card and phone numbers in texts.

Patterns find the well-formed ones.  A conditional random field over word shapes adds those
written in other ways, such as phone numbers without a country code.  It labels the words that
hold a digit or an at sign; every other word is outside by definition, so the best labels of a
text are those of its runs of such words, and only these are decoded.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm import crf
from tallyard.llm.text_arrays import map_slices

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits that fails from its first digit fails from its others, so they aren't tried.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_CUE = re.compile(r"[0-9@]")
_GAP = re.compile(r"[\x20\x09-\x0D]")
_WORD_BEFORE = re.compile(r"([^\x20\x09-\x0D]{1,20})[\x20\x09-\x0D]*$")
_EDGE = re.compile(r"^[^\w+(]+|[^\w)]+$")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number holds."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[Span]:
    """Works from each at sign, so that long words without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.fullmatch(text, start - 1, start):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def well_formed(text: str) -> dict[str, list[Span]]:
    """Spans of each kind by pattern, leftmost first and without overlaps within a kind."""
    def octets(found: str) -> bool:
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found.split("."))

    return {
        "email": list(_emails(text)) if "@" in text else [],
        "ip": [m.span() for m in _IP.finditer(text) if octets(m[0])],
        "card": [m.span() for m in _CARD.finditer(text)
                 if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)],
        "phone": [m.span() for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
        if "+" in text else []}


def _cue_words(text: str) -> Iterator[Span]:
    """Words that hold a digit or an at sign."""
    found = _CUE.search(text)
    while found:
        start = found.start()
        while start and not _GAP.match(text, start - 1):
            start -= 1
        stop = _GAP.search(text, found.end())
        stop = stop.start() if stop else len(text)
        yield start, stop
        found = _CUE.search(text, stop)


def runs_of(text: str) -> list[list[Span]]:
    """Neighbouring words that hold a digit or an at sign, up to a line's end."""
    runs: list[list[Span]] = []
    for start, stop in _cue_words(text):
        if runs and start - runs[-1][-1][1] <= 2 and text[runs[-1][-1][1]:start].strip(" ") == "":
            runs[-1].append((start, stop))
        else:
            runs.append([(start, stop)])
    return runs


def _shape(word: str) -> str:
    """Digits as 9, capitals as A, other letters as a; at most 24 characters."""
    return "".join("9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c for c in word[:24])


def _features(text: str, run: Sequence[Span]) -> list[list[str]]:
    shapes = [_shape(_EDGE.sub("", text[a:b])) for a, b in run]
    before = _WORD_BEFORE.search(text, max(0, run[0][0] - 24), run[0][0])
    cue = before[1].lower().strip(":.,;#") if before else ""
    out = []
    for i, shape in enumerate(shapes):
        brief = re.sub(r"(.)\1+", r"\1+", shape)
        left = shapes[i - 1] if i else "^"
        right = shapes[i + 1] if i + 1 < len(shapes) else "$"
        out.append([f"shape={shape}", f"brief={brief}", f"digits={min(shape.count('9'), 20)}",
                    f"signs={''.join(sorted(set(shape) - set('9Aa')))}", f"left={left}", f"right={right}",
                    f"both={left} {shape}", f"cue={cue if i == 0 else ''}"])
    return out


def example_table(rows: int = 900, seed: int = 3) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """A small labelled table: short texts and their (kind, start, end).

    All people, numbers and addresses in it are invented.  Half of the texts hold numbers that are
    no personal data, such as dates, prices, versions and keys.
    """
    rng = random.Random(seed)
    forms = {
        "phone": ["+9 (999) 999-9999", "+99 99 9999 9999", "(999) 999-9999", "999-999-9999", "999.999.9999",
                  "9-999-999-9999", "(999)999-9999", "+99-999-9999999", "099 9999 9999"],
        "card": ["9999 9999 9999 9999", "9999-9999-9999-9999", "9999999999999999", "9999 999999 99999",
                 "999999999999999"],
        "email": ["aaaa.99@aaaa9.aaaaa.aaa", "aaaaa@aaaaaa.aaa", "a.aaaaaa@aaaa", "aaa_aaa9@aaaaaaa.aa"],
        "ip": ["99.9.99.999", "999.999.9.99", "99.999.99.9"]}
    others = ["9999-99-99", "99/99/9999", "99:99", "$99.99", "v9.9.9", "9.9", "9,999", "#9999", "9999", "99%", "9",
              "99999", "9999999", "999999999999", "a99a99a9a99a9aa99999a9aa9a99aa9", "\"a9aa999a99aa99a9aa9\"",
              "A99", "9aa", "99.9", "99999999999999999999999", "9999-9999", "99 999", "@aaaa", "9999/99"]
    cues = {"phone": ["call", "tel", "phone", "fax", "mobile"], "card": ["card", "visa", "paid with"],
            "email": ["mail", "write to", "contact"], "ip": ["from", "host", "address"],
            "": ["in", "version", "token =", "order", "about", "since", "no.", "call", "from", "id", "page"]}
    plain = ["the", "report", "was", "sent", "and", "they", "met", "la", "casa", "der", "bericht", "avec", "nous"]
    fill = {"9": "0123456789", "a": "abcdefghiklmnoprstu", "A": "ABCDEFGHKLMNPRST"}
    table = []
    for i in range(rows):
        kind = rng.choice(KINDS) if i % 2 else ""
        value = "".join(rng.choice(fill[c]) if c in fill else c for c in rng.choice(forms.get(kind, others)))
        lead = rng.choices(plain, k=rng.randint(1, 3)) + ([rng.choice(cues[kind])] if rng.random() < 0.5 else [])
        start = len(" ".join(lead)) + 1
        text = " ".join([*lead, value + rng.choice(["", "", ".", ","]), *rng.choices(plain, k=2)])
        table.append((text, [(kind, start, start + len(value))] if kind else []))
    return table


def train(table: Sequence[tuple[str, Sequence[tuple[str, int, int]]]]) -> crf.Chain:
    """Learn the labels of words from texts with their (kind, start, end)."""
    sequences, labels = [], []
    for text, spans in table:
        for run in runs_of(text):
            row = []
            for a, b in run:
                own = next(((k, s) for k, s, e in spans if a < e and s < b), None)
                row.append("O" if own is None else f"{'B' if a <= own[1] < b else 'I'}-{own[0]}")
            sequences.append(_features(text, run))
            labels.append(row)
    return crf.train(sequences, labels)


@lru_cache
def default_chain() -> crf.Chain:
    """The field trained on the example table."""
    return train(example_table())


def _plausible(kind: str, found: str) -> bool:
    digits = _digits(found)
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        return 9 <= len(digits) <= 15 and not any(c.isalpha() for c in found)
    return kind == "email" and "@" in found[1:-1]


def find_all(texts: Sequence[str], chain: crf.Chain) -> list[tuple[dict[str, list[Span]], dict[str, list[Span]]]]:
    """For each text the spans by pattern, and all spans with those that the field adds.

    An added span overlaps no other one.  Card numbers must pass their check digit, and phone
    numbers have 9 to 15 digits.
    """
    base = [well_formed(t) for t in texts]
    runs = []
    for i, (text, known) in enumerate(zip(texts, base)):
        taken = sorted(s for spans in known.values() for s in spans)
        for run in runs_of(text):
            # A run that patterns explain whole, or that has too few digits for any kind, adds nothing.
            a, b = run[0][0], run[-1][1]
            if "@" in text[a:b] or b - a >= 9:
                if not any(s <= a + 1 and b - 4 <= e for s, e in taken):
                    runs.append((i, run))
    decoded = chain.decode([_features(texts[i], run) for i, run in runs])
    full = [{k: list(v) for k, v in known.items()} for known in base]
    for (i, run), labels in zip(runs, decoded):
        at = 0
        while at < len(labels):
            kind = labels[at][2:]
            last = at
            while kind and last + 1 < len(labels) and labels[last + 1] == f"I-{kind}":
                last += 1
            if kind:
                word = texts[i][run[at][0]:run[last][1]]
                start = run[at][0] + len(word) - len(word := re.sub(r"^[^\w+(]+", "", word))
                stop = start + len(re.sub(r"[^\w)]+$", "", word))
                if _plausible(kind, texts[i][start:stop]) and not any(
                        s < stop and start < e for spans in full[i].values() for s, e in spans):
                    full[i][kind].append((start, stop))
            at = last + 1
    return [(b, {k: sorted(v) for k, v in f.items()}) for b, f in zip(base, full)]


def listed(spans: dict[str, list[Span]]) -> str:
    """kind:start:end of all spans, by kind and start, joined by commas; ends are exclusive."""
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in spans[kind])


def masked(text: str, spans: dict[str, list[Span]]) -> str:
    """The text with every span replaced by its kind in brackets; of overlapping ones, the first."""
    out, done = [], 0
    for a, b, kind in sorted((a, b, kind) for kind in KINDS for a, b in spans[kind]):
        if a >= done:
            out += [text[done:a], f"[{kind.upper()}]"]
        elif b > done:
            out.append("")
        done = max(done, b)
    return "".join(out) + text[done:]


def find_personal_data(docs: DataFrame, chain: crf.Chain | None = None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Personal data in every whole text.

    Returns doc_id, n_email, n_ip, n_card and n_phone (found by pattern), base_sha256 (of their
    list), spans (the list of all, with those that the field adds) and n_added.  Places count code
    points.  A null text counts as an empty one.  Repeated rows are kept.
    """
    chain = chain or default_chain()

    def work(piece: pa.RecordBatch) -> dict:
        found = find_all([t or "" for t in piece.column("text").to_pylist()], chain)
        return {"doc_id": piece.column("doc_id")} | {
            f"n_{k}": pa.array([len(b[k]) for b, _ in found], pa.int64()) for k in KINDS} | {
            "base_sha256": [hashlib.sha256(listed(b).encode()).hexdigest() for b, _ in found],
            "spans": [listed(f) for _, f in found],
            "n_added": pa.array([sum(len(f[k]) - len(b[k]) for k in KINDS) for b, f in found], pa.int64())}

    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = named.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return map_slices(named, "text", f"doc_id {kind}, {counts}, base_sha256 string, spans string, n_added long",
                      lambda: work)


def mask_personal_data(docs: DataFrame, chain: crf.Chain | None = None, text_col: str = "text") -> DataFrame:
    """The same rows and columns with personal data masked in the text; null texts stay null."""
    chain = chain or default_chain()
    names = docs.columns

    def work(piece: pa.RecordBatch) -> dict:
        texts = piece.column(text_col).to_pylist()
        found = find_all([t or "" for t in texts], chain)
        clean = [None if t is None else masked(t, f) for t, (_, f) in zip(texts, found)]
        return {n: pa.array(clean, pa.string()) if n == text_col else piece.column(n) for n in names}

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_slices(docs, text_col, schema, lambda: work)
