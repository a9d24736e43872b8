"""Find personal data: patterns for what has a fixed form, a trained tagger for how people write it.

The tagger is a character-level bidirectional LSTM with a conditional random field on top, trained
here from labelled spans. It reads overlapping windows around digits and at signs, without which
none of the forms it knows exists. What the windows find is reconciled over the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm.corpus import table

KINDS = ("email", "ip", "card", "phone")
#: Characters of a window to learn from, and of one to search.
WINDOW, SEARCHED = 64, 144
#: Spans up to this length lie whole in a searched window; around longer addresses it is widened, up to ``WIDEST``.
REACH, WIDEST = 64, 576
HIDDEN = 24

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TRIGGER = re.compile(r"[0-9@]")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of all matches of the fixed forms, leftmost and without overlap per kind."""
    out, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            out.append((0, start, free := domain.end()))
        at = text.find("@", max(at + 1, free))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.group().split(".")):
            out.append((1, m.start(), m.end()))
    for m in CARD.finditer(text):
        if 13 <= len(d := _digits(m.group())) <= 19 and luhn(d):
            out.append((2, m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m.group())) <= 15:
            out.append((3, m.start(), m.end()))
    return out


#: Character classes that the tagger reads: letters and digits fall together, punctuation does not.
_MARKS = " \n@.-+()_/,:;#=\"'[]*%&|"


def encode(text: str) -> list[int]:
    out = []
    for c in text:
        if "0" <= c <= "9":
            out.append(1)
        elif c.isalpha():
            out.append(3 if c.isupper() else 2)
        else:
            out.append(4 + _MARKS.find(c) if c in _MARKS else 4 + len(_MARKS))
    return out


SYMBOLS = 5 + len(_MARKS)
TAGS = 1 + 2 * len(KINDS)


@dataclass
class Tagger:
    """Weights: input and recurrent ones per direction, the output layer, and tag transitions."""

    wx: np.ndarray
    wh: np.ndarray
    out: np.ndarray
    bias: np.ndarray
    moves: np.ndarray

    def parts(self) -> list[np.ndarray]:
        return [self.wx, self.wh, self.out, self.bias, self.moves]


def new_tagger(seed: int = 3) -> Tagger:
    rng = np.random.default_rng(seed)
    wx = rng.normal(0, 0.3, (2, SYMBOLS, 4 * HIDDEN))
    wx[:, :, HIDDEN:2 * HIDDEN] += 1
    moves = np.zeros((TAGS, TAGS))
    for k in range(len(KINDS)):
        # The inside of a span follows its beginning or its inside only.
        moves[:, 2 + 2 * k] = -6
        moves[[1 + 2 * k, 2 + 2 * k], 2 + 2 * k] = 0
    return Tagger(wx, rng.normal(0, 0.15, (2, HIDDEN, 4 * HIDDEN)), rng.normal(0, 0.2, (2 * HIDDEN, TAGS)), np.zeros(TAGS), moves)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def read(net: Tagger, x: np.ndarray) -> tuple[np.ndarray, list]:
    """Scores of every tag at every character of the windows ``x`` (n, length), and what learning needs."""
    n, length = x.shape
    states, memory = np.zeros((length, n, 2 * HIDDEN), net.wx.dtype), []
    for way in (0, 1):
        h = c = np.zeros((n, HIDDEN), net.wx.dtype)
        steps = []
        for t in range(length) if way == 0 else range(length - 1, -1, -1):
            gates = net.wx[way][x[:, t]] + h @ net.wh[way]
            rest = _sigmoid(gates[:, :3 * HIDDEN])
            i, f, o = rest[:, :HIDDEN], rest[:, HIDDEN:2 * HIDDEN], rest[:, 2 * HIDDEN:]
            g = np.tanh(gates[:, 3 * HIDDEN:])
            before, old = h, c
            c = f * c + i * g
            top = np.tanh(c)
            h = o * top
            states[t, :, way * HIDDEN:(way + 1) * HIDDEN] = h
            steps.append((t, i, f, o, g, before, old, top))
        memory.append(steps)
    return states @ net.out + net.bias, [states, memory]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def gradients(net: Tagger, x: np.ndarray, y: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean negative log-likelihood of the tag sequences ``y`` and its gradient for every weight."""
    scores, (states, memory) = read(net, x)
    length, n, _ = scores.shape
    forward, back = np.zeros_like(scores), np.zeros_like(scores)
    forward[0] = scores[0]
    for t in range(1, length):
        forward[t] = scores[t] + _log_sum(forward[t - 1][:, :, None] + net.moves, 1)
    for t in range(length - 2, -1, -1):
        back[t] = _log_sum(net.moves + (scores[t + 1] + back[t + 1])[:, None, :], 2)
    total = _log_sum(forward[-1], 1)
    rows = np.arange(n)
    gold = sum(scores[t, rows, y[:, t]] for t in range(length)) + sum(net.moves[y[:, t - 1], y[:, t]] for t in range(1, length))
    d_scores = np.exp(forward + back - total[None, :, None])
    d_moves = np.zeros_like(net.moves)
    for t in range(length):
        d_scores[t, rows, y[:, t]] -= 1
        if t:
            d_moves += np.exp(forward[t - 1][:, :, None] + net.moves + (scores[t] + back[t])[:, None, :]
                              - total[:, None, None]).sum(axis=0)
            np.subtract.at(d_moves, (y[:, t - 1], y[:, t]), 1)
    d_scores /= n
    d_out = np.einsum("tnh,tnk->hk", states, d_scores)
    d_states = d_scores @ net.out.T
    d_wx, d_wh, one_hot = np.zeros_like(net.wx), np.zeros_like(net.wh), np.eye(SYMBOLS)
    for way in (0, 1):
        dh = dc = np.zeros((n, HIDDEN))
        for t, i, f, o, g, before, old, top in reversed(memory[way]):
            dh = dh + d_states[t, :, way * HIDDEN:(way + 1) * HIDDEN]
            dc = dc + dh * o * (1 - top * top)
            d = np.hstack([dc * g * i * (1 - i), dc * old * f * (1 - f), dh * top * o * (1 - o), dc * i * (1 - g * g)])
            d_wx[way] += one_hot[x[:, t]].T @ d
            d_wh[way] += before.T @ d
            dh, dc = d @ net.wh[way].T, dc * f
    return float((total - gold).mean()), [d_wx, d_wh, d_out, d_scores.sum(axis=(0, 1)), d_moves / n]


def train(x: np.ndarray, y: np.ndarray, epochs: int = 10, batch: int = 50, rate: float = 0.03) -> Tagger:
    """A tagger fitted with Adam."""
    net, rng, t = new_tagger(), np.random.default_rng(5), 0
    first, second = [np.zeros_like(p) for p in net.parts()], [np.zeros_like(p) for p in net.parts()]
    for epoch in range(epochs):
        order = rng.permutation(len(x))
        for k in range(0, len(x), batch):
            at, t = order[k:k + batch], t + 1
            for p, g, m, v in zip(net.parts(), gradients(net, x[at], y[at])[1], first, second):
                g = np.clip(g, -1, 1)
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * 0.8 ** epoch * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
    return Tagger(*[p.astype(np.float32) for p in net.parts()])


def best_tags(net: Tagger, x: np.ndarray) -> np.ndarray:
    """Most likely tag sequence of each window."""
    scores, _ = read(net, x)
    best, came = scores[0], []
    for t in range(1, len(scores)):
        ways = best[:, :, None] + net.moves
        came.append(ways.argmax(axis=1))
        best = scores[t] + ways.max(axis=1)
    tags = [best.argmax(axis=1)]
    for step in reversed(came):
        tags.append(step[np.arange(len(x)), tags[-1]])
    return np.array(tags[::-1]).T


def labelled_windows(texts: list[str], count: int = 1400, seed: int = 9) -> tuple[np.ndarray, np.ndarray]:
    """Windows of corpus text with made-up data written into them, and their tags.

    Each kind comes in its fixed form and in freer ones: phone numbers without a country code,
    cards grouped by other signs, addresses spaced out. Numbers that are no personal data serve as
    counter-examples.
    """
    rng = np.random.default_rng(seed)
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    pick = lambda *x: x[rng.integers(len(x))]
    plain = "".join(texts) or "some words of plain text and more of them. " * 40

    def word() -> str:
        found = re.findall(r"[a-z]{2,9}", plain[(k := int(rng.integers(len(plain)))):k + 60])
        return pick(*found) if found else "name"

    def card() -> str:
        body = pick("4", "5", "37") + digits(13)
        body = next(body + str(d) for d in range(10) if luhn(body + str(d)))
        sep = pick("", "", " ", "-", ".", "/", "_", "  ")
        return sep.join(body[i:i + 4] for i in range(0, len(body), 4))

    def phone() -> str:
        return pick(f"+{digits(1)} ({digits(3)}) {digits(3)}-{digits(4)}", f"+{digits(2)} {digits(3)} {digits(7)}",
                    f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}", f"+{digits(11)}",
                    f"({digits(3)}) {digits(3)} {digits(4)}", f"{digits(3)}.{digits(3)}.{digits(4)}")

    def email() -> str:
        at, dot = pick(("@", "."), ("@", "."), (" @ ", "."), ("@", " . "), (" @ ", " . "))
        return f"{word()}{pick('.', '_', '')}{pick(word(), digits(2))}{at}{word()}{pick('', digits(1))}{dot}{pick('com', 'org', 'de')}"

    makers = [email, lambda: ".".join(str(v) for v in rng.integers(0, 256, 4)), card, phone]
    others = [lambda: digits(int(rng.integers(1, 9))), lambda: digits(int(rng.integers(12, 17))), lambda: f"{digits(2)}.{digits(2)}.{digits(4)}",
              lambda: f'{word()} = "{"".join(pick(*"0123456789abcdef") for _ in range(32))}"', lambda: f"{digits(1)}.{digits(1)}.{digits(1)}",
              lambda: f"{digits(4)}-{digits(2)}-{digits(2)}", lambda: f"@{word()}", lambda: f"{digits(2)}:{digits(2)}"]
    x, y = np.zeros((count, WINDOW), int), np.zeros((count, WINDOW), int)
    for row in range(count):
        at = int(rng.integers(max(1, len(plain) - WINDOW)))
        text = plain[at:at + int(rng.integers(3, 25))] + " "
        tags = [0] * len(text)
        for _ in range(2):
            kind = int(rng.integers(len(makers) + 3))
            new = makers[kind]() if kind < len(makers) else pick(*others)()
            tags += [1 + 2 * kind] + [2 + 2 * kind] * (len(new) - 1) if kind < len(makers) else [0] * len(new)
            gap = pick(" ", ", ", ". ", " and ", "\n", f" {word()} {word()} ")
            text, tags = text + new + gap, tags + [0] * len(gap)
        text += plain[at + 50:at + 50 + WINDOW]
        code = (encode(text[:WINDOW]) + [4] * WINDOW)[:WINDOW]
        x[row], y[row] = code, (tags + [0] * WINDOW)[:WINDOW]
    return x, y


def windows(text: str) -> list[int]:
    """Starts of windows such that each span of up to ``REACH`` characters with a digit or at sign is whole in one.

    Whole means that the window shows a character on both sides of it, unless the text ends there.
    """
    out, covered = [], -1
    for m in TRIGGER.finditer(text):
        # ``covered`` is the last place where a span can begin and be whole in a window so far.
        while m.start() > covered:
            out.append(max(0, m.start() - REACH, covered))
            covered = out[-1] + SEARCHED - 1 - REACH
    return out


def _valid(kind: int, text: str) -> bool:
    """Exact check of a tagged span; a number of the right length alone is not enough."""
    digits = _digits(text)
    if kind == 0:
        return bool(re.fullmatch(r"[\w.%+-]+ ?@ ?[\w-]+(?: ?\. ?[\w-]+)+", text))
    if kind == 1:
        parts = re.split(r"[^0-9]+", text)
        return len(parts) == 4 and all(p and len(p) <= 3 and int(p) <= 255 for p in parts)
    if kind == 2:
        return 13 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15 and len(re.findall(r"[0-9]+", text)) >= 3 and not re.search(r"[^0-9 ().+-]", text)


def tagged_spans(texts: list[str], net: Tagger) -> list[list[Span]]:
    """Spans that the tagger finds in each text.

    Where windows overlap, a span counts if one window sees it whole, away from its cut edges. A
    window that cuts an address is widened on that side and read again. Of overlapping spans the
    longest stays, then the leftmost.
    """
    places = {(i, s, s + SEARCHED) for i, text in enumerate(texts) for s in windows(text)}
    found: list[set[Span]] = [set() for _ in texts]
    while places:
        wider = set()
        for width in sorted({end - start for _, start, end in places}):
            alike = sorted(p for p in places if p[2] - p[1] == width)
            for k in range(0, len(alike), 256):
                part = alike[k:k + 256]
                x = np.array([(encode(texts[i][s:e]) + [4] * width)[:width] for i, s, e in part])
                for (i, start, end), tags in zip(part, best_tags(net, x)):
                    for b in np.flatnonzero(tags % 2 == 1):
                        e = b + 1
                        while e < width and tags[e] == tags[b] + 1:
                            e += 1
                        kind = int(tags[b] - 1) // 2
                        before, after = b == 0 and start > 0, e == width and end < len(texts[i])
                        span = texts[i][start + b:start + e]
                        if before or after:
                            if kind == 0 and "@" in span and width < WIDEST:
                                wider.add((i, max(0, start - REACH * before), end + REACH * after))
                        elif span and span == span.strip() and _valid(kind, span):
                            found[i].add((kind, int(start + b), int(start + e)))
        places = wider
    out = []
    for spans in found:
        kept: list[Span] = []
        for s in sorted(spans, key=lambda s: (s[1] - s[2], s[1])):
            if all(s[2] <= k[1] or k[2] <= s[1] for k in kept):
                kept.append(s)
        out.append(kept)
    return out


def find_private_data(docs: DataFrame, net: Tagger) -> DataFrame:
    """Personal data in every whole text: doc_id, counts per kind, base_spans and spans.

    Counts and ``base_spans`` are of the fixed forms. ``spans`` adds those of the tagger that
    overlap none of them. Spans read kind:start:end, by kind and start, in code points with the end
    excluded. A null text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def listed(spans: list[Span]) -> str:
        return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = [t if isinstance(t, str) else "" for t in pdf["text"]]
            marked = [i for i, t in enumerate(texts) if TRIGGER.search(t)]
            base: list[list[Span]] = [[] for _ in texts]
            spans: list[list[Span]] = [[] for _ in texts]
            for i, more in zip(marked, tagged_spans([texts[i] for i in marked], shared.value)):
                base[i] = pattern_spans(texts[i])
                taken = sorted((a, b) for _, a, b in base[i])
                starts = np.array([a for a, _ in taken])
                reach = np.maximum.accumulate([b for _, b in taken]) if taken else starts
                clear = lambda s: not (k := np.searchsorted(starts, s[2])) or reach[k - 1] <= s[1]
                spans[i] = base[i] + [s for s in more if clear(s)]
            counts = {f"n_{name}": [sum(s[0] == k for s in b) for b in base] for k, name in enumerate(KINDS)}
            yield pd.DataFrame({"doc_id": pdf["doc_id"], **counts, "base_spans": list(map(listed, base)),
                                "spans": list(map(listed, spans))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        find, f"doc_id {kind}, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_spans string, spans string")


def learn_tagger(docs: DataFrame, max_docs: int = 200) -> Tagger:
    """A tagger trained on windows of at most ``max_docs`` documents, drawn by hash, with labelled spans."""
    # Hashes are spread evenly, so a bound on them leaves a few times as many rows as needed, whatever the number of tasks.
    most = min(2 ** 63 - 1, -2 ** 63 + 8 * max_docs * 2 ** 64 // max(docs.count(), 1))
    rows = (docs.select("text", F.xxhash64("text").alias("draw")).where(F.col("draw") <= most).where("text != ''")
            .orderBy("draw").limit(max_docs))
    return train(*labelled_windows([r["text"] for r in rows.collect()]))


def private_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans."""
    docs = table(spark, sf_dir, "documents")
    found = find_private_data(docs, learn_tagger(docs))
    return found.select("doc_id", *[f"n_{k}" for k in KINDS],
                        F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")
