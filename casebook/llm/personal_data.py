"""Personal data in text, by patterns and by a character-level recurrent tagger.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers
of exact forms. A bidirectional LSTM with CRF transitions, trained in NumPy on
labelled spans, tags the characters around them and adds spans whose form the
patterns reject. It reads overlapping windows; a span seen by several windows
is taken from the one that shows most of its surroundings.

Every kind of span holds a digit or an @, so only windows with one are read.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.frames import extended
from casebook.sources import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits does; without saying so, long runs are read from each digit.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_ANCHOR = re.compile(r"[0-9@]+")

WINDOW, STRIDE = 64, 32
#: About how many texts, how many windows of each and how many windows in all the tagger is trained on at most.
TRAINING_TEXTS, TEXT_WINDOWS, TRAINING_WINDOWS = 4000, 8, 1500
_CHARACTERS, _INPUT, _HIDDEN, _TAGS = 130, 12, 16, 1 + 2 * len(KINDS)


def _is_card(digits: str) -> bool:
    if not 13 <= len(digits) <= 19:
        return False
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        # The leftmost match around this @ starts where its name does.
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _EMAIL.match(text, start)
        if found:
            yield "email", start, found.end()
            done = found.end()
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Spans of exact form, by kind and then by start; ends are exclusive."""
    spans = list(_emails(text))
    if _ANCHOR.search(text):
        for m in _IP.finditer(text):
            parts = [p.lstrip("0") for p in m.group().split(".")]
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
                spans.append(("ip", *m.span()))
        spans += [("card", *m.span()) for m in _CARD.finditer(text) if _is_card(re.sub("[ -]", "", m.group()))]
        for m in _PHONE.finditer(text):
            if 9 <= len(re.sub("[^0-9]", "", m.group())) <= 15:
                spans.append(("phone", *m.span()))
    return spans


def _characters(text: str) -> np.ndarray:
    """Character numbers: ASCII as it is, one for all others; 129 pads."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 128).astype(np.int64)


def window_starts(text: str) -> list[int]:
    """Starts of the overlapping windows that show a digit or an @."""
    cells: set[int] = set()
    for m in _ANCHOR.finditer(text):
        cells.update(range(m.start() // STRIDE, (m.end() - 1) // STRIDE + 1))
    return sorted({max(c - back, 0) * STRIDE for c in cells for back in (0, 1)})


def _window_matrix(characters: np.ndarray, starts: list[int]) -> np.ndarray:
    padded = np.append(characters, np.full(WINDOW, _CHARACTERS - 1))
    return padded[np.minimum(np.array(starts)[:, None] + np.arange(WINDOW), len(padded) - 1)]


def _tags(n: int, spans: list[Span]) -> np.ndarray:
    tags = np.zeros(n, np.int64)
    for kind, start, end in spans:
        first = 1 + 2 * KINDS.index(kind)
        tags[start], tags[start + 1 : end] = first, first + 1
    return tags


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    """Bidirectional LSTM over characters with CRF transitions between tags."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        small = lambda *shape: draw.standard_normal(shape) / np.sqrt(shape[0])
        self.parameters = {"embed": draw.standard_normal((_CHARACTERS, _INPUT)) * 0.5,
                           "emit": small(2 * _HIDDEN, _TAGS), "bias": np.zeros(_TAGS), "move": np.zeros((_TAGS, _TAGS))}
        for side in "fb":
            self.parameters |= {f"in_{side}": small(_INPUT, 4 * _HIDDEN), f"state_{side}": small(_HIDDEN, 4 * _HIDDEN),
                                f"gate_{side}": np.repeat([0.0, 1.0, 0.0, 0.0], _HIDDEN)}

    def _emissions(self, windows: np.ndarray, tape: dict | None = None) -> np.ndarray:
        """Tag scores at each place, places first."""
        p, H, states = self.parameters, _HIDDEN, []
        for side in "fb":
            steps = p["embed"] @ p[f"in_{side}"] + p[f"gate_{side}"]
            h = c = np.zeros((len(windows), H))
            out = np.zeros((WINDOW, len(windows), H))
            for t in range(WINDOW) if side == "f" else reversed(range(WINDOW)):
                a = steps[windows[:, t]] + h @ p[f"state_{side}"]
                gates, g = _sigmoid(a[:, : 3 * H]), np.tanh(a[:, 3 * H :])
                old_h, old_c = h, c
                c = gates[:, H : 2 * H] * c + gates[:, :H] * g
                wide = np.tanh(c)
                h = gates[:, 2 * H :] * wide
                out[t] = h
                if tape is not None:
                    tape.setdefault(side, []).append((t, old_h, old_c, gates, g, wide))
            states.append(out)
        h = np.concatenate(states, 2)
        if tape is not None:
            tape["h"] = h
        return h @ p["emit"] + p["bias"]

    def loss_gradients(self, windows: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log probability of the tags, and its gradients."""
        p, H, tape, n = self.parameters, _HIDDEN, {}, len(windows)
        e, move, every = self._emissions(windows, tape), p["move"], np.arange(n)
        ahead, behind = [e[0]], [np.zeros((n, _TAGS))]
        for t in range(1, WINDOW):
            ahead.append(_log_sum(ahead[-1][:, :, None] + move, 1) + e[t])
        for t in range(WINDOW - 1, 0, -1):
            behind.append(_log_sum(move + (behind[-1] + e[t])[:, None, :], 2))
        behind.reverse()
        total = _log_sum(ahead[-1], 1)
        gold = sum(e[t][every, tags[:, t]] for t in range(WINDOW)) + move[tags[:, :-1], tags[:, 1:]].sum(1)
        d_e = np.exp(np.array(ahead) + np.array(behind) - total[None, :, None])
        d_move = np.zeros_like(move)
        for t in range(1, WINDOW):
            pair = ahead[t - 1][:, :, None] + move + (e[t] + behind[t])[:, None, :] - total[:, None, None]
            d_move += np.exp(pair).sum(0)
        np.add.at(d_move, (tags[:, :-1], tags[:, 1:]), -1)
        for t in range(WINDOW):
            d_e[t, every, tags[:, t]] -= 1
        d_e, d_move = d_e / n, d_move / n
        g = {"move": d_move, "bias": d_e.sum((0, 1)), "emit": np.einsum("tbh,tbk->hk", tape["h"], d_e), "embed": np.zeros_like(p["embed"])}
        d_h = d_e @ p["emit"].T
        for side, own in (("f", slice(0, H)), ("b", slice(H, None))):
            u, d_steps = p[f"state_{side}"], np.zeros((_CHARACTERS, 4 * H))
            d_u, back, d_c = np.zeros_like(u), np.zeros((n, H)), np.zeros((n, H))
            for t, old_h, old_c, gates, x, wide in reversed(tape[side]):
                back = back + d_h[t, :, own]
                d_c = d_c + back * gates[:, 2 * H :] * (1 - wide**2)
                d_gates = np.concatenate((d_c * x, d_c * old_c, back * wide), 1) * gates * (1 - gates)
                d_a = np.concatenate((d_gates, d_c * gates[:, :H] * (1 - x * x)), 1)
                np.add.at(d_steps, windows[:, t], d_a)
                d_u += old_h.T @ d_a
                back, d_c = d_a @ u.T, d_c * gates[:, H : 2 * H]
            g[f"state_{side}"], g[f"gate_{side}"] = d_u, d_steps.sum(0)
            g[f"in_{side}"] = p["embed"].T @ d_steps
            g["embed"] += d_steps @ p[f"in_{side}"].T
        return float((total - gold).mean()), g

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """Most likely tags of each window."""
        e, move = self._emissions(windows), self.parameters["move"]
        best, back = e[0], []
        for t in range(1, WINDOW):
            options = best[:, :, None] + move
            back.append(options.argmax(1))
            best = options.max(1) + e[t]
        tags = [best.argmax(1)]
        for step in reversed(back):
            tags.append(step[np.arange(len(windows)), tags[-1]])
        return np.array(tags[::-1]).T

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Spans of each text, reconciled over its windows."""
        starts = [window_starts(t) for t in texts]
        owner = np.repeat(np.arange(len(texts)), [len(s) for s in starts])
        found: list[list[tuple[int, Span]]] = [[] for _ in texts]
        cut: list[list[Span]] = [[] for _ in texts]
        begin = [s for own in starts for s in own]
        parts = [_window_matrix(_characters(t), s) for t, s in zip(texts, starts, strict=True) if s]
        windows = np.concatenate(parts) if parts else np.zeros((0, WINDOW), np.int64)
        for lo in range(0, len(windows), 2048):
            tags = self.decode(windows[lo : lo + 2048])
            for w in np.flatnonzero(tags.any(1)).tolist():
                text, base = int(owner[lo + w]), begin[lo + w]
                for kind, s, e in tagged_spans(tags[w].tolist()):
                    end = min(base + e, len(texts[text]))
                    edges = (s if base else WINDOW, WINDOW - e if base + WINDOW < len(texts[text]) else WINDOW)
                    if end > base + s:
                        span = kind, base + s, end
                        if min(edges) > 0:
                            found[text].append((-min(edges), span))
                        else:
                            cut[text].append(span)
        return [
            apart([s for s in [*(s for _, s in sorted(f)), *rejoined(c)] if _plausible(s[0], text[s[1] : s[2]])])
            for f, c, text in zip(found, cut, texts, strict=True)
        ]


def _plausible(kind: str, found: str) -> bool:
    """Whether a tagged span has what its kind can't do without."""
    digits = sum(c in "0123456789" for c in found)
    return "@" in found if kind == "email" else digits >= {"ip": 4, "card": 13, "phone": 9}[kind]


def tagged_spans(tags: list[int]) -> list[Span]:
    """Spans that start at a first tag of a kind and run on over its inner tags."""
    spans, at = [], 0
    while at < len(tags):
        end = at + 1
        if tags[at] % 2:
            while end < len(tags) and tags[end] == tags[at] + 1:
                end += 1
            spans.append((KINDS[tags[at] // 2], at, end))
        at = end
    return spans


def rejoined(pieces: list[Span]) -> list[Span]:
    """Spans put together from overlapping pieces of one kind, each cut off by its window."""
    spans: list[Span] = []
    for kind, start, end in sorted(pieces):
        if spans and spans[-1][0] == kind and start < spans[-1][2]:
            spans[-1] = kind, spans[-1][1], max(end, spans[-1][2])
        else:
            spans.append((kind, start, end))
    return spans


def apart(spans: list[Span], taken: list[Span] = []) -> list[Span]:
    """The spans that overlap neither ``taken`` nor an earlier one of theirs."""
    # What is taken, as ranges in order that don't overlap.
    ranges: list[tuple[int, int]] = []
    for _, start, end in sorted(taken, key=lambda s: s[1]):
        if ranges and start < ranges[-1][1]:
            ranges[-1] = ranges[-1][0], max(end, ranges[-1][1])
        else:
            ranges.append((start, end))
    kept: list[Span] = []
    for span in spans:
        at = bisect(ranges, (span[1], span[2]))
        if (at == 0 or ranges[at - 1][1] <= span[1]) and (at == len(ranges) or span[2] <= ranges[at][0]):
            ranges.insert(at, (span[1], span[2]))
            kept.append(span)
    return kept


def labelled_windows(text: str, spans: list[Span], most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Characters and tags of the text's windows, of ``most`` ones spread over it if there are more."""
    starts = window_starts(text)
    if most and len(starts) > most:
        starts = [starts[i] for i in np.linspace(0, len(starts) - 1, most).astype(int)]
    if not starts:
        return np.zeros((0, WINDOW), np.int64), np.zeros((0, WINDOW), np.int64)
    own = np.append(_tags(len(text), spans), np.zeros(WINDOW, np.int64))
    at = np.minimum(np.array(starts)[:, None] + np.arange(WINDOW), len(own) - 1)
    return _window_matrix(_characters(text), starts), own[at]


def train_tagger(x: np.ndarray, y: np.ndarray, rounds: int = 8, size: int = 64, seed: int = 0) -> Tagger:
    """Fit the tagger to windows of characters with their tags."""
    model, draw = Tagger(seed), np.random.default_rng(seed)
    if not len(x):
        return model
    chosen = draw.permutation(len(x))[:TRAINING_WINDOWS]
    m = {k: np.zeros_like(v) for k, v in model.parameters.items()}
    v = {k: np.zeros_like(a) for k, a in model.parameters.items()}
    step, steps = 0, rounds * -(-len(chosen) // size)
    for _ in range(rounds):
        for part in np.array_split(draw.permutation(chosen), -(-len(chosen) // size)):
            step += 1
            for k, g in model.loss_gradients(x[part], y[part])[1].items():
                g = np.clip(g, -1, 1)
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.99 * v[k] + 0.01 * g * g
                rate = 0.03 * (1 - (step - 1) / steps)
                model.parameters[k] -= rate * m[k] / (1 - 0.9**step) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)
    return model


def fit_tagger(docs: DataFrame, text: str = "text", key: str = "doc_id") -> Tagger:
    """Train on pattern-labelled windows of about ``TRAINING_TEXTS`` texts with a digit or an @, of any length.

    The texts are chosen by a hash, and only windows of them leave the tasks.
    """
    usable = docs.filter(F.col(text).rlike("[0-9@]")).select(F.xxhash64(key, text).alias("order"), F.col(text).alias("text"))
    share = TRAINING_TEXTS / max(usable.count(), 1)
    # Hashes are spread evenly from -2**63 on.
    chosen = usable.filter(F.col("order").cast("double") <= (2 * min(share, 1.0) - 1) * 2.0**63)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [labelled_windows(t, pattern_spans(t), TEXT_WINDOWS) for t in batch.column("text").to_pylist()]
            own = [pa.array([p[i].astype(np.int16).tobytes() for p in parts], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("order"), *own], ["order", "characters", "tags"])

    found = chosen.mapInArrow(windows, "order long, characters binary, tags binary").toArrow().sort_by("order")
    x, y = (np.frombuffer(b"".join(found[c].to_pylist()), np.int16).reshape(-1, WINDOW).astype(np.int64) for c in ("characters", "tags"))
    return train_tagger(x, y)


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def personal_data(docs: DataFrame, model: Tagger, text: str = "text") -> DataFrame:
    """``(doc, base, added)`` for every row: spans by pattern, and more by the tagger.

    Places are code points, ends exclusive. Null counts as empty and has no spans.
    ``doc`` holds the input's columns but the text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    as_rows = lambda spans: [dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, added = [], []
            for lo in range(0, len(batch), 256):
                texts = [t or "" for t in batch.column("text").slice(lo, 256).to_pylist()]
                exact = [pattern_spans(t) for t in texts]
                base += map(as_rows, exact)
                for spans, taken in zip(shared.value.spans(texts), exact, strict=True):
                    added.append(as_rows(apart(spans, taken)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(base, pa.list_(_SPAN)), pa.array(added, pa.list_(_SPAN))], ["doc", "base", "added"]
            )

    keep = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.select(F.struct(*keep).alias("doc"), F.col(text).alias("text"))
    spans = "array<struct<kind:string,start:bigint,end:bigint>>"
    return rows.mapInArrow(find, extended(rows.drop("text").schema, base=spans, added=spans))


def _of_kind(spans: Column | str, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data, counted by kind and listed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data(docs, fit_tagger(docs))

    def listed(spans: Column) -> Column:
        by_kind = [F.array_sort(_of_kind(spans, k)) for k in KINDS]
        texts = F.transform(F.concat(*by_kind), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(texts, ",")

    return found.select(
        "doc.doc_id",
        *[F.size(_of_kind("base", k)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        listed(F.concat("base", "added")).alias("spans"),
    )
