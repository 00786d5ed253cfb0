"""E-mail addresses, IP addresses, card and phone numbers in whole texts.

Patterns with their checks (number ranges, digit counts, the Luhn sum) find the
regular ones.  A character tagger adds what they miss: mistyped card numbers,
phone numbers without a country code, addresses with odd parts.  It is a small
bidirectional LSTM with CRF transitions, trained here in numpy on a bounded
sample of windows whose spans the patterns label.

No kind can do without a digit or an ``@``, so only windows that have one are
tagged; that leaves out nothing.  Windows overlap by half.  Their scores for
each character are merged, those far from a window's edge counting most, and
every unbroken stretch is decoded as one sequence, whatever its length.

Defined results: a null text is empty; rows that repeat a ``doc_id`` are
searched one by one; spans count code points, the end is exclusive; a span that
the tagger adds never overlaps one that a pattern found.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orgyard.llm.common import read

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 64, 32
SAMPLE = 3000
HIDDEN = 16

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANY = re.compile(r"[0-9@]")
#: Characters that the tagger tells apart; the rest are digits, lower, upper or other.
_SIGNS = "@.-+() _%,:/=\"'\n"


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str):
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            yield start, last
        at = text.find("@", last)


def pattern_spans(text: str, checksum: bool = True) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of all that the patterns find, in order."""
    if not _ANY.search(text):
        return []
    spans = [(a, 0, b) for a, b in _emails(text)]
    small = lambda part: len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(map(small, m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 14 <= len(digits) <= 19 and (luhn(digits) or not checksum):
            spans.append((m.start(), 2, m.end()))
    spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


def _codes(text: str) -> np.ndarray:
    """A small number for each character."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    table = np.full(129, len(_SIGNS) + 3)
    table[48:58] = len(_SIGNS) + 2
    table[[*range(97, 123), 128]] = len(_SIGNS)
    table[65:91] = len(_SIGNS) + 1
    table[[ord(c) for c in _SIGNS]] = range(len(_SIGNS))
    return table[np.minimum(points, 128)]


class Tagger:
    """A bidirectional LSTM over character codes, with CRF transitions."""

    def __init__(self, hidden: int = HIDDEN, seed: int = 0):
        rng, codes, tags = np.random.default_rng(seed), len(_SIGNS) + 4, len(KINDS) + 1
        self.hidden = hidden
        self.p = {"out": rng.normal(0, 0.3, (2 * hidden, tags)), "bias": np.zeros(tags), "step": np.zeros((tags, tags))}
        for way in "fb":
            self.p[f"in_{way}"] = rng.normal(0, 0.3, (codes, 4 * hidden))
            self.p[f"self_{way}"] = rng.normal(0, 0.3, (hidden, 4 * hidden))
            self.p[f"in_{way}"][:, hidden:2 * hidden] += 1  # remember at first

    def _run(self, way: str, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        n, h = self.hidden, np.zeros((len(codes), self.hidden))
        c, out = h, np.empty((*codes.shape, n))
        for t in range(codes.shape[1]) if way == "f" else reversed(range(codes.shape[1])):
            z = self.p[f"in_{way}"][codes[:, t]] + h @ self.p[f"self_{way}"]
            gates = 0.5 + 0.5 * np.tanh(0.5 * z[:, :3 * n])
            new, before = np.tanh(z[:, 3 * n:]), (h, c)
            c = gates[:, n:2 * n] * c + gates[:, :n] * new
            h = gates[:, 2 * n:] * np.tanh(c)
            out[:, t] = h
            if keep is not None:
                keep.append((t, gates, new, c, *before))
        return out

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """A score for each window, character and tag."""
        both = np.concatenate([self._run("f", codes), self._run("b", codes)], 2)
        return both @ self.p["out"] + self.p["bias"]

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> dict:
        """Of the mean negative log-likelihood of the tags."""
        kept = {way: [] for way in "fb"}
        both = np.concatenate([self._run(way, codes, kept[way]) for way in "fb"], 2)
        scores, step = both @ self.p["out"] + self.p["bias"], self.p["step"]
        size, length, n_tags = scores.shape
        ahead, behind = scores.copy(), np.zeros_like(scores)
        total = lambda x, axis: (m := x.max(axis)) + np.log(np.exp(x - np.expand_dims(m, axis)).sum(axis))
        for t in range(1, length):
            ahead[:, t] += total(ahead[:, t - 1, :, None] + step, 1)
        for t in reversed(range(length - 1)):
            behind[:, t] = total(step + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        norm = total(ahead[:, -1], 1)[:, None, None]
        d_scores = np.exp(ahead + behind - norm) - np.eye(n_tags)[tags]
        pairs = np.exp(ahead[:, :-1, :, None] + step + (scores + behind)[:, 1:, None, :] - norm[..., None]).sum((0, 1))
        pairs -= np.bincount((tags[:, :-1] * n_tags + tags[:, 1:]).ravel(), minlength=n_tags ** 2).reshape(pairs.shape)
        grads = {"step": pairs, "bias": d_scores.sum((0, 1)), "out": np.einsum("bth,btk->hk", both, d_scores)}
        d_both, n = d_scores @ self.p["out"].T, self.hidden
        for way, part in (("f", d_both[..., :n]), ("b", d_both[..., n:])):
            d_all, d_self = np.empty((size, length, 4 * n)), np.zeros_like(self.p[f"self_{way}"])
            dh, dc = np.zeros((size, n)), np.zeros((size, n))
            for t, gates, new, c, h_before, c_before in reversed(kept[way]):
                dh, bent = dh + part[:, t], np.tanh(c)
                dc = dc + dh * gates[:, 2 * n:] * (1 - bent ** 2)
                dz = np.concatenate([dc * new, dc * c_before, dh * bent], 1) * gates * (1 - gates)
                dz = np.concatenate([dz, dc * gates[:, :n] * (1 - new ** 2)], 1)
                d_all[:, t] = dz
                d_self += h_before.T @ dz
                dh, dc = dz @ self.p[f"self_{way}"].T, dc * gates[:, n:2 * n]
            chosen = np.eye(len(self.p[f"in_{way}"]))[codes.ravel()]
            grads[f"in_{way}"], grads[f"self_{way}"] = chosen.T @ d_all.reshape(-1, 4 * n), d_self
        return {k: g / size for k, g in grads.items()}

    def train(self, codes: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 48, rate: float = 0.01):
        rng = np.random.default_rng(1)
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for n in range(1, steps + 1):
            rows = rng.integers(0, len(codes), batch)
            for k, g in self.gradients(codes[rows], tags[rows]).items():  # Adam
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.p[k] -= rate * (mean[k] / (1 - 0.9 ** n)) / (np.sqrt(square[k] / (1 - 0.99 ** n)) + 1e-8)
        return self

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best tags for a batch of sequences of equal length."""
        best, back = scores[:, 0], np.zeros(scores.shape, np.int8)
        for t in range(1, scores.shape[1]):
            ways = best[:, :, None] + self.p["step"]
            back[:, t] = ways.argmax(1)
            best = ways.max(1) + scores[:, t]
        tags = np.empty(scores.shape[:2], np.int8)
        tags[:, -1] = best.argmax(1)
        for t in reversed(range(scores.shape[1] - 1)):
            tags[:, t] = back[np.arange(len(tags)), t + 1, tags[:, t + 1]]
        return tags


def _stretches(text: str) -> list[tuple[int, int]]:
    """First and last window (in strides) of each run of windows with a digit or @."""
    hit = sorted({k for m in _ANY.finditer(text) for k in (m.start() // STRIDE - 1, m.start() // STRIDE) if k >= 0})
    cuts = [i for i in range(1, len(hit)) if hit[i] != hit[i - 1] + 1]
    return [(hit[a], hit[b - 1]) for a, b in zip([0, *cuts], [*cuts, len(hit)])] if hit else []


def _tagged(tagger: Tagger, texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """Spans that the tagger finds in each text."""
    found: list[list] = [[] for _ in texts]
    jobs = [(b - a, i, a, b) for i, text in enumerate(texts) for a, b in _stretches(text)]
    edge = np.minimum(np.arange(WINDOW) + 1, WINDOW - np.arange(WINDOW))[:, None] / WINDOW
    jobs.sort()
    while jobs:
        length = jobs[0][0]
        group = [j for j in jobs[:max(1, 512 // (length + 1))] if j[0] == length]
        del jobs[:len(group)]
        size = length * STRIDE + WINDOW
        codes = np.full((len(group), size), len(_SIGNS) - 1)  # as if line ends followed
        for row, (_, i, a, _) in zip(codes, group):
            own = _codes(texts[i][a * STRIDE:a * STRIDE + size])
            row[:len(own)] = own
        merged, weight = np.zeros((*codes.shape, len(KINDS) + 1)), np.zeros((size, 1))
        for w in range(0, length + 1, 512):
            starts = [k * STRIDE for k in range(w, min(w + 512, length + 1))]
            scores = tagger.scores(np.concatenate([codes[:, s:s + WINDOW] for s in starts]))
            for s, part in zip(starts, np.split(scores, len(starts))):
                merged[:, s:s + WINDOW] += part * edge
                weight[s:s + WINDOW] += edge
        for (_, i, a, _), tags in zip(group, tagger.decode(merged / weight)):
            ends = np.flatnonzero(np.diff(tags, prepend=0, append=0))
            found[i] += [(a * STRIDE + int(s), int(tags[s]) - 1, a * STRIDE + int(e))
                         for s, e in zip(ends, ends[1:]) if tags[s]]
    return found


def all_spans(tagger: Tagger, texts: list[str]) -> list[tuple[list, list]]:
    """For each text: the patterns' spans, and those with the tagger's."""
    out = []
    for text, tagged in zip(texts, _tagged(tagger, texts)):
        base, added = pattern_spans(text), []
        taken = sorted((a, b) for a, _, b in base)
        for a, kind, b in sorted(tagged):
            part = text[a:b]
            a, b = a + len(part) - len(part.lstrip(" \n\"',:=")), b - len(part) + len(part.rstrip(" \n\"',:=.-("))
            enough = "@" in text[a:b] if kind == 0 else len(_digits(text[a:b])) >= (4, 4, 13, 7)[kind]
            if enough and not any(x < b and a < y for x, y in taken):
                added.append((a, kind, b))
        out.append((base, sorted(base + added)))
    return out


def _examples(docs: DataFrame, sample: int) -> list:
    """Windows with a digit or @, and their tags by the patterns."""
    @F.arrow_udf(T.ArrayType(T.StructType().add("text", "string").add("tags", "binary")))
    def windows(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            tags = np.zeros(len(text), np.int8)
            for a, kind, b in pattern_spans(text, checksum=False):
                tags[a:b] = kind + 1
            out.append([{"text": text[a * STRIDE:a * STRIDE + WINDOW], "tags": tags[a * STRIDE:a * STRIDE + WINDOW].tobytes()}
                        for a, _ in _stretches(text)])
        return pa.array(out, pa.list_(pa.struct([("text", pa.string()), ("tags", pa.binary())])))
    # Texts are drawn by their hashes, so that no task gets whole texts to sort.
    texts = docs.where(F.col("text").rlike("[0-9@]")).select(F.xxhash64("text").alias("hash"), "text")
    last = texts.select("hash").distinct().orderBy("hash").limit(sample).agg(F.max("hash")).first()[0]
    drawn = texts.where(F.col("hash") <= F.lit(last)).dropDuplicates(["hash"])
    return (drawn.select(F.explode(windows("text")).alias("w")).select("w.*")
            .orderBy(F.xxhash64("text"), "text").limit(sample).collect())


def learn(docs: DataFrame, sample: int = SAMPLE) -> Tagger:
    """A tagger trained on windows of up to ``sample`` texts of ``docs``."""
    codes, tags = [], []
    for row in _examples(docs, sample):
        text, known = row.text, np.frombuffer(row.tags, np.int8)
        versions = [(text, known)]
        for m in re.finditer(r"\+[0-9]+[ -]?", text):  # also as written inside the country
            versions.append((text[:m.start()] + text[m.end():], np.delete(known, slice(*m.span()))))
        for text, known in versions:
            codes.append(np.pad(_codes(text), (0, WINDOW - len(text)), constant_values=len(_SIGNS) - 1))
            tags.append(np.pad(known, (0, WINDOW - len(text))))
    return Tagger().train(np.array(codes), np.array(tags)) if codes else Tagger()


def find_personal_data(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``row`` (the document as it came) and ``found``: arrays ``base`` and
    ``spans`` of ``kind:start:end``."""
    tagger = learn(docs.select("text"), sample)

    @F.arrow_udf(T.StructType().add("base", T.ArrayType(T.StringType())).add("spans", T.ArrayType(T.StringType())))
    def found(texts: pa.Array) -> pa.Array:
        told = lambda spans: [f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans]
        pairs = all_spans(tagger, [t or "" for t in texts.to_pylist()])
        return pa.StructArray.from_arrays([pa.array([told(p[i]) for p in pairs], pa.list_(pa.string()))
                                           for i in (0, 1)], ["base", "spans"])
    return docs.select(F.struct(*docs.columns).alias("row"), found("text").alias("found"))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the patterns' finds by kind and a digest of them, and all spans."""
    found = find_personal_data(read(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.transform("found.base", lambda s: F.substring_index(s, ":", 1))
    counts = [F.size(F.array_remove(F.array_append(kinds, F.lit("")), kind)) for kind in KINDS]
    counts = [(F.size(kinds) + 1 - left).cast("long").alias(f"n_{kind}") for kind, left in zip(KINDS, counts)]
    return found.select("row.doc_id", *counts, F.sha2(F.array_join("found.base", ","), 256).alias("base_sha256"),
                        F.array_join("found.spans", ",").alias("spans"))
