"""Secrets in text: pattern rules, and a small convolutional network for what they miss.

Rules find assigned passwords and tokens, access keys and long hexadecimal strings.  The
network looks at every long run of characters that secrets are made of, unless a rule covers
it, together with the text around it.  It is trained on rule findings against other runs of
the same corpus.  Findings are also shown amid ordinary text and in other alphabets that keys
are written in, so that it learns what secrets look like and not only the words before them.
Its scores are calibrated on held-out examples, and its threshold finds the wanted share of
held-out secrets that no telling word announces.
"""

from __future__ import annotations

import re
import string
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_movers.llm.judging import SPANS, judge_texts
from market_movers.llm.sampling import HASHES

# Kinds in the order in which findings that start together are listed.
RULES = {
    "assign": re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*"""
                         r"""["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
}
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
MODEL_KIND = "model"
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

# The network reads a window of BEFORE characters, up to INSIDE of the candidate, and what
# follows; longer candidates are read in several windows.
BEFORE, INSIDE, WINDOW = 12, 32, 48
DEPTH, WIDTH, FILTERS = 6, 4, 16
# Alphabets of keys: upper case with digits, both cases with digits, and Base64.
ALPHABETS = [string.ascii_uppercase + string.digits, string.ascii_letters + string.digits,
             string.ascii_letters + string.digits + "+/"]
# Names that are made of words, such as paths and identifiers, are no secrets.
WORD_RUN = re.compile(r"[A-Za-z]{2,9} [A-Za-z]{2,9} [A-Za-z]{2,9} [A-Za-z]{2,9}")


def rule_findings(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every rule's matches, by start, then kind as listed."""
    found = []
    low = text.lower()
    if any(k in low for k in KEYWORDS):
        found += [(m.start(), m.end(), "assign") for m in RULES["assign"].finditer(text)
                  if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in RULES["access"].finditer(text)
                  if m.end() - m.start() >= 18]
    found += [(m.start(), m.end(), "hex") for m in RULES["hex"].finditer(text)]
    order = list(RULES)
    return sorted(found, key=lambda f: (f[0], order.index(f[2])))


def windows(text: str, start: int, end: int) -> list[bytes]:
    """The windows that cover a candidate; anything beyond ASCII reads as 127."""
    out = []
    for at in range(start, end, INSIDE):
        at = max(start, min(at, end - INSIDE))
        head = text[max(0, at - BEFORE):at].rjust(BEFORE, "\0")
        part = (head + text[at:at + WINDOW - BEFORE]).ljust(WINDOW, "\0")
        out.append(bytes(min(ord(c), 127) for c in part))
    return out


def placed(value: bytes, window: bytes, length: int) -> bytes:
    """``value`` in place of the candidate of ``length`` characters in ``window``."""
    return (window[:BEFORE] + value[:INSIDE] + window[BEFORE + length:]).ljust(WINDOW, b"\0")[:WINDOW]


@dataclass
class Network:
    """Embedding, one convolution, greatest and mean response of each filter, logistic."""
    embedding: np.ndarray    # (128, DEPTH)
    filters: np.ndarray      # (WIDTH * DEPTH, FILTERS)
    bias: np.ndarray         # (FILTERS,)
    output: np.ndarray       # (2 * FILTERS + 1,)
    # Log odds are scaled by the first and shifted by the second number.
    calibration: tuple[float, float] = (1.0, 0.0)
    threshold: float = np.inf

    @classmethod
    def new(cls, seed: int = 3) -> "Network":
        r = np.random.default_rng(seed)
        def small(*shape):
            return (r.standard_normal(shape) * 0.3).astype(np.float32)
        return cls(small(128, DEPTH), small(WIDTH * DEPTH, FILTERS), small(FILTERS),
                   small(2 * FILTERS + 1))

    def forward(self, chars: np.ndarray) -> tuple:
        positions = WINDOW - WIDTH + 1
        near = np.lib.stride_tricks.sliding_window_view(chars, WIDTH, axis=1)
        seen = self.embedding[near].reshape(len(chars), positions, WIDTH * DEPTH)
        response = np.maximum(seen @ self.filters + self.bias, 0)
        pooled = np.concatenate((response.max(axis=1), response.mean(axis=1),
                                 np.ones((len(chars), 1), np.float32)), axis=1)
        return near, seen, response, pooled, pooled @ self.output

    def log_odds(self, found: list[bytes]) -> np.ndarray:
        """Calibrated log odds that each window holds a secret."""
        chars = np.frombuffer(b"".join(found), np.uint8).reshape(-1, WINDOW)
        raw = np.concatenate([self.forward(chars[i:i + 1024])[-1]
                              for i in range(0, len(chars), 1024)] or [np.zeros(0)])
        return raw.astype(float) * self.calibration[0] + self.calibration[1]

    def calibrate(self, secrets: list[bytes], others: list[bytes], recall: float) -> None:
        """Fit the scale of the scores and choose the threshold on held-out windows.

        The threshold lies halfway between the highest one that finds ``recall`` of the
        secrets and the score that one in a thousand others reaches, where these leave a gap.
        """
        x = self.log_odds(secrets + others)
        # Targets short of 0 and 1 keep the scale finite if the classes do not overlap.
        y = np.repeat([1 - 1 / (len(secrets) + 2), 1 / (len(others) + 2)], [len(secrets), len(others)])
        rows, fit = np.stack((x, np.ones(len(x))), axis=1), np.array([1.0, 0.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(rows @ fit, -30, 30)))
            bend = (rows * (p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2)
            fit += np.clip(np.linalg.solve(bend, rows.T @ (y - p)), -0.5, 0.5)
        self.calibration = float(fit[0]), float(fit[1])
        found = np.quantile(self.log_odds(secrets), 1 - recall, method="lower")
        alarms = np.quantile(self.log_odds(others), 0.999, method="higher")
        self.threshold = float((found + alarms) / 2 if alarms < found else found)

    def learn(self, chars: np.ndarray, labels: np.ndarray, epochs: int = 8, rate: float = 0.01,
              seed: int = 4) -> None:
        """Adam on the logistic loss, in batches of 64."""
        order = np.random.default_rng(seed)
        weights = [self.embedding, self.filters, self.bias, self.output]
        mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        for _ in range(epochs):
            rows = order.permutation(len(chars))
            for i in range(0, len(rows), 64):
                batch = rows[i:i + 64]
                step += 1
                for w, g, m, s in zip(weights, self._slopes(chars[batch], labels[batch]), mean, square):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)

    def _slopes(self, chars: np.ndarray, labels: np.ndarray) -> tuple:
        near, seen, response, pooled, odds = self.forward(chars)
        error = ((1 / (1 + np.exp(-odds)) - labels) / len(chars)).astype(np.float32)
        back = np.outer(error, self.output[:-1])
        slope = np.repeat(back[:, None, FILTERS:] / response.shape[1], response.shape[1], axis=1)
        rows, cols = np.ogrid[:len(chars), :FILTERS]
        slope[rows, response.argmax(axis=1), cols] += back[:, :FILTERS]
        slope *= response > 0
        embedding = np.zeros_like(self.embedding)
        np.add.at(embedding, near.reshape(-1), (slope @ self.filters.T).reshape(-1, DEPTH))
        return (embedding, np.einsum("npi,npf->if", seen, slope), slope.sum(axis=(0, 1)),
                pooled.T @ error)


def candidates(text: str, known: list[tuple[int, int, str]]) -> Iterator[tuple[int, int]]:
    """Runs of secret characters that no rule finding covers whole; ``known`` is in order of start."""
    starts, ends = [], []
    for start, end, _ in known:
        if not ends or end > ends[-1]:
            starts.append(start)
            ends.append(end)
    for m in CANDIDATE.finditer(text):
        before = bisect(starts, m.start())
        if not before or ends[before - 1] < m.end():
            yield m.start(), m.end()


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            known = rule_findings(text)
            rows += [(w, min(end - start, INSIDE), 1) for start, end in _values(text, known)
                     for w in windows(text, start, end)[:1]]
            rows += [(windows(text, start, end)[0], min(end - start, INSIDE), 0)
                     for start, end in candidates(text, known)]
            if m := WORD_RUN.search(text):
                joint = "-_/"[len(text) % 4:][:1]
                name = (joint.join(m[0].split()) if joint else m[0].title().replace(" ", ""))
                joined = text[:m.start()] + name + text[m.end():]
                rows.append((windows(joined, m.start(), m.start() + len(name))[0], min(len(name), INSIDE), 0))
        yield pd.DataFrame(rows, columns=["window", "length", "label"]).astype(
            {"length": "int32", "label": "int32"})


def _values(text: str, known: list[tuple[int, int, str]]) -> set[tuple[int, int]]:
    """Where the secret itself lies in each finding."""
    return {RULES["assign"].match(text, start).span(2) if kind == "assign" else (start, end)
            for start, end, kind in known}


def fit_network(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                sample_docs: int = 20_000, examples_per_class: int = 3000,
                recall: float = 0.95) -> Network | None:
    """Train on findings in at most about ``sample_docs`` documents.

    At most ``examples_per_class`` secrets and as many other runs are used, one in five to
    calibrate.  With fewer than 20 of either there is no network.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(
        "text is not null")
    place = F.pmod(F.xxhash64("id", F.lit("secret")), F.lit(HASHES)) / HASHES
    share = sample_docs / max(texts.count(), 1)
    found = (texts.where(place < share).select("text")
             .mapInPandas(_examples, "window binary, length int, label int").distinct())
    parts = [found.where(F.col("label") == label).orderBy(F.xxhash64("window"), "window", "length")
             .limit(examples_per_class).toPandas() for label in (0, 1)]
    if min(map(len, parts)) < 20:
        return None
    random = np.random.default_rng(11)

    def amid_text(secrets: pd.DataFrame, others: pd.DataFrame) -> list[bytes]:
        """Each secret where other runs stand, as it is and in another alphabet."""
        made = []
        for window, length in zip(secrets["window"], secrets["length"]):
            alphabet = np.array(list(ALPHABETS[random.integers(len(ALPHABETS))].encode()), np.uint8)
            recoded = random.choice(alphabet, random.integers(16, 41)).tobytes()
            for value in (bytes(window[BEFORE:BEFORE + length]), recoded):
                other = others.iloc[random.integers(len(others))]
                made.append(placed(value, bytes(other["window"]), other["length"]))
        return made

    (other, secret), (held_other, held_secret) = (
        [p.drop(p.index[::5]) for p in parts], [p.iloc[::5] for p in parts])
    shown = [*map(bytes, secret["window"]), *amid_text(secret, other)]
    against = [*map(bytes, other["window"])]
    # As many of either, so that the score does not depend on how common secrets are.
    shown, against = (list(x) * max(1, round(max(len(shown), len(against)) / len(x))) for x in (shown, against))
    network = Network.new()
    network.learn(np.frombuffer(b"".join(shown + against), np.uint8).reshape(-1, WINDOW),
                  np.repeat([1, 0], [len(shown), len(against)]))
    network.calibrate(amid_text(held_secret, held_other), [*map(bytes, held_other["window"])], recall)
    return network


def scan_text(text: str, network: Network | None) -> list[dict]:
    """All findings in one text, by start, then kind."""
    found = rule_findings(text)
    if network:
        places, seen = [], []
        for start, end in candidates(text, found):
            for w in windows(text, start, end):
                places.append((start, end, MODEL_KIND))
                seen.append(w)
        if seen:
            found += {places[i] for i in np.flatnonzero(network.log_odds(seen) >= network.threshold)}
    order = [*RULES, MODEL_KIND]
    return [{"start": a, "end": b, "kind": k} for a, b, k in sorted(found, key=lambda x: (x[0], order.index(x[2])))]


def scan_secrets(docs: DataFrame, network: Network | None, text_col: str = "text",
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of every row and spans: (start, end, kind) of each finding.

    Offsets are characters of the whole text, end exclusive, in order of start and then of
    kind: assign, access, hex, model.  A null or empty text has no findings.  Rules decide
    alone if there is no network.  A kept column named spans is replaced.
    """
    return judge_texts(docs, text_col, keep, {"spans": SPANS},
                       lambda: lambda texts: [[scan_text(t or "", network) for t in texts]])
