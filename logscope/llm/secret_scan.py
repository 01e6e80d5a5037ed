"""Secret scan: fixed rules, and a small character network for what they miss.

The rules find assigned secrets, access keys and long hexadecimal strings. Every other string that
could be a credential (12 characters or more, not only signs) is judged together with its
surroundings by a convolutional network in numpy. It is trained anew for each scan, on a bounded
number of labelled findings: credentials and harmless strings in known formats, made at random and
set into passages of the scanned corpus. Its scores are calibrated on held-out findings, and the
threshold is the highest that still finds the required share of them.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.texts import id_and_text, map_slices
from logscope.session import read_table

ASSIGNED = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])(?=[+/_.=-]*[A-Za-z0-9])[A-Za-z0-9+/_.=-]{12,}")
SIGNS = re.compile(r"[+/_.=-]*")
KINDS = ("assign", "access", "hex", "learned")
MIN_ASSIGNED = 12
MIN_CANDIDATE = 12

#: Passages of the corpus that training uses, and labelled findings made from them.
PASSAGES = 500
FINDINGS = 6000
#: Share of the held-out credentials that the threshold must find.
RECALL = 0.98

#: Characters before the candidate, of it, and after it that the network sees.
BEFORE, INSIDE, AFTER = 24, 40, 8
#: Characters from one view of a longer candidate to the next.
SLIDE = 8
WIDTH, FILTERS = 5, 16

#: Words that addresses, file names and code are full of, whatever the corpus is about.
_COMMON = """about account admin archive article author blog book category client code common config contact content data
default details document download event example file final first gallery garden group guide header health help history
home image index info issue item journal language library list local login mail main media member message music name
network news office online order page people photo picture post press privacy product profile program project public
question record report research result review school science search section server service shop site source start
story student summary support system table team test text time title topic travel update upload user version video
week work world year your""".split()

_ALPHABET = string.ascii_letters + string.digits + " +/_.=-:\"'@"
_CLASS = {c: k + 2 for k, c in enumerate(_ALPHABET)}  # 0: beyond the text, 1: any other character
_CLASSES = len(_ALPHABET) + 2

FOUND = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_learned long"


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with the numbers and places of the secrets in its text.

    ``spans`` lists ``kind:start:end`` by start, then kind; offsets count characters, end exclusive.
    ``base_sha256`` is the digest of that list without the learned findings, which never overlap the
    others. A null or empty text has no findings. Repeated rows are scanned each. Other columns are
    ignored.
    """
    network = train(*labelled_findings(_passages(docs)))
    return map_slices(id_and_text(docs), partial(_scan, network), FOUND)


def _passages(docs: DataFrame) -> list[str]:
    """Short passages from all over the corpus, the same ones in every run."""
    rows = id_and_text(docs).where("text != ''").withColumn("draw", F.xxhash64("doc_id", "text"))
    passage = F.substring("text", (1 + F.pmod(F.col("draw"), F.length("text"))).cast("int"), F.lit(200))
    drawn = rows.select("draw", passage.alias("passage")).orderBy("draw", "passage").limit(PASSAGES)
    return [row["passage"] for row in drawn.collect()] or [""]


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of what the fixed rules find, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= MIN_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def other_candidates(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Start and end of all candidates, or of what the sorted ``spans`` leave of them if that could be one too."""
    following = iter(spans)
    ahead = next(following, None)
    done = 0  # up to here, everything is judged or in a span
    for m in CANDIDATE.finditer(text):
        done = max(done, m.start())
        while ahead and ahead[0] < m.end():
            if _could_be_secret(text, done, ahead[0]):
                yield done, ahead[0]
            done = max(done, ahead[2])
            ahead = next(following, None)
        if _could_be_secret(text, done, m.end()):
            yield done, m.end()


def _could_be_secret(text: str, start: int, end: int) -> bool:
    return end - start >= MIN_CANDIDATE and not SIGNS.fullmatch(text, start, end)


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(network: Network, rows: dict) -> dict:
    spans, candidates = [], []
    for k, text in enumerate(rows["text"]):
        spans.append(rule_spans(text))
        candidates += [(k, start, end) for start, end in other_candidates(text, spans[k])]
    learned: list[list] = [[] for _ in spans]
    for first in range(0, len(candidates), 1024):
        some = candidates[first : first + 1024]
        for (k, start, end), secret in zip(some, _judged(network, [(rows["text"][k], start, end) for k, start, end in some]), strict=True):
            if secret:
                learned[k].append((start, 3, end))
    base = [_listed(some) for some in spans]
    return {
        "doc_id": rows["doc_id"],
        **{f"n_{KINDS[kind]}": [sum(span[1] == kind for span in some) for some in spans] for kind in range(3)},
        "base_sha256": [hashlib.sha256(some.encode()).hexdigest() for some in base],
        "spans": [_listed(sorted(some + more)) for some, more in zip(spans, learned, strict=True)],
        "n_learned": [len(more) for more in learned],
    }


def _judged(network: Network, candidates: list[tuple[str, int, int]]) -> np.ndarray:
    """Whether each candidate (text, start, end) has a part that the network takes for a secret."""
    parts = [(k, text, at, end) for k, (text, start, end) in enumerate(candidates) for at in view_starts(start, end)]
    secret = np.zeros(len(candidates), dtype=bool)
    for first in range(0, len(parts), 1024):
        some = parts[first : first + 1024]
        found = network.is_secret(np.array([view(text, at, end) for _, text, at, end in some]))
        secret[[k for (k, *_), yes in zip(some, found, strict=True) if yes]] = True
    return secret


def view_starts(start: int, end: int) -> list[int]:
    """Where the views of a candidate begin, so that they cover all of it and overlap."""
    last = max(start, end - INSIDE)
    return [*range(start, last, SLIDE), last]


def view(text: str, start: int, end: int) -> list[int]:
    """What the network sees of a candidate from ``start`` on: classes of the characters before, in and after it."""
    parts = text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0"), text[start : min(end, start + INSIDE)].ljust(INSIDE, "\0"), text[end : end + AFTER].ljust(AFTER, "\0")
    return [0 if c == "\0" else _CLASS.get(c, 1) for part in parts for c in part]


def labelled_findings(passages: list[str], count: int = FINDINGS, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Views of random credentials (label 1) and harmless strings (label 0) set into passages."""
    rng = np.random.default_rng(seed)

    def some(alphabet: str, low: int, high: int | None = None) -> str:
        return "".join(rng.choice(list(alphabet), rng.integers(low, (high or low) + 1)))

    known = sorted({w.lower() for passage in passages for w in re.findall(r"(?<![^ ])[A-Za-z]{3,}(?=[ ,.])", passage)})
    long = sorted({m.group() for passage in passages for m in CANDIDATE.finditer(passage) if m.group().strip(".-").isalpha()})

    def word() -> str:
        words = known if known and rng.random() < 0.6 else _COMMON
        return words[rng.integers(len(words))]

    def number(most: int = 4) -> str:
        return some(string.digits, 1, most)

    def code() -> str:
        return some(string.ascii_uppercase + string.digits, 6, 11)

    letters = string.ascii_letters + string.digits
    secret = [
        lambda: some("gx", 2) + some("hop", 1) + "_" + some(letters, 30, 40),
        lambda: some(string.ascii_lowercase, 2, 4) + "-" + some(letters, 24, 48),
        lambda: "eyJ" + some(letters, 20, 40) + "." + some(letters + "-_", 20, 60),
        lambda: some(letters + "+/", 20, 44) + some("=", 0, 2),
        lambda: some(letters, 16, 40),
        lambda: some(string.ascii_uppercase + string.digits, 16, 32),
        lambda: some(string.ascii_letters, 16, 32),
        lambda: some(string.ascii_lowercase, 16, 20),
    ]
    harmless = [
        lambda: f"{word()}-{word()}-{number()}.{some('hptx', 3)}",
        lambda: f"{word()}{number(2)}.{word()}.{("com", "org", "net", some(string.ascii_lowercase, 2))[rng.integers(4)]}",
        lambda: f"{word()}/{number()}/{number(2)}/{word()}.html",
        lambda: f"20{some(string.digits, 2)}-{some(string.digits, 2)}-{some(string.digits, 2)}T{number(2)}",
        lambda: f"{word()}_{word()}_{word()}{number(2)}",
        lambda: f"{word().title()}{word().title()}{word().title()}{number(2)}",
        lambda: f"{number(3)}.{some(string.digits, 11, 18)}",
        lambda: f"{number(3)}.{number(3)}.{number(3)}.{number(3)}.{word()}",
        lambda: f"{word()}...{number()}.{word()}",
        lambda: f"+{some(string.digits, 2)}-{some(string.digits, 3)}-{some(string.digits, 7)}",
        lambda: word() + word() + word() + number(2),
        lambda: long[rng.integers(len(long))] if long else word() + word(),
        lambda: f"{word()}-{word()}-{word()}",
        lambda: f"{word().title()}{word().title()}/{word().upper()}",
        lambda: f"{word()}...{word()}",
        lambda: (long[rng.integers(len(long))] if long else word() + word()).upper(),
    ]
    names = ["key", "auth", "credential", "Bearer", "pwd", "private", "client", "access"]
    views, labels = [], []
    for k in range(count):
        label = k % 2
        value = (secret, harmless)[1 - label][rng.integers(len((secret, harmless)[1 - label]))]()
        value = value if len(value) >= 12 else value.ljust(12, ".")
        passage = passages[rng.integers(len(passages))]
        at = int(rng.integers(len(passage) + 1))
        before = passage[:at] + " "
        if rng.random() < (0.5 if label else 0.1):  # names come with harmless values now and then
            before += names[rng.integers(len(names))] + str(rng.choice([": ", "=", ' = "', " "]))
        start = len(before)
        if rng.random() < 0.3:  # at the end of a path, as in the address of a web hook
            before += f"//{word()}.{word()}.com/" + "".join(f"{(word, code)[rng.integers(2)]()}/" for _ in range(rng.integers(1, 5)))
        end = len(before) + len(value)
        # a secret at the end of a path is in the last view; all views of a harmless string are harmless
        starts = view_starts(start, end)
        seen = starts[rng.integers(len(starts))] if not label else starts[-1] if start < len(before) else start
        views.append(view(before + value + " " + passage[at:], seen, end))
        labels.append(label)
    return np.array(views), np.array(labels)


class Network:
    """One convolution over character classes, the maximum of each filter before, in and after the
    candidate, and a logistic layer; then a calibrated probability and a threshold."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.weights = [
            rng.normal(0, 0.2, (WIDTH * _CLASSES, FILTERS)),
            np.zeros(FILTERS),
            rng.normal(0, 0.2, 3 * FILTERS),
            np.zeros(1),
        ]
        self.scale, self.shift, self.threshold = 1.0, 0.0, 0.5

    def _features(self, views: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of the first layer that each place adds up, and each part's maxima and their places."""
        windows = np.lib.stride_tricks.sliding_window_view(views, WIDTH, axis=1) + np.arange(WIDTH) * _CLASSES
        kernel, bias = self.weights[:2]
        active = np.maximum(sum(kernel[windows[:, :, k]] for k in range(WIDTH)) + bias, 0)
        cuts = (0, BEFORE - WIDTH // 2, BEFORE + INSIDE - WIDTH // 2, active.shape[1])
        places = np.stack([active[:, a:b].argmax(axis=1) + a for a, b in zip(cuts, cuts[1:], strict=False)], axis=1)
        return windows, np.take_along_axis(active, places.reshape(len(views), 3, FILTERS), axis=1).reshape(len(views), -1), places

    def scores(self, views: np.ndarray) -> np.ndarray:
        return self._features(views)[1] @ self.weights[2] + self.weights[3]

    def probabilities(self, views: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.scores(views) + self.shift, -30, 30)))

    def is_secret(self, views: np.ndarray) -> np.ndarray:
        return self.probabilities(views) >= self.threshold

    def gradients(self, views: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        windows, features, places = self._features(views)
        error = (1 / (1 + np.exp(-np.clip(features @ self.weights[2] + self.weights[3], -30, 30))) - labels) / len(labels)
        back = (error[:, None] * self.weights[2] * (features > 0)).reshape(len(views), 3, FILTERS)
        kernel = np.zeros_like(self.weights[0])
        inputs = windows[np.arange(len(views))[:, None, None], places]
        np.add.at(kernel, (inputs, np.arange(FILTERS)[:, None]), back[..., None])
        return [kernel, back.sum(axis=(0, 1)), features.T @ error, error.sum(keepdims=True)]


def train(views: np.ndarray, labels: np.ndarray, epochs: int = 6, batch: int = 64, recall: float = RECALL) -> Network:
    """Fits on three quarters of the findings; calibrates and sets the threshold on the rest."""
    network, rng = Network(), np.random.default_rng(7)
    order = rng.permutation(len(views))
    held, used = order[: len(order) // 4], order[len(order) // 4 :]
    mean, square, step = [0.0] * 4, [0.0] * 4, 0
    for _ in range(epochs):
        rng.shuffle(used)
        for first in range(0, len(used), batch):
            some, step = used[first : first + batch], step + 1
            for k, gradient in enumerate(network.gradients(views[some], labels[some])):  # Adam
                mean[k] = 0.9 * mean[k] + 0.1 * gradient
                square[k] = 0.999 * square[k] + 0.001 * gradient**2
                network.weights[k] -= 0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    scores, truth = network.scores(views[held]), labels[held]
    for _ in range(500):  # calibration: a logistic curve over the scores
        error = 1 / (1 + np.exp(-np.clip(network.scale * scores + network.shift, -30, 30))) - truth
        network.scale -= 0.05 * float((error * scores).mean())
        network.shift -= 0.05 * float(error.mean())
    network.threshold = float(np.quantile(network.probabilities(views[held][truth == 1]), 1 - recall, method="lower"))
    return network


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document."""
    return scan_secrets(read_table(spark, data_dir, "documents"))
