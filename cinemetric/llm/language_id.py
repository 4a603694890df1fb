"""Language identification by cross-parsing against labelled text.

For each language, a suffix automaton holds every substring of a sample of
its text.  A document is cut greedily into the longest phrases that occur in
the sample; the more alike the two are, the fewer phrases it takes.  The
number of phrases, times the log of the sample's length and per byte, is an
estimate of the cross-entropy, and the language with the least wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm import arrays

#: A text is parsed in blocks of this many bytes, all blocks of a slice at once.
BLOCK = 256


def letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case text in which every run of other ASCII characters is one space."""
    data = arrays.folded(data)
    data = np.where((data >= 0x30) & (data <= 0x39) | (data == 0x5F) | (data < 0x20), np.uint8(0x20), data)
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 0x20) | (data[:-1] != 0x20)
    return data[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def automaton(sample: bytes) -> np.ndarray:
    """Suffix automaton as a table: next state by state and byte, 0 where a phrase ends."""
    used = sorted(set(sample))
    code = {b: i for i, b in enumerate(used)}
    steps: list[list[int]] = [[0] * len(used)]
    link, length = [-1], [0]
    last = 0
    for b in sample:
        c = code[b]
        new = len(steps)
        steps.append([0] * len(used))
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and not steps[p][c]:
            steps[p][c] = new
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if length[q] != length[p] + 1:
                clone = len(steps)
                steps.append(steps[q][:])
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = clone
                while p >= 0 and steps[p][c] == q:
                    steps[p][c] = clone
                    p = link[p]
                q = clone
            link[new] = q
        last = new
    # The last column stands for every byte that the sample lacks.
    table = np.zeros((len(steps), len(used) + 1), np.int32)
    table[:, :-1] = steps
    return table


class LanguageModel:
    """Automata of all languages, in alphabetical order."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        self.tables = [automaton(samples[x]) for x in self.languages]
        self.weight = np.array([np.log2(len(samples[x]) + 2) for x in self.languages])
        self.codes = []
        for x in self.languages:
            used = sorted(set(samples[x]))
            code = np.full(256, len(used), np.uint8)
            code[used] = np.arange(len(used))
            self.codes.append(code)

    def entropies(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Estimated bits per byte of each row under each language."""
        sizes = np.diff(offsets)
        blocks = -(-sizes // BLOCK)
        row = np.repeat(np.arange(len(sizes)), blocks)
        start = offsets[row] + BLOCK * (np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
        size = np.minimum(BLOCK, offsets[row + 1] - start)
        order = np.argsort(-size, kind="stable")
        row, start, size = row[order], start[order], size[order]
        active = np.searchsorted(-size, -np.arange(BLOCK), "left")
        out = np.zeros((len(sizes), len(self.languages)))
        for k, (table, code) in enumerate(zip(self.tables, self.codes)):
            coded = code[data]
            width = table.shape[1]
            flat = table.ravel()
            state = np.zeros(len(row), np.int32)
            phrases = np.ones(len(row), np.int64)
            for t in range(BLOCK):
                n = active[t]
                if not n:
                    break
                c = coded[start[:n] + t]
                after = flat[state[:n] * width + c]
                ends = np.flatnonzero(after == 0)
                phrases[ends] += 1
                after[ends] = flat[c[ends]]
                state[:n] = after
            out[:, k] = np.bincount(row, phrases, len(sizes)) * self.weight[k] / np.maximum(sizes, 1)
        return out


def train_languages(
    docs: DataFrame, text: str = "text", lang: str = "lang", passages: int = 40, chars: int = 1000
) -> LanguageModel:
    """Learn from at most ``passages`` passages of ``chars`` characters per language.

    Whole texts are cut into passages, and some are chosen by a hash of their
    characters.  So every part of a text can be learned from, and a passage
    that many documents repeat, such as a page header, weighs as one.  Rows
    without text or language teach nothing; without any, no language is known.
    """
    cut = F.explode(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{chars}}}"), F.lit(0)))
    usable = docs.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), cut.alias("text"))
    usable = usable.where(F.col("text").rlike(r"\p{L}")).select(
        "lang", "text", F.xxhash64("text").alias("h"), F.pmod(F.xxhash64(F.lit(1), "text"), F.lit(passages)).alias("slot")
    )
    chosen = usable.groupBy("lang", "slot").agg(F.min("h").alias("h"))
    excerpts = usable.join(F.broadcast(chosen), ["lang", "slot", "h"]).groupBy("lang", "slot").agg(F.min("text").alias("text"))
    samples: dict[str, list[str]] = {}
    for r in excerpts.orderBy("lang", "slot").collect():
        samples.setdefault(r["lang"], []).append(r["text"])
    joined = {}
    for name, texts in samples.items():
        data, offsets = arrays.utf8(pa.array([" ".join(texts)]))
        joined[name] = letters(data, offsets)[0].tobytes()
    return LanguageModel(joined)


def identify_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns per row ``doc_id``, ``lang_pred`` and ``score``, the margin to the
    next language as a share of its entropy (0 to 1).  A text that is null or
    has no letter is ``und`` with score 0, as is every text if no language is
    known; equal languages are decided in alphabetical order.
    """
    given = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*given.value.languages, "und"], object)
        for batch in batches:
            for part in arrays.slices(batch, "text", arrays.WIDE_SLICE_BYTES):
                bits = given.value.entropies(*letters(*arrays.utf8(part.column("text"))))
                known = part.column("spoken").to_numpy(zero_copy_only=False).astype(bool) & (bits.shape[1] > 0)
                ranked = np.sort(np.column_stack([bits, np.full((len(bits), 2), np.inf)]), axis=1)
                best = np.argmin(np.column_stack([bits, np.full(len(bits), np.inf)]), axis=1)
                with np.errstate(invalid="ignore"):
                    margin = np.where(np.isfinite(ranked[:, 1]), 1 - ranked[:, 0] / ranked[:, 1], 1.0)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(names[np.where(known, best, len(names) - 1)], pa.string()),
                        pa.array(np.where(known, np.nan_to_num(margin), 0.0)),
                    ],
                    ["doc_id", "lang_pred", "score"],
                )

    spoken = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("spoken")
    given_rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), spoken)
    return given_rows.mapInArrow(identify, "doc_id long, lang_pred string, score double")
