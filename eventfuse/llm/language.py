"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of the next letter given the letters before it. All models share one
vocabulary of n-grams: for each order a sorted array of n-gram hashes and, beside it, the log
probability in every language, so one binary search serves all languages. A text belongs to the
language that needs the fewest nats per letter. It is rejected if even that language needs more
than it needs for any calibration text of at least this length, plus some slack.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType, arrow_udf

from .tables import share

ORDER = 4
MAX_TEXTS = 1000
#: Nats allowed beyond the calibration texts: for any text, and times this over the root of its letters.
SLACK, SHORT = 0.5, 8
#: Letters that count as independent evidence for the score. The letters of a text depend on one another,
#: so the odds of all of them together would call nearly every text certain.
EVIDENCE = 20
STEP = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN = "und"


def letter_codes() -> np.ndarray:
    """For every code point: its lower-case letter's number, or 0 if it is no letter."""
    codes = np.zeros(0x110000, np.uint32)
    for i in range(len(codes)):
        if (c := chr(i)).isalpha():
            codes[i] = ord(c.lower()[0])
    return codes


def letters(text: str, codes: np.ndarray, order: int) -> np.ndarray:
    """A text's letters; everything between two words is one 0. Starts with `order` - 1 zeros."""
    x = codes[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    kept = x != 0
    kept[1:] |= x[:-1] != 0
    return np.concatenate([np.zeros(order - 1, np.uint32), x[kept]])


def hashes(x: np.ndarray, order: int) -> list[np.ndarray]:
    """Hashes of the 1-, 2-, ... and `order`-grams that end at each letter after the padding."""
    x = x.astype(np.uint64) + np.uint64(1)
    out = [x]
    for _ in range(order - 1):
        out.append(out[-1][:-1] * STEP + x[len(x) - len(out[-1]) + 1 :])
    n = len(out[-1])
    return [h[len(h) - n :] for h in out]


@dataclass
class LanguageModel:
    """`grams[k]`: sorted hashes and log probabilities of (k + 1)-grams, one column for each
    language; `fallback[k]`: the same for contexts, with the log weight of the shorter context;
    `limits`: letters of the calibration texts, ascending, and the most nats allowed from there."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    fallback: list[tuple[np.ndarray, np.ndarray]]
    codes: np.ndarray
    limits: tuple[np.ndarray, np.ndarray] = field(default_factory=lambda: (np.zeros(0), np.zeros(0)))

    def nats(self, text: str | None) -> tuple[int, np.ndarray]:
        """The text's letters and, for each language, the mean nats it needs for one of them."""
        order = len(self.grams)
        x = letters(text or "", self.codes, order)
        n = len(x) - order + 1
        if not n or not x.any():
            return 0, np.zeros(len(self.languages))
        by_order = hashes(x, order)
        total = np.zeros(len(self.languages))
        rest = np.arange(n)
        contexts = hashes(x[:-1], order - 1) if order > 1 else []
        for k in range(order - 1, -1, -1):
            keys, logs = self.grams[k]
            at, found = find(keys, by_order[k][rest])
            total += logs[at[found]].sum(axis=0, dtype=np.float64)
            rest = rest[~found]
            if not len(rest):
                break
            keys, logs = self.fallback[k]
            if k:
                at, found = find(keys, contexts[k - 1][rest])
                total += logs[at[found]].sum(axis=0, dtype=np.float64)
            else:
                total += logs[0] * len(rest)
        return n, -total / n

    def judge(self, text: str | None) -> tuple[str, float, bool]:
        """Language, posterior probability and whether the text is accepted."""
        if not self.languages:
            return UNKNOWN, 0.0, bool(letters(text or "", self.codes, 1).any())
        n, nats = self.nats(text)
        if not n:
            return UNKNOWN, 0.0, False
        best = int(nats.argmin())
        odds = np.exp(-(nats - nats[best]) * min(n, EVIDENCE))
        lengths, most = self.limits
        at = min(int(np.searchsorted(lengths, n)), len(lengths) - 1)
        return self.languages[best], float(1 / odds.sum()), at < 0 or bool(nats[best] <= most[at] + SLACK * SHORT / n**0.5)


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where `wanted` stand in the sorted `keys`, and which of them are there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def gram_hash(grams: np.ndarray) -> np.ndarray:
    h = np.zeros(len(grams), np.uint64)
    for column in grams.T:
        h = h * STEP + column.astype(np.uint64) + np.uint64(1)
    return h


def kneser_ney(languages: list[str], grams: np.ndarray, counts: np.ndarray, codes: np.ndarray) -> LanguageModel:
    """Fit the models to the counts of the longest n-grams (rows: n-grams, columns: languages).

    Shorter n-grams count the different letters seen before them, not their occurrences. Each
    order gives up a discount for every n-gram and spends it on the next shorter context.
    """
    tables, links = [(grams, counts)], []
    while tables[-1][0].shape[1] > 1:
        longer, seen = tables[-1]
        shorter, link = np.unique(longer[:, 1:], axis=0, return_inverse=True)
        link = link.ravel()
        different = np.zeros((len(shorter), len(languages)))
        np.add.at(different, link, seen > 0)
        tables.append((shorter, different))
        links.append(link)
    lower = np.full((1, len(languages)), 1 / (len(tables[-1][0]) + 1))
    links.append(np.zeros(len(tables[-1][0]), np.int64))
    out, fallback = [], []
    for (grams, seen), link in zip(reversed(tables), reversed(links), strict=True):
        once, twice = (seen == 1).sum(axis=0), (seen == 2).sum(axis=0)
        discount = np.clip((once + 0.5) / (once + 2 * twice + 1), 0.1, 0.9)
        contexts, of = np.unique(grams[:, :-1], axis=0, return_inverse=True) if grams.shape[1] > 1 else (grams[:1, :0], links[-1])
        of = of.ravel()
        total, kinds = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, of, seen)
        np.add.at(kinds, of, seen > 0)
        some = np.maximum(total, 1)
        spare = np.where(total > 0, discount * kinds / some, 1.0)
        lower = np.maximum(seen - discount, 0) / some[of] + spare[of] * lower[link]
        for table, rows, values in ((out, grams, lower), (fallback, contexts, spare)):
            keys = gram_hash(rows)
            order = np.argsort(keys)
            table.append((keys[order], np.log(values[order]).astype(np.float32)))
    # A letter that no language has seen costs as much as the rarest one can.
    fallback[0] = (fallback[0][0], fallback[0][1] + np.float32(np.log(1 / (len(tables[-1][0]) + 1))))
    return LanguageModel(languages, out, fallback, codes)


def learn_languages(labelled: DataFrame, max_texts: int = MAX_TEXTS, order: int = ORDER) -> LanguageModel:
    """Fit and calibrate models on `labelled` (`doc_id`, `text`, `lang`).

    About `max_texts` whole texts of each language are used, chosen by a hash of their id: four
    fifths for the models, the rest for the limits of rejection. Rows without text or language
    do not count. The driver gathers only the distinct n-grams of this bounded sample. Without any
    such letters the model knows no language: it calls every text `und` and accepts it.
    """
    spark = labelled.sparkSession
    known = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r[0]: r[1] for r in known.groupBy("lang").count().collect()}
    codes = letter_codes()
    nothing = LanguageModel([], [], [], codes)
    if not sizes:
        return nothing
    languages = sorted(sizes)
    portion = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, max_texts / n))))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("language sample")), 11) / F.lit(2.0**53)
    part = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5))
    sample = known.where(draw < F.try_element_at(portion, F.col("lang"))).withColumn("_check", part == 0)
    shared = share(spark, codes)

    def count(batches):
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                texts = batch.column("text").filter(pa.array(langs == lang)).to_pylist()
                x = np.concatenate([letters(t, shared(), order) for t in texts])
                if len(x) >= order:
                    windows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(x, order))
                    grams, n = np.unique(windows.view(f"V{4 * order}").ravel(), return_counts=True)
                    yield pa.RecordBatch.from_pydict(
                        {"lang": [lang] * len(n), "gram": pa.array([g.tobytes() for g in grams], pa.binary()), "n": n.astype(np.int64)}
                    )

    counted = sample.where(~F.col("_check")).select("text", "lang").mapInArrow(count, "lang string, gram binary, n long")
    rows = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    if not rows.num_rows:
        return nothing
    coded = rows.column("gram").combine_chunks().dictionary_encode()
    grams = np.frombuffer(b"".join(coded.dictionary.to_pylist()), np.uint32).reshape(-1, order)
    counts = np.zeros((len(grams), len(languages)))
    np.add.at(counts, (coded.indices.to_numpy(), [languages.index(x) for x in rows.column("lang").to_pylist()]), rows.column("n").to_numpy())
    model = kneser_ney(languages, grams, counts, codes)
    calibrate = share(spark, model)

    def measure(batches):
        for batch in batches:
            found = [calibrate().nats(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"n": [n for n, _ in found], "nats": [float(x.min()) for _, x in found]})

    scores = sample.where("_check").select("text").mapInArrow(measure, "n long, nats double").where("n > 0").toArrow()
    lengths, nats = scores.column("n").to_numpy(), scores.column("nats").to_numpy()
    by = np.argsort(lengths)
    model.limits = (lengths[by], np.maximum.accumulate(nats[by][::-1])[::-1] + SLACK)
    return model


def identify(model: LanguageModel, spark: SparkSession):
    """A column function: text to (lang, score, accepted).

    A text that is NULL or has no letter gets `und`, score 0, and is not accepted.
    """
    shared = share(spark, model)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])

    def run(batches):
        for texts in batches:
            rows = [shared().judge(t.as_py()) for t in texts]
            yield pa.array([dict(zip(("lang", "score", "accepted"), r, strict=True)) for r in rows], kind)

    return arrow_udf(run, "lang string, score double, accepted boolean", ArrowUDFType.SCALAR_ITER)


def with_language(documents: DataFrame, model: LanguageModel, text: Column | None = None) -> DataFrame:
    """`documents` with a struct column `language` (lang, score, accepted), replacing any of that name."""
    return documents.withColumn("language", identify(model, documents.sparkSession)(F.col("text") if text is None else text))
