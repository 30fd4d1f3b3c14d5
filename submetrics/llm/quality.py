"""Quality rules from tokeniser fertility.

A public subword vocabulary is cheap evidence of how far a text is from written
language: running prose of a language needs a typical number of characters per token,
few bytes that the vocabulary cannot spell, and a varied mix of tokens. Each measure
has a wide band per script, and a narrow one per language that is measured on the corpus
itself. A document outside one of them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from submetrics.llm import spans
from submetrics.llm.inputs import read, slices, vocabulary_file
from submetrics.sources.storage import scratch_path

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REMEMBERED_WORDS = 700_000
SLICE_BYTES = 2_000_000
_SPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class Band:
    """Accepted fertility of one script."""

    chars_per_token: tuple[float, float]
    most_fallback: float
    least_entropy: float


#: Widest accepted bands per script. Scripts the vocabulary spells mostly in bytes have
#: their own low fertility; "other" covers further scripts and texts without a main one.
BANDS = {
    "latin": Band((1.5, 8.0), 0.10, 4.0),
    "cyrillic": Band((1.2, 8.0), 0.20, 4.0),
    "greek": Band((0.6, 6.0), 0.60, 3.5),
    "arabic": Band((0.4, 6.0), 0.95, 3.0),
    "hebrew": Band((0.4, 6.0), 0.95, 3.0),
    "devanagari": Band((0.2, 6.0), 0.98, 3.0),
    "thai": Band((0.2, 6.0), 0.98, 3.0),
    "hangul": Band((0.2, 4.0), 0.98, 3.0),
    "han": Band((0.3, 4.0), 0.90, 3.5),
    "other": Band((0.2, 8.0), 0.98, 3.0),
}
_SCRIPTS = {"latin": ("AZ", "az", "Àɏ"), "cyrillic": ("Ѐӿ",), "greek": ("ͰϿ",), "arabic": ("\u0620\u06ff", "\u0750\u077f"),
            "hebrew": ("\u05d0\u05ea",), "devanagari": ("\u0904\u097f",), "thai": ("\u0e01\u0e4e",), "hangul": ("가힣",),
            "han": ("぀ヿ", "一鿿"), "other": ()}
#: For each 16-bit code unit, the number of its script from 1, or 0 where it is no letter.
_SCRIPT_OF = np.array([len(_SCRIPTS) if chr(_unit).isalpha() else 0 for _unit in range(1 << 16)], np.uint8)
for _number, _ranges in enumerate(_SCRIPTS.values(), 1):
    for _first, _last in _ranges:
        _SCRIPT_OF[ord(_first):ord(_last) + 1] = _number

#: A measured band reaches so many standard deviations from the median, estimated by the quartiles.
DEVIATIONS = 4
#: Languages with fewer texts have no measured band, nor have those with less than a thousandth of all texts.
LEAST_TEXTS = 100

COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, script string, chars_per_token double, fallback_share double, token_entropy double")
MEASURES = ("chars_per_token", "fallback_share", "token_entropy")


class Fertility:
    """Token ids per word under a SentencePiece vocabulary, remembered during a task."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = self.model.get_piece_size()
        self.is_byte = np.array([self.model.is_byte(i) or self.model.is_unknown(i) for i in range(self.size)])
        self.forget()

    def forget(self) -> None:
        self.number: dict[bytes, int] = {}
        self.length, self.start = np.zeros(0, np.int32), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint16 if self.size <= 1 << 16 else np.uint32)

    def learn(self, words: set[bytes]) -> None:
        if len(self.number) > REMEMBERED_WORDS:
            self.forget()
        new = [word for word in words if word not in self.number]
        ids = self.model.encode([word.decode() for word in new], num_threads=1)
        length = np.fromiter(map(len, ids), np.int32, len(ids))
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new)), strict=True))
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(length, dtype=np.int64) - length])
        self.length = np.concatenate([self.length, length])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), self.ids.dtype, int(length.sum()))])

    def tokens(self, numbers: np.ndarray) -> np.ndarray:
        return self.ids[spans.gather(self.start[numbers], self.length[numbers])]


@lru_cache(maxsize=2)
def fertility(path: str) -> Fertility:
    return Fertility(path)


def repeated_words(numbers: np.ndarray, window: int = 3) -> int:
    """Words that lie in a window of words found twice or more, the first one included."""
    if len(numbers) <= window:
        return 0
    key = numbers[:len(numbers) - window + 1]
    for k in range(1, window):
        key = np.unique(key, return_inverse=True)[1]
        key = key * (numbers.max() + 1) + numbers[k:len(numbers) - window + 1 + k]
    _, inverse, count = np.unique(key, return_inverse=True, return_counts=True)
    twice = count[inverse] > 1
    covered = np.zeros(len(numbers), bool)
    for k in range(window):
        covered[k:k + len(twice)] |= twice
    return int(covered.sum())


def main_script(text: str) -> str:
    """Script of more than half of the text's letters, or "other"."""
    counts = np.zeros(len(_SCRIPTS) + 1, np.int64)
    for start in range(0, len(text), SLICE_BYTES):
        units = np.frombuffer(text[start:start + SLICE_BYTES].encode("utf-16-le"), np.uint16)
        counts += np.bincount(_SCRIPT_OF[units], minlength=len(counts))
    best = int(counts[1:].argmax()) + 1
    return list(_SCRIPTS)[best - 1] if counts[best] * 2 > counts[1:].sum() else "other"


def measure(text: str, words: list[bytes], vocabulary: Fertility) -> tuple:
    """All measures of one text, in the order of ``COLUMNS``."""
    data, numbers = text.encode(), np.fromiter(map(vocabulary.number.__getitem__, words), np.int64, len(words))
    tokens = vocabulary.tokens(numbers)
    chars = len(text) - (len(data) - len(data.translate(None, _SPACE)))
    symbols = len(data) - len(data.translate(None, _SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip(_SPACE)]
    repeated = repeated_words(numbers)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    per_token, fallback, entropy = None, None, None
    if len(tokens):
        counts = np.bincount(tokens)
        share = counts[counts > 0] / len(tokens)
        per_token, fallback = chars / len(tokens), float(vocabulary.is_byte[tokens].mean())
        entropy = float(-(share * np.log2(share)).sum())
    return (len(words), chars, symbols, len(lines) - len(set(lines)), repeated, failed,
            main_script(text), per_token, fallback, entropy)


def _measure_rows(docs: DataFrame, path: str, text_column: str, language_column: str | None, kept: list[str]) -> DataFrame:
    """The ``kept`` columns of every row, as ``c0`` and so on, with the row's language and measures."""
    language = F.col(language_column).cast("string") if language_column in docs.columns else F.lit(None).cast("string")
    names = list(dict.fromkeys([*kept, text_column]))
    rows = docs.select(language.alias("language"), *(F.col(name).alias(f"c{i}") for i, name in enumerate(names)))
    at, width = names.index(text_column) + 1, len(kept) + 1
    types = {"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string(), "double": pa.float64()}
    parts = [part.split() for part in COLUMNS.split(", ")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = fertility(path)
        for batch in batches:
            for part in slices(batch, at, SLICE_BYTES):
                texts = [text or "" for text in part.column(at).to_pylist()]
                split = [text.encode().split() for text in texts]
                vocabulary.learn(set().union(*split))
                columns = zip(*(measure(text, words, vocabulary) for text, words in zip(texts, split, strict=True)), strict=True)
                yield pa.record_batch([*part.columns[:width],
                                       *(pa.array(column, types[kind]) for column, (_, kind) in zip(columns, parts, strict=True))],
                                      names=[*part.schema.names[:width], *(name for name, _ in parts)])
        vocabulary.forget()

    schema = StructType(rows.schema.fields[:width])
    for name, kind in parts:
        schema = schema.add(name, kind)
    return rows.mapInArrow(score, schema)


def _stored(measured: DataFrame) -> DataFrame:
    target = scratch_path(measured.sparkSession, "text-measures")
    measured.write.parquet(target)
    return measured.sparkSession.read.parquet(target)


def fit_bands(measured: DataFrame) -> DataFrame:
    """Usual range of each measure per script and language, over all texts that pass the word rules.

    The range is the median plus and minus four standard deviations, estimated by the
    quartiles so that junk does not widen it, and at least a fiftieth of the median.
    Returns fewer than 1,000 rows: (script, language, low and high of each measure).
    """
    passed = measured.where("not base_failed")
    quartiles = [F.percentile_approx(name, [0.25, 0.5, 0.75], 10_000).alias(name) for name in MEASURES]
    least = max(LEAST_TEXTS, passed.count() // 1000 + 1)
    usual = passed.groupBy("script", "language").agg(F.count("*").alias("n"), *quartiles).where(F.col("n") >= least)
    ends = []
    for name in MEASURES:
        first, middle, last = (F.col(name)[i] for i in range(3))
        reach = DEVIATIONS * F.greatest((last - first) / 1.349, middle / 50, F.lit(0.005))
        ends += [(middle - reach).alias(f"low_{name}"), (middle + reach).alias(f"high_{name}")]
    return usual.select(F.col("script").alias("_script"), F.col("language").alias("_language"), *ends)


def _verdicts(measured: DataFrame, usual_bands: DataFrame, bands: dict[str, Band]) -> DataFrame:
    """Add ``kept``: the word rules and every band hold."""
    wide = F.lit(False)
    for script, band in bands.items():
        wide = F.when(F.col("script") == script, F.col("chars_per_token").between(*band.chars_per_token)
                      & (F.col("fallback_share") <= band.most_fallback) & (F.col("token_entropy") >= band.least_entropy)).otherwise(wide)
    # Plain text can be more varied than usual, or need fewer bytes, without being worse.
    usual = (F.col("chars_per_token").between(F.col("low_chars_per_token"), F.col("high_chars_per_token"))
             & (F.col("fallback_share") <= F.col("high_fallback_share")) & (F.col("token_entropy") >= F.col("low_token_entropy")))
    same = (F.col("script") == F.col("_script")) & F.col("language").eqNullSafe(F.col("_language"))
    kept = ~F.col("base_failed") & F.coalesce(wide, F.lit(False)) & F.coalesce(usual, F.lit(True))
    return measured.join(F.broadcast(usual_bands), same, "left").select(measured["*"], kept.alias("kept"))


def score_quality(docs: DataFrame, path: str, bands: dict[str, Band] | None = None, id_column: str = "doc_id",
                  text_column: str = "text", language_column: str | None = "lang") -> DataFrame:
    """Measures and verdict of every whole text, one row per input row.

    Words are runs of characters other than ASCII white space. ``base_failed`` marks
    texts under 50 words or with over half their words in repeated three-word windows;
    ``kept`` also needs every fertility measure inside the widest band of its script and
    the measured band of its script and language. A null or empty text has no words, no
    measures and fails. Texts without a language are measured together, as all are where
    the column is missing. Other columns are not read.
    """
    measured = _stored(_measure_rows(docs, path, text_column, language_column, [id_column]))
    scored = _verdicts(measured, fit_bands(measured), bands or BANDS)
    names = [part.split()[0] for part in COLUMNS.split(", ")]
    return scored.select(F.col("c0").alias(id_column), *names[:6], "kept", *names[6:])


def keep_good(docs: DataFrame, path: str, bands: dict[str, Band] | None = None, text_column: str = "text",
              language_column: str | None = "lang") -> DataFrame:
    """The rows whose text passes the rules, with all their columns unchanged.

    Texts are measured once for the bands and again for the verdict, which takes less
    room than a copy of all texts beside their measures.
    """
    usual_bands = fit_bands(_stored(_measure_rows(docs, path, text_column, language_column, [])))
    scored = _verdicts(_measure_rows(docs, path, text_column, language_column, docs.columns), usual_bands, bands or BANDS)
    return scored.where("kept").select(*(F.col(f"c{i}").alias(name) for i, name in enumerate(docs.columns)))


def run_score_quality(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Quality measures and verdict for every document."""
    return score_quality(read(spark, folder, "documents"), vocabulary or vocabulary_file("piece_bpe_32k.model"))
