"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a suffix automaton built from labelled text. A document is parsed into longest
matching phrases against each automaton. A phrase costs the bits needed to encode an offset into
that language's text, so languages with more training text have no advantage. The language with
the lowest total cost is predicted.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    explode,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    shiftrightunsigned,
    try_element_at,
    when,
    xxhash64,
)

from tillstar.llm import blocks
from tillstar.llm.corpus import (
    limit_arrow_batches,
    unwrap_rows,
    sanitize_text,
    workspace,
    wrap_rows,
)
from tillstar.llm.suffix_automaton import build_automaton, count_phrases
from tillstar.operators.skew import shuffle_partition_count
from tillstar.sources.scratch import stage

UNDETERMINED = "und"
SAMPLE_BYTES = 200_000
MAX_LANGUAGES = 200

_PASSAGE_CHARS = 200
_PASSAGE_PATTERN = rf"(?s).{{1,{_PASSAGE_CHARS}}}"
_BITS_PER_LENGTH = 8
_BLOCK_BYTES = 4 << 20


class LanguageModel(NamedTuple):
    name: str
    sample_bytes: int
    automaton: np.ndarray


def _normalize_letters(text: Column) -> Column:
    return regexp_replace(lower(text), r"[^\p{L}\p{M}]{2,}|[^\p{L}\p{M} ]", " ")


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def fit_languages(
    labelled_docs: DataFrame,
    sample_bytes: int = SAMPLE_BYTES,
    max_languages: int = MAX_LANGUAGES,
) -> list[LanguageModel]:
    """Fit one model per language from ``text`` and ``lang``, skipping rows that lack either.

    Each model is trained on up to ``sample_bytes`` of distinct passages, sampled by hash from all
    documents in that language. If duplicates leave a sample too small, it is redrawn at a higher
    rate. Each automaton uses about ten times its sample size in memory in every task, so more than
    ``max_languages`` distinct labels raises a ``ValueError``.
    """
    texts = labelled_docs.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).filter(col("lang").isNotNull() & _has_letter(col("text")))

    def fit_model(passages: pa.Table) -> pa.Table:
        sorted_passages = passages.sort_by("lot")["letters"].to_pylist()
        sample = "".join(dict.fromkeys(sorted_passages)).encode()[:sample_bytes]
        model_columns = {
            "size": [len(sample)],
            "automaton": [build_automaton(sample).tobytes()],
        }
        return pa.table({"lang": passages["lang"][:1], **model_columns})

    def sample_and_fit(rates: dict[str, float]) -> dict[str, Row]:
        rate_map = create_map(*(lit(item) for entry in rates.items() for item in entry))
        passages = (
            texts.withColumn("rate", try_element_at(rate_map, col("lang")))
            .filter(col("rate").isNotNull())
            .select(
                "lang",
                "rate",
                explode(regexp_extract_all("text", lit(_PASSAGE_PATTERN), 0)),
            )
            .withColumn("lot", shiftrightunsigned(xxhash64("col"), 1))
            .filter(col("lot") / 2.0**63 <= col("rate"))
            .groupBy("lang", _normalize_letters(col("col")).alias("letters"))
            .agg(F.min("lot").alias("lot"))
        )
        by_language = passages.repartition(
            shuffle_partition_count(passages), "lang"
        ).groupBy("lang")
        rows = by_language.applyInArrow(
            fit_model, "lang string, size long, automaton binary"
        ).collect()
        return {row.lang: row for row in rows}

    with workspace(labelled_docs.sparkSession):
        byte_totals = stage(
            texts.groupBy("lang").agg(F.sum(octet_length("text")).alias("total"))
        )
        if byte_totals.count() > max_languages:
            raise ValueError(f"the labels name more than {max_languages} languages")
        # Oversample by 2x so that one pass is enough unless most passages are duplicates.
        rates = {
            lang: 2 * sample_bytes / total for lang, total in byte_totals.collect()
        }
        models: dict[str, Row] = {}
        while rates:
            models |= sample_and_fit(rates)
            sample_sizes = {
                lang: models[lang].size if lang in models else 0 for lang in rates
            }
            # Count a near-empty sample as one passage so the next rate does not overshoot.
            min_size = min(_PASSAGE_CHARS, sample_bytes)
            rates = {
                lang: rate * 2 * sample_bytes / max(sample_sizes[lang], min_size)
                for lang, rate in rates.items()
                if rate < 1 and sample_sizes[lang] < sample_bytes
            }
    rows = sorted(models.values())
    return [
        LanguageModel(*row[:2], np.frombuffer(row.automaton, np.uint32)) for row in rows
    ]


def predict_language(docs: DataFrame, models: list[LanguageModel]) -> DataFrame:
    """Add each text's predicted language as ``lang_pred`` and the confidence as ``score``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if ``models`` is
    empty. Ties go to the first model. Texts are never truncated, and no shuffle is needed. The row
    count is preserved, including for duplicate rows and empty input. Existing columns with either
    name are replaced.
    """
    if not models:
        return unwrap_rows(wrap_rows(docs), lang_pred=lit(UNDETERMINED), score=lit(0.0))
    names, sample_sizes, automata = zip(*models)
    phrase_bits = np.log2(sample_sizes) + _BITS_PER_LENGTH

    @arrow_udf("lang string, score double")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in blocks.iter_array_blocks(batches, _BLOCK_BYTES):
            data, offsets = blocks.flatten_to_bytes(texts)
            costs = count_phrases(data, offsets, automata).T * phrase_bits
            # A language's weight halves for each extra phrase it needs relative to the best one.
            weights = np.exp2(
                (costs.min(axis=1, keepdims=True) - costs) / phrase_bits.mean()
            )
            has_text = np.diff(offsets) > 0
            best_indices = np.where(has_text, costs.argmin(axis=1), len(names))
            predictions = [
                pa.array([*names, UNDETERMINED]).take(best_indices),
                has_text / weights.sum(axis=1),
            ]
            yield pa.StructArray.from_arrays(predictions, ["lang", "score"])

    limit_arrow_batches(docs)
    normalized_text = when(
        _has_letter(sanitize_text()), _normalize_letters(sanitize_text())
    ).otherwise("")
    rows = wrap_rows(docs, found=predict_udf(normalized_text))
    return unwrap_rows(rows, lang_pred=col("found.lang"), score=col("found.score"))
