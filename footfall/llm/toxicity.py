"""Toxicity scoring with a weighted lexicon.

Text is normalized so that homoglyphs, leetspeak and invisible characters can't obfuscate a word. A
single Aho-Corasick pass then matches all terms and exception phrases, ignoring terms inside an
exception. The density is the total weight of the remaining hits per word of text, and a logistic
curve maps it to a score. Scoring requires no shuffle.

A lexicon can be written by hand or learned from labelled documents.
"""

from __future__ import annotations

import json
import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import map_shards, apply_text_udf, to_struct_array
from footfall.llm.documents import sample_documents, let, with_derived_columns
from footfall.operators.joins import broadcast_if_small
from footfall.session import materialize, scratch_scope

# Benign phrases containing words that are often used as insults.
EXCEPTION_PHRASES = (
    "class clown",
    "clown fish",
    "dumb luck",
    "dumb waiter",
    "garbage collection",
    "garbage collector",
    "guinea pig",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
)

# Map Cyrillic and Greek homoglyphs to Latin letters, and delete invisible characters.
_HOMOGLYPHS = str.maketrans(
    "АВЕЅІЈКМНОРСТУХаеѕіјкорсухΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορτυχ",
    "ABESIJKMHOPCTYXaesijkopcyxABEZHIKMNOPTYXaikvoptux",
    "­​‌‍⁠﻿",
)
# Map leetspeak digits and symbols to letters.
_LEET_DIGITS = bytes.maketrans(b"0134578", b"oieastb")
_LEET_SYMBOLS = bytes.maketrans(b"!$@", b"isa")

_NON_LATIN_CHAR = re.compile(r"[^\x00-\x7f\xc0-\xd6\xd8-\xf6\xf8-\xff]")
_SYMBOLS_BEFORE_LETTER = re.compile(rb"[!$@](?<![!$@]{2})[!$@]?(?=[a-z0-9])")
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).translate(_LEET_DIGITS)

# Smoothing term added to the word count, so one hit in a short text doesn't inflate the density.
_PRIOR_WORDS = 20
_HITS_TYPE = "struct<n_words:int,hits:map<string,int>>"


@dataclass(frozen=True)
class Lexicon:
    """Term weights and exception phrases. The log odds are ``slope * sqrt(density) + intercept``."""

    weights: Mapping[str, float] = field(default_factory=dict)
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    slope: float = 60.0
    intercept: float = -4.0


def fold(text: str) -> list[str]:
    """Tokenize text into lowercase, deobfuscated words. Accents are kept because they distinguish words."""
    if _NON_LATIN_CHAR.search(text):
        text = unicodedata.normalize("NFKC", text).translate(_HOMOGLYPHS)
        text = _NON_LATIN_CHAR.sub(
            lambda match: (
                match[0] if unicodedata.category(match[0])[0] in "LMN" else " "
            ),
            text,
        )
    text_bytes = _SYMBOLS_BEFORE_LETTER.sub(
        lambda match: match[0].translate(_LEET_SYMBOLS), text.lower().encode()
    )
    return text_bytes.translate(_BYTE_NORMALIZATION_TABLE).decode().split()


def _whole_word_pattern(words: Iterable[str]) -> str:
    """Join and pad words with spaces for whole-word matching. Maps l to i, since a 1 can stand for either."""
    return f" {' '.join(words)} ".replace("l", "i")


def _lexicon_hits(terms: Iterable[str], exceptions: Iterable[str]) -> Column:
    """Return a struct of ``n_words`` and ``hits`` (term counts outside exception phrases) for the ``text`` column."""
    automaton = ahocorasick.Automaton()
    for phrase, term in [
        *((term, term) for term in terms),
        *((phrase, None) for phrase in exceptions),
    ]:
        if words := fold(phrase):
            automaton.add_word(
                _whole_word_pattern(words), (term, len(_whole_word_pattern(words)))
            )
    automaton.make_automaton()

    def count_hits(words: list[str]) -> list[tuple[str, int]]:
        matches = automaton.iter(_whole_word_pattern(words)) if len(automaton) else ()
        counts, exception_end = Counter(), -1
        for start, neg_length, term in sorted(
            (end - length, -length, term) for end, (term, length) in matches
        ):
            if term is None:
                exception_end = max(exception_end, start - neg_length)
            elif start - neg_length > exception_end:
                counts[term] += 1
        return sorted(counts.items())

    def match_batch(texts: pa.Array) -> pa.Array:
        word_counts, hits = zip(
            *((len(words), count_hits(words)) for words in map(fold, texts.to_pylist()))
        )
        return to_struct_array(
            n_words=pa.array(word_counts, pa.int32()),
            hits=pa.array(hits, pa.map_(pa.string(), pa.int32())),
        )

    return apply_text_udf(match_batch, _HITS_TYPE)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a ``score`` from 0 to 1, ``predicted`` (1 if the score is at least 0.5) and ``toxic_terms`` with counts.

    Scoring uses only the full text, so ids and duplicates have no effect. Null or empty text scores
    the same as any text without hits. Other columns pass through unless an output column has the
    same name. Empty input returns an empty DataFrame.
    """
    weights = F.from_json(
        F.lit(json.dumps(dict(lexicon.weights))), "map<string,double>"
    )

    def weighted_count(hit: Column) -> Column:
        return hit.value * weights[hit.key]

    def build_score_columns(matches: Column) -> dict[str, Column]:
        weight = F.aggregate(
            F.map_entries(matches.hits),
            F.lit(0.0),
            lambda acc, hit: acc + weighted_count(hit),
        )
        score = _logistic(
            lexicon.slope * _sqrt_density(weight, matches.n_words) + lexicon.intercept
        )
        return {
            "score": score,
            "predicted": (score >= 0.5).cast("int"),
            "toxic_terms": matches.hits,
        }

    terms = sorted(lexicon.weights, key=lexicon.weights.get)
    return with_derived_columns(
        docs, _lexicon_hits(terms, lexicon.exceptions), build_score_columns
    )


@scratch_scope()
def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
    max_documents: int = 50_000,
    max_terms: int = 5_000,
) -> Lexicon:
    """Learn up to ``max_terms`` terms and the logistic curve from up to ``max_documents`` sampled labelled documents.

    ``labels`` has ``toxic`` set to 1 for a toxic ``doc_id`` and 0 for a non-toxic one. Rows with a null id,
    text or label are ignored, and conflicting labels resolve to toxic. Exact and most near duplicates
    are removed, so the words of one heavily duplicated text don't become terms. Without toxic
    examples, no text is predicted toxic.
    """
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic") > 0).alias("toxic"))
    )
    labelled = (
        docs.select("doc_id", "text")
        .dropna()
        .join(broadcast_if_small(materialize(doc_labels, "labels")), "doc_id")
    )
    examples = sample_documents(labelled, max_documents).groupBy(
        _shingle_minhash(), F.col("toxic").cast("int")
    )
    examples = materialize(
        examples.agg(F.min("text").alias("text")).select("text", "toxic"), "examples"
    )
    n_examples, n_toxic = examples.agg(
        F.count("*"), F.zeroifnull(F.sum("toxic"))
    ).first()
    base_rate = (n_toxic + 1) / (n_examples + 4)

    terms = _document_frequencies(examples).withColumn(
        "weight", _term_weight(F.col("in_toxic"), F.col("in_clean"), base_rate)
    )
    terms = (
        terms.filter("in_toxic > 0 AND weight > 0.01")
        .orderBy(F.desc("weight"), "term")
        .limit(max_terms)
    )
    terms = materialize(terms, "terms")
    weights = dict(terms.select("term", "weight").orderBy("weight", "term").collect())
    hits = examples.select("toxic", _lexicon_hits(weights, exceptions).alias("found"))
    return Lexicon(
        weights,
        exceptions,
        *_fit_logistic_curve(_leave_one_out_densities(hits, terms, base_rate)),
    )


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _sqrt_density(weight: Column, n_words: Column) -> Column:
    return F.sqrt(F.greatest(weight, F.lit(0.0)) / (n_words + _PRIOR_WORDS))


def _shingle_minhash() -> Column:
    """Return the MinHash of five-word shingles. Two texts collide with probability equal to their Jaccard similarity."""

    def min_shingle_hash(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - 4, F.lit(1)))
        return F.array_min(
            F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, 5)))
        )

    return let(F.split("text", " "), min_shingle_hash)


def _document_frequencies(examples: DataFrame) -> DataFrame:
    """Count the toxic (``in_toxic``) and non-toxic (``in_clean``) documents containing each normalized ``term``."""

    def count_terms(shard: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = pa.array(
            [list(set(fold(text))) for text in shard["text"].to_pylist()],
            pa.list_(pa.string()),
        )
        term_labels = pa.table(
            {
                "term": words.flatten(),
                "toxic": shard["toxic"].take(pc.list_parent_indices(words)),
            }
        )
        partial_counts = term_labels.group_by("term", use_threads=False).aggregate(
            [("toxic", "sum"), ("toxic", "count")]
        )
        yield from partial_counts.select(
            ["term", "toxic_sum", "toxic_count"]
        ).to_batches()

    counts = map_shards(
        examples, count_terms, "term string, toxic_sum long, toxic_count long"
    ).groupBy("term")
    return counts.agg(
        F.sum("toxic_sum").alias("in_toxic"),
        F.sum(F.expr("toxic_count - toxic_sum")).alias("in_clean"),
    )


def _term_weight(in_toxic: Column, in_clean: Column, base_rate: float) -> Column:
    """Return the posterior probability that a term indicates toxicity, times its smoothed toxic document rate.

    The prior is that one word in a thousand is an indicator. An indicator multiplies the odds that a
    text is toxic by 100; any other word leaves them at the base rate.
    """
    indicator_rate = 100 * base_rate / (1 + 99 * base_rate)
    log_likelihood_ratio = in_toxic * math.log(
        indicator_rate / base_rate
    ) + in_clean * math.log((1 - indicator_rate) / (1 - base_rate))
    return (
        _logistic(log_likelihood_ratio - math.log(1_000))
        * in_toxic
        / (in_toxic + in_clean + 1)
    )


def _leave_one_out_densities(
    hits: DataFrame, terms: DataFrame, base_rate: float
) -> np.ndarray:
    """Return a histogram of (sqrt density, label, count) rows, scoring each example with leave-one-out term weights."""
    examples = materialize(
        hits.withColumn("example", F.monotonically_increasing_id()), "hits"
    )
    term_counts = examples.select(
        "example",
        "toxic",
        "found.n_words",
        F.explode_outer("found.hits").alias("term", "uses"),
    )
    weight = _term_weight(
        F.expr("greatest(in_toxic - toxic, 0)"),
        F.expr("greatest(in_clean - 1 + toxic, 0)"),
        base_rate,
    )
    example_weights = term_counts.join(F.broadcast(terms), "term", "left").groupBy(
        "example", "toxic", "n_words"
    )
    example_weights = example_weights.agg(
        F.zeroifnull(F.sum(F.col("uses") * weight)).alias("weight")
    )
    bins = example_weights.groupBy(
        F.round(_sqrt_density(F.col("weight"), F.col("n_words")), 3), "toxic"
    ).count()
    return np.array(sorted(bins.collect()), np.float64).reshape(-1, 3)


def _fit_logistic_curve(histogram: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept by grid search over increasing curves that predict non-toxic when there are no hits.

    A weak prior centred on the default curve regularizes the fit when examples are scarce or perfectly separable.
    """
    slopes, intercepts = np.meshgrid(
        np.geomspace(5, 500, 120), np.linspace(-10, -0.1, 100)
    )
    loss = (
        np.log(slopes / Lexicon.slope) ** 2 / 2
        + (intercepts - Lexicon.intercept) ** 2 / 8
    )
    for density, toxic, count in histogram:
        loss += count * np.logaddexp(
            0, (1 - 2 * toxic) * (slopes * density + intercepts)
        )
    return float(slopes.flat[loss.argmin()]), float(intercepts.flat[loss.argmin()])
