"""Detect benchmark text in training documents by winnowing (Schleimer, Wilkerson, Aiken, 2003).

The fingerprint of a window of words is its k-gram with the minimum hash. It depends only on the
words in the window, so a benchmark window and all its occurrences select the same k-gram, and
joining on fingerprints has no false negatives. Each candidate is then expanded to the full window
and verified by exact match. Only built-in Spark expressions are used.
"""

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    translate,
)

from seasonstats.llm.frames import (
    compute_once,
    document_key,
    sanitized_text,
    join_results,
)
from seasonstats.operators.frames import union_by_name
from seasonstats.workspace import materialize

# A word is a run of letters, digits and non-ASCII characters. Separators are listed individually
# because Java matches that character class four times as fast as one built from ranges.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
WORD = f"[^{SEPARATORS}]+"

# Broadcast the benchmark windows if their measured size is within this threshold.
BROADCAST_BYTES = 128 << 20
ROW_OVERHEAD_BYTES = 64


class WinnowingScheme(NamedTuple):
    """Winnowing parameters for windows of ``shortest`` to ``longest`` words."""

    shortest: int
    longest: int

    @property
    def gram(self) -> int:
        """The k-gram size: a power of two up to half a window, but at least four if that fits."""
        return 1 << max(min(self.shortest, 4), self.shortest // 2).bit_length() - 1

    @property
    def choices(self) -> int:
        return self.shortest - self.gram + 1


def _plan_winnowing_schemes(lengths: list[int]) -> list[WinnowingScheme]:
    """Group window lengths into a few schemes, each spanning less than a factor of three."""
    schemes: list[WinnowingScheme] = []
    for length in sorted(lengths, reverse=True):
        if schemes and 3 * length > schemes[-1].longest:
            schemes[-1] = WinnowingScheme(length, schemes[-1].longest)
        else:
            schemes.append(WinnowingScheme(length, length))
    return schemes


def _words() -> Column:
    lowered = translate(
        sanitized_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowered, lit(WORD), 0)


def _kgram_hashes_sql(array_sql: str, k: int, span: int = 1) -> str:
    """Build SQL that hashes the k-gram starting at each word, doubling ``span`` on each pass."""
    if k == 1:
        return f"transform({array_sql}, word -> xxhash64(word))"
    shifted = f"slice({array_sql}, {span + 1}, size({array_sql}))"
    pair_hashes = (
        f"zip_with({array_sql}, {shifted}, (one, other) -> xxhash64(one, other))"
    )
    if 2 * span == k:
        return pair_hashes
    alias = f"of_{2 * span}"
    return f"transform(array({pair_hashes}), {alias} -> {_kgram_hashes_sql(alias, k, 2 * span)})[0]"


def _compute_fingerprints(texts: DataFrame, scheme: WinnowingScheme) -> DataFrame:
    """Winnow each row's ``words`` and return one row per selected k-gram.

    ``fingerprint`` is the k-gram's hash, ``at`` its word offset, and ``first`` the offset of the
    first window that selects it. Ties go to the leftmost k-gram. The sliding window runs in
    generated code, which passes arrays by reference; SQL lambdas would be ten times slower.
    """
    grams = [
        expr(f"get(grams, first + {offset})") for offset in range(-1, scheme.choices)
    ]
    outgoing, *overlap, incoming = grams
    overlap_min = least(*overlap, *[lit(2**63 - 1)] * 2)
    has_new_min = (
        (col("first") == 0) | (outgoing <= overlap_min) | (incoming < overlap_min)
    )
    last_start = f"size(words) - {scheme.shortest}"
    window_grams = f"slice(grams, first + 1, {scheme.choices})"
    return (
        texts.select(
            "*", compute_once(_kgram_hashes_sql("words", scheme.gram), "grams")
        )
        .selectExpr(
            "*",
            f"explode(if({last_start} < 0, NULL, sequence(0, {last_start}))) AS first",
        )
        .where(has_new_min)
        .withColumn("fingerprint", least(overlap_min, incoming))
        .withColumn(
            "at", expr(f"first + int(array_position({window_grams}, fingerprint)) - 1")
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select("item_id", compute_once(_words(), "words")).where(
        "size(words) > 0"
    )
    phrases = f"""explode(transform(sequence(1, greatest(size(words) - {window - 1}, 1)), first ->
        array_join(slice(words, first, {window}), ' '))) AS phrase"""
    length = f"least(size(words), {window}) AS length"
    return items.selectExpr("item_id", length, phrases).distinct()


def _build_probes(windows: DataFrame, scheme: WinnowingScheme) -> DataFrame:
    """Return each ``fingerprint`` with its offset in a window (``lead``) and the window ``length``.

    Deduplication leaves only a few rows per fingerprint, however many benchmark items share it.
    """
    scheme_windows = windows.where(col("length").between(*scheme))
    texts = scheme_windows.select("length", compute_once("split(phrase, ' ')", "words"))
    fingerprints = _compute_fingerprints(texts, scheme).where("first = 0")
    return fingerprints.selectExpr("fingerprint", "at AS lead", "length").distinct()


def _extract_candidate_phrases(
    texts: DataFrame, probes: DataFrame, scheme: WinnowingScheme
) -> DataFrame:
    """Return a candidate ``phrase`` and its ``start`` for each fingerprint match in a document.

    A phrase that extends past the available words is truncated. If it still matches a benchmark
    window, that is also a true occurrence.
    """
    context = (
        f"slice(words, first + 1, {scheme.choices - 1 + scheme.longest}) AS nearby"
    )
    fingerprints = _compute_fingerprints(texts, scheme).selectExpr(
        "key", "fingerprint", "first", "at", context
    )
    return fingerprints.join(probes, "fingerprint").selectExpr(
        "key",
        "greatest(at - lead, first) AS start",
        "array_join(slice(nearby, start - first + 1, length), ' ') AS phrase",
    )


def _find_window_matches(
    docs: DataFrame, windows: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Return a row for each document position and benchmark item with a matching window."""
    total_bytes = F.sum(octet_length("phrase") + ROW_OVERHEAD_BYTES)
    bytes_by_length = dict(windows.groupBy("length").agg(total_bytes).collect())
    can_broadcast = sum(bytes_by_length.values()) <= broadcast_bytes

    def maybe_broadcast(rows: DataFrame) -> DataFrame:
        return broadcast(rows) if can_broadcast else rows

    texts = docs.select(document_key().alias("key"), compute_once(_words(), "words"))
    schemes = _plan_winnowing_schemes(list(bytes_by_length) or [1])
    candidates = union_by_name(
        _extract_candidate_phrases(
            texts, maybe_broadcast(_build_probes(windows, scheme)), scheme
        )
        for scheme in schemes
    )
    return candidates.join(maybe_broadcast(windows), "phrase")


def _aggregate_hits_by_document(matches: DataFrame) -> DataFrame:
    aggregated = matches.groupBy("key").agg(
        expr("collect_set(struct(start, length)) AS places"),
        expr("sort_array(collect_set(item_id)) AS item_ids"),
    )
    hit_positions = """sort_array(array_distinct(flatten(
        transform(places, place -> sequence(place.start, place.start + place.length - 1)))))"""
    spans = """zip_with(
        filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1),
        filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1),
        (first, last) -> named_struct('first_word', first, 'last_word', last))"""
    return aggregated.select(
        "key", "item_ids", compute_once(hit_positions, "hit")
    ).selectExpr("key", "item_ids", "bigint(size(hit)) AS n_hit", f"{spans} AS spans")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: float = 5,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Flag the words in ``docs`` that are covered by a matching benchmark window.

    ``benchmark`` has columns ``item_id`` and ``text``. A window is ``window`` consecutive words of
    an item; a shorter, non-empty item forms a single window. Every occurrence is found. If the
    windows exceed ``broadcast_bytes``, a shuffle join is used instead, with the same result.

    Returns ``docs`` with ``n_words``, ``n_hit``, ``hit_spans`` (zero-based word offsets), the
    sorted matching ``item_ids``, and ``contaminated``, which is true if at least one word and at
    least ``min_percent`` percent of the words match.

    Null or empty document and item texts have no words. Items with a null id still match but are
    omitted from ``item_ids``, and duplicate items count once. Long texts are not truncated. All
    rows of ``docs`` are preserved, including duplicates and null ids. An empty benchmark produces
    no matches.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    windows = materialize(_build_benchmark_windows(benchmark, window))
    hits = _aggregate_hits_by_document(
        _find_window_matches(docs, windows, broadcast_bytes)
    )
    n_words = regexp_count(sanitized_text(), lit(WORD)).cast("long")

    def build_contamination_columns(result: Column) -> dict[str, Column]:
        n_hit = coalesce(result["n_hit"], lit(0))
        return {
            "n_hit": n_hit,
            "hit_spans": coalesce(result["spans"], array()),
            "item_ids": coalesce(result["item_ids"], array()),
            "contaminated": (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words")),
        }

    docs_with_counts = docs.withColumn("n_words", n_words)
    return join_results(
        docs_with_counts, document_key(), materialize(hits), build_contamination_columns
    )
