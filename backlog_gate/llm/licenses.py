"""Licence notice detection using MinHash LSH over sliding windows, implemented in pure Spark SQL.

A window starts at every document shingle, and its band keys are joined against those of the
template windows. Each collision yields a candidate passage, which is verified by exact containment:
the fraction of the template's shingles it contains. Only these short passages are shuffled.

If a passage has a given containment, at least one template window has that containment too, which
gives a lower bound on the two windows' Jaccard similarity. The number of bands is chosen so that
such windows collide with ``collision_probability``. A verbatim notice always collides.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backlog_gate.llm.license_templates import TEMPLATES, Template

# The shortest notice, "All rights reserved", is one shingle.
SHINGLE_WORDS = 3

_HASHES_PER_BAND = 2
# Measured in shingles. Each template uses the widest window that fits within its length.
_WINDOW_WIDTHS = (1, 2, 4, 8)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_containment: float = 0.8,
    collision_probability: float = 0.999,
    index_characters: int = 1 << 20,
) -> DataFrame:
    """Scan the full ``text`` and return the sorted ``licenses`` and ``matches`` per ``doc_id``.

    Each match has the ``license``, its highest ``containment`` and that match's ``word`` offset.
    Among overlapping notices of one family, only the highest containment is kept, including ties.
    Matching ignores case, punctuation and whitespace. Null or empty texts, and templates shorter
    than one shingle, never match. Rows with the same id are grouped together, as are rows with a
    null id. Empty input produces empty output.

    Templates are broadcast in batches of up to ``index_characters`` characters, one pass per batch.
    """
    bands = {
        w: bands_needed(w, min_containment, collision_probability)
        for w in _WINDOW_WIDTHS
    }
    batch_dfs = [
        _compute_containment(docs, _template_table(docs.sparkSession, batch), bands)
        for batch in _parts(templates, index_characters)
    ]
    verified_df = reduce(DataFrame.union, batch_dfs).filter(
        F.col("containment") >= min_containment
    )
    sort_key = F.struct(-F.col("containment"), "word")
    matches_df = (
        _suppress_overlapping_matches(verified_df)
        .groupBy("doc_id", "family", "license")
        .agg(
            F.min_by(F.struct("license", "containment", "word"), sort_key).alias(
                "match"
            )
        )
        .select("doc_id", "match")
    )
    return (
        matches_df.unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("match")).alias("matches"))
        .select("doc_id", F.col("matches.license").alias("licenses"), "matches")
    )


def bands_needed(width: int, containment: float, probability: float) -> int:
    """Return the band count for windows at this ``containment`` to collide with ``probability``."""
    overlap = ceil(containment * width)
    band_probability = (overlap / (2 * width - overlap)) ** _HASHES_PER_BAND
    return (
        1
        if band_probability == 1
        else ceil(log(1 - probability) / log(1 - band_probability))
    )


def _suppress_overlapping_matches(matches_df: DataFrame) -> DataFrame:
    """Drop matches that overlap a higher-containment match of the same family in the same text."""
    position_window = Window.partitionBy("doc_id", "content", "family", "at")
    return (
        matches_df.withColumn(
            "at", F.explode(F.sequence("extent.first", "extent.last"))
        )
        .withColumn("best", F.max("containment").over(position_window))
        .groupBy(*matches_df.columns)
        .agg(F.max("best").alias("best"))
        .filter(F.col("containment") == F.col("best"))
    )


def _parts(templates: Sequence[Template], max_chars: int) -> Iterator[list[Template]]:
    batch, remaining_chars = [], max_chars
    for template in templates:
        if batch and len(template.text) > remaining_chars:
            yield batch
            batch, remaining_chars = [], max_chars
        batch.append(template)
        remaining_chars -= len(template.text)
    yield batch


def _template_table(spark: SparkSession, templates: list[Template]) -> DataFrame:
    """Return one row per ``template`` with its ``shingles`` and window ``width``."""
    literal = F.array(*(F.struct(*map(F.lit, template)) for template in templates))
    templates_df = spark.range(1, numPartitions=1).select(
        F.posexplode(
            literal.cast("array<struct<license: string, family: string, text: string>>")
        )
    )
    shingled_df = _with_shingles(
        templates_df.select(F.col("pos").alias("template"), "col.*")
    )
    valid_widths = F.filter(
        F.lit(list(_WINDOW_WIDTHS)), lambda width: width <= F.size("shingles")
    )
    return shingled_df.withColumn("width", F.array_max(valid_widths))


def _with_shingles(df: DataFrame) -> DataFrame:
    """Replace ``text`` with an ordered array of its word shingle hashes."""
    words = F.col("words")
    hashes = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(0))),
        lambda _, start: F.xxhash64(*(words[start + k] for k in range(SHINGLE_WORDS))),
    )
    tokens = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")
    return (
        df.withColumn("words", tokens)
        .withColumn("shingles", hashes)
        .drop("text", "words")
    )


def _band_keys(df: DataFrame, bands: dict[int, int]) -> DataFrame:
    """Return one row per window and band, with its offset (``at``), ``span`` and band ``key``.

    The exploded rows exist only in the codegen loop feeding the join, and never copy ``shingles``.
    """
    band_specs = [
        F.struct(
            F.lit(width).alias("span"),
            F.xxhash64(F.lit(width), F.lit(band)).alias("seed"),
        )
        for width, num_bands in bands.items()
        for band in range(num_bands)
    ]
    hashes = {
        f"hash_{k}": F.when(
            F.col("span") > k,
            F.xxhash64(F.get("shingles", F.col("at") + k).bitwiseXOR(F.col("seed"))),
        )
        for k in range(max(bands))
    }
    # Each half of a 64-bit hash orders the shingles independently, so one hash gives two MinHashes.
    min_hashes = F.least(*hashes), F.least(*(F.shiftleft(name, 32) for name in hashes))
    return (
        df.select("*", F.posexplode_outer("shingles").alias("at", "shingle"))
        .select("*", F.inline(F.array(*band_specs)))
        .withColumns(hashes)
        .withColumn("key", F.xxhash64(*min_hashes))
    )


def _compute_containment(
    docs: DataFrame, templates_df: DataFrame, bands: dict[int, int]
) -> DataFrame:
    """Find candidate template matches by band key and compute their exact ``containment``."""
    pos = F.col("at")
    width = F.col("width")
    length = F.size("shingles")
    is_window_start = ((pos % width == 0) & (pos < length - width)) | (
        pos == length - width
    )
    index_df = (
        _band_keys(templates_df, bands)
        .filter((F.col("span") == width) & is_window_start)
        .select("key", "template", pos.alias("offset"), length.alias("length"))
    )

    # Pad the passage to allow for words inserted into the notice.
    match_start = pos - F.col("offset")
    padding = (F.col("length") / 4).cast("int")
    start = F.greatest(match_start - padding, F.lit(0))
    passage = F.slice("shingles", start + 1, F.col("length") + 2 * padding)
    texts_df = docs.select("doc_id", F.xxhash64("text").alias("content"), "text")
    candidates_df = (
        _band_keys(_with_shingles(texts_df), bands)
        .join(F.broadcast(index_df), "key")
        .groupBy(
            "doc_id",
            "content",
            "template",
            start.alias("start"),
            passage.alias("passage"),
        )
        .agg(F.greatest(F.min(match_start), F.lit(0)).alias("word"))
    )
    overlap = F.array_intersect("shingles", "passage")
    return candidates_df.join(F.broadcast(templates_df), "template").select(
        "doc_id",
        "content",
        "family",
        "license",
        "word",
        _match_span(F.col("passage"), F.col("start"), overlap).alias("extent"),
        F.try_divide(F.size(overlap), F.size(F.array_distinct("shingles"))).alias(
            "containment"
        ),
    )


def _match_span(passage: Column, start: Column, overlap: Column) -> Column:
    """Return the ``first`` and ``last`` word offsets of the passage trimmed to matching shingles.

    An adjacent notice may repeat some of these shingles, so both trim orders (left first and right
    first) are tried and the shorter span is used.
    """

    def min_prefix_length(shingles: Column) -> Column:
        return F.array_position(
            shingles, F.element_at(F.array_intersect(shingles, overlap), -1)
        )

    def make_span(offset: Column, size: Column) -> Column:
        first = start + offset
        last = first + size + SHINGLE_WORDS - 2
        return F.struct(size.alias("size"), first.alias("first"), last.alias("last"))

    head_len = min_prefix_length(passage)
    tail_len = min_prefix_length(F.reverse(passage))
    head_span = min_prefix_length(F.reverse(F.slice(passage, 1, head_len)))
    tail_span = min_prefix_length(F.slice(passage, -tail_len, tail_len))
    shortest = F.least(
        make_span(head_len - head_span, head_span),
        make_span(F.size(passage) - tail_len, tail_span),
    )
    return F.when(F.size(overlap) > 0, shortest)
