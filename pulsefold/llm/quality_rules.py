"""Quality rules by distribution divergence, in built-in functions only.

A document is described by two histograms: its character classes, and its use of a language's most common words.
Each is compared with the references of the known languages by the Jensen-Shannon distance.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    map_from_entries,
    posexplode,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from pulsefold.llm.expressions import WHITESPACE_CHARS, let, total, words
from pulsefold.llm.staging import scratch_tables
from pulsefold.operators.ordering import top_n_per_group

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
SYMBOLS = "#*$%&|<>"
# Lower-case and caseless letters, capitals, digits, stops and commas, symbols. Other characters and the gaps
# between words make two more classes.
CHARACTER_CLASSES = (r"\p{Ll}\p{Lo}\p{M}", r"\p{Lu}", r"\p{N}", ".,", SYMBOLS)

OUTPUT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "closest_language",
    "character_distance",
    "word_distance",
)


@dataclass(frozen=True)
class LanguageReference:
    """A language's counts per character class, and per common word with all other words last."""

    language: str
    class_counts: Sequence[int]
    common_words: Sequence[str]
    word_counts: Sequence[int]


@dataclass(frozen=True)
class DivergenceLimits:
    """The largest distances at which a long document is kept, and the lengths below which they are not judged.

    A short text strays from its language by chance, so the divergence expected at its length is allowed on top,
    with ``noise_deviations`` standard deviations to spare.
    """

    character_distance: float = 0.25
    word_distance: float = 0.2
    min_characters: int = 200
    min_words: int = 30
    noise_deviations: float = 3.0


def fit_references(
    docs: DataFrame, n_common: int = 16, min_share: float = 0.001, min_words: int = 1000
) -> list[LanguageReference]:
    """Count a reference for each ``lang`` over every word of every ``text``; common words consist of letters.

    Documents without a language, and languages with less than ``min_share`` of the words, are pooled under the
    empty name. There are thus at most ``1 / min_share + 1`` references. One that would rest on fewer than
    ``min_words`` words is too noisy to be made.
    """
    occurrences = docs.select(
        coalesce(col("lang").cast("string"), lit("")).alias("language"),
        explode(words(col("text"))).alias("word"),
    )
    max_references = math.ceil(1 / min_share) + 1
    with scratch_tables(docs.sparkSession) as scratch:
        counts = scratch(
            occurrences.groupBy("language", "word").agg(F.count("*").alias("n"))
        )
        sizes = counts.rollup("language").agg(F.sum("n").alias("n"))
        sizes = dict(sizes.orderBy(desc("n"), "language").take(max_references))
        large = [
            name
            for name, n in sizes.items()
            if name and n >= max(min_share * sizes[None], min_words)
        ]
        own = when(col("language").isin(large), col("language")).otherwise("")
        counts = counts.withColumn("language", own)

        # Words that differ only in their lower-case letters are classified together.
        shape = regexp_replace("word", f"[{CHARACTER_CLASSES[0]}]+", "").alias("shape")
        shapes = counts.groupBy("language", shape, length("word").alias("length")).agg(
            F.sum("n").alias("n")
        )
        classes = shapes.select(
            "language",
            "n",
            posexplode(_count_character_classes(col("shape"), col("length"), lit(1))),
        )
        classes = classes.groupBy("language", "pos").agg(
            F.sum(col("n") * col("col")).alias("n")
        )
        spelt = counts.where(col("word").rlike(r"^[\p{L}\p{M}]{1,40}\z"))
        ranked = spelt.groupBy("language", "word").agg(F.sum("n").alias("n"))
        common = top_n_per_group(ranked, ["language"], [desc("n"), "word"], n_common)
        # Both hold a fixed number of rows for each of at most max_references languages.
        class_rows = sorted(classes.collect())
        word_rows = sorted(common.collect())

    references = []
    for language in sorted({row.language for row in class_rows}):
        class_counts = [row.n for row in class_rows if row.language == language]
        common = {row.word: row.n for row in word_rows if row.language == language}
        if (n_words := class_counts[-1]) >= min_words:
            word_counts = [*common.values(), n_words - sum(common.values())]
            references.append(
                LanguageReference(language, class_counts, list(common), word_counts)
            )
    return references


def apply_quality_rules(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    limits: DivergenceLimits = DivergenceLimits(),
) -> DataFrame:
    """Judge every whole ``text``, without a shuffle. The columns of ``OUTPUTS`` are added or replaced.

    ``base_failed`` means fewer than ten words, or over a fifth of them in five-word windows that occur twice.
    A document is ``kept`` if it passes that and both its distances to some reference are within the limits, so a
    missing or wrong language tag does no harm. Without any reference, only the base rules apply.

    A null text is empty, and so fails. A distance is null where the text is too short to judge it. Rows are
    judged one by one, so repeated rows get the same verdict, and of equally close languages the first by name wins.
    """
    text = coalesce(col("text"), lit(""))
    vocabulary = sorted(
        {word for reference in references for word in reference.common_words}
    )
    counts = let(
        words(text), lambda all_words: _compute_text_stats(text, all_words, vocabulary)
    )
    verdict = let(counts, lambda counted: _evaluate_rules(counted, references, limits))
    # A generator unpacks the struct, so that neither its fields nor a later filter evaluate it again.
    return docs.drop(*OUTPUT_COLUMNS).select("*", inline(array(verdict)))


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """The distance, from 0 to 1, between a histogram of counts and one of shares; null for an empty histogram."""

    def term(share: Column, other: Column) -> Column:
        return when(share > 0, share * log2(2 * share / (share + other))).otherwise(0.0)

    def distance(n: Column) -> Column:
        terms = zip_with(
            counts,
            reference,
            lambda count, share: term(count / n, share) + term(share, count / n),
        )
        return when(n > 0, sqrt(greatest(total(terms) / 2, lit(0.0))))

    return let(total(counts), distance)


def _count_character_classes(
    text: Column,
    word_chars: Column,
    n_words: Column,
    classes: Sequence[str] = CHARACTER_CLASSES,
) -> Column:
    """Strip one class after another, so that only the first pass reads the whole text."""
    if not classes:
        return array(word_chars, n_words)

    def count(rest: Column) -> Column:
        return concat(
            array(word_chars - length(rest)),
            _count_character_classes(rest, length(rest), n_words, classes[1:]),
        )

    return let(regexp_replace(text, f"[{classes[0]}{WHITESPACE_CHARS}]+", ""), count)


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """The entries whose key, by which they sort, another entry has too."""

    def among(ordered: Column) -> Column:
        def has_twin(entry: Column, i: Column) -> Column:
            return key(entry).isin(key(get(ordered, i - 1)), key(get(ordered, i + 1)))

        return F.filter(ordered, has_twin)

    return let(sort_array(entries), among)


def _window_hashes(all_words: Column) -> Column:
    """A hash per window. Each step joins two shifted stretches, and so up to doubles the words that it covers."""

    def widen(hashes: Column, width: int) -> Column:
        if width == REPEAT_WINDOW:
            return F.slice(hashes, 1, greatest(size(hashes) - width + 1, lit(0)))
        step = min(width, REPEAT_WINDOW - width)
        later = F.slice(hashes, step + 1, size(hashes))
        joined = zip_with(
            hashes,
            later,
            lambda first, second: shiftleft(first, width).bitwiseXOR(second),
        )
        return let(joined, lambda wider: widen(wider, width + step))

    return let(
        transform(all_words, lambda word: xxhash64(word)),
        lambda hashes: widen(hashes, 1),
    )


def _candidate_repeat_starts(hashes: Column) -> Column:
    """Where the windows start whose hash occurs twice. Most texts have none, and are spared the sort."""
    # Half of the hash and the start share one number, as numbers sort fast.
    numbered = transform(
        hashes, lambda window, start: window.bitwiseAND(-(2**32)) + start
    )
    suspects = _find_duplicate_entries(numbered, lambda window: shiftright(window, 32))
    starts = transform(
        suspects, lambda window: window.bitwiseAND(2**32 - 1).cast("int")
    )
    return when(size(array_distinct(hashes)) < size(hashes), starts).otherwise(array())


def _count_repeated_words(all_words: Column) -> Column:
    """How many words lie in a window that occurs twice. Hashes find the suspects, and their words decide."""

    def spelt_out(start: Column) -> Column:
        window = array_join(F.slice(all_words, start + 1, REPEAT_WINDOW), " ")
        return struct(window.alias("window"), start.alias("start"))

    def covered(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
            )
        )

    suspects = let(_window_hashes(all_words), _candidate_repeat_starts)
    repeats = _find_duplicate_entries(
        transform(suspects, spelt_out), lambda entry: entry.window
    )
    return let(sort_array(repeats.start), covered)


def _frequency_map(items: Column) -> Column:
    def entry(item: Column) -> Column:
        return struct(item, size(items) - size(array_remove(items, item)))

    return map_from_entries(transform(array_distinct(items), entry))


def _compute_text_stats(
    text: Column, all_words: Column, vocabulary: list[str]
) -> Column:
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    word_chars = length(concat_ws("", all_words))
    # The first class would strip these too, but by a slower look at their Unicode categories.
    remainder = regexp_replace(text, "[a-z ]+", "")
    return struct(
        size(all_words).cast("long").alias("n_words"),
        let(lines, lambda full: size(full) - size(array_distinct(full)))
        .cast("long")
        .alias("n_dup_lines"),
        _count_repeated_words(all_words).cast("long").alias("n_repeat_words"),
        let(
            word_chars,
            lambda n: _count_character_classes(remainder, n, size(all_words)),
        ).alias("classes"),
        let(
            F.filter(all_words, lambda word: word.isin(vocabulary)), _frequency_map
        ).alias("common"),
    )


def _normalize_counts(counts: Sequence[int]) -> Column:
    return lit([count / sum(counts) for count in counts])


def _reference_array(references: Sequence[LanguageReference]) -> Column:
    entries = (
        struct(
            lit(r.language),
            _normalize_counts(r.class_counts),
            lit(list(r.common_words)),
            _normalize_counts(r.word_counts),
        )
        for r in references
    )
    entry_type = "struct<language: string, classes: array<double>, common: array<string>, words: array<double>>"
    return array(*(entry.cast(entry_type) for entry in entries)).cast(
        f"array<{entry_type}>"
    )


def _compare_to_reference(
    counted: Column, reference: Column, limits: DivergenceLimits
) -> Column:
    """Whether a document diverges from one reference, and both its distances; the closest reference sorts first."""
    n_words = counted.n_words
    n_characters = total(counted.classes)
    used = transform(
        reference.common,
        lambda word: coalesce(try_element_at(counted.common, word), lit(0.0)),
    )
    histogram = let(used, lambda counts: concat(counts, array(n_words - total(counts))))
    by_words = let(
        histogram, lambda counts: jensen_shannon_distance(counts, reference.words)
    )
    by_characters = jensen_shannon_distance(counted.classes, reference.classes)

    def allowed(limit: float, bins: Column, n: Column) -> Column:
        # The divergence of n draws from their own distribution is about a chi-square variable over 8 n ln 2.
        freedom = size(bins) - 1
        chi_square = freedom + limits.noise_deviations * sqrt(2 * freedom)
        return sqrt(limit**2 + try_divide(chi_square, 8 * math.log(2) * n))

    def rate(distances: Column) -> Column:
        strain = greatest(
            distances[0]
            / allowed(limits.character_distance, reference.classes, n_characters),
            distances[1] / allowed(limits.word_distance, reference.words, n_words),
            lit(0.0),
        )
        return struct(
            (strain > 1).alias("diverges"),
            distances[1].alias("word_distance"),
            distances[0].alias("character_distance"),
            reference.language.alias("language"),
        )

    judged = when(n_characters >= limits.min_characters, by_characters), when(
        n_words >= limits.min_words, by_words
    )
    return let(array(*judged), rate)


def _evaluate_rules(
    counted: Column, references: Sequence[LanguageReference], limits: DivergenceLimits
) -> Column:
    n_words = counted.n_words
    base_failed = (n_words < MIN_WORDS) | (
        100 * counted.n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )

    def verdict(closest: Column) -> Column:
        fields = (
            n_words,
            total(counted.classes).cast("long") - n_words,
            counted.classes[CHARACTER_CLASSES.index(SYMBOLS)].cast("long"),
            counted.n_dup_lines,
            counted.n_repeat_words,
            base_failed,
            ~base_failed & ~coalesce(closest.diverges, lit(False)),
            when(closest.word_distance.isNotNull(), closest.language),
            closest.character_distance,
            closest.word_distance,
        )
        return struct(
            *(
                field.alias(name)
                for field, name in zip(fields, OUTPUT_COLUMNS, strict=True)
            )
        )

    comparisons = transform(
        _reference_array(references),
        lambda reference: _compare_to_reference(counted, reference, limits),
    )
    return let(array_min(comparisons), verdict)
