"""Quality rules: length and repetition limits, then divergence from a language's usual text.

Each document is measured once.  Its character-class and common-word histograms are compared with
those of all documents in its language by Jensen-Shannon distance; texts too short for a histogram to
mean much are not judged by it.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.readers import shared_work_dir

# Frequent function words by language code; other languages are judged by their characters only.
COMMON_WORDS = {
    "de": "der die das und in zu den von mit ist nicht ein im für auf".split(),
    "en": "the of and to in is that was for it with as on be by".split(),
    "es": "el la de que y en los las un por con para no del se".split(),
    "fr": "le la les de des du et un une que qui dans pour par sur".split(),
}
WINDOW = 8  # words in a window that may repeat; three rounds of pairing reach it
CHAR_BINS = 5  # lower case, upper case, digits, symbols, other characters
WORD_BINS = 16  # words outside the list, then each common word


def measure(docs: DataFrame) -> DataFrame:
    """Each document's figures and its two histograms, ``chars`` and ``common``.

    ``docs`` needs doc_id, text and lang; null texts count as empty and null languages as "".
    """
    hashed = {k: ", ".join(f"xxhash64('{w}')" for w in v) for k, v in COMMON_WORDS.items()}
    listed = " ".join(f"WHEN '{k}' THEN array({v})" for k, v in hashed.items())
    is_common = " ".join(f"WHEN '{k}' THEN filter(hashes, h -> h IN ({v}))" for k, v in hashed.items())
    pairs = "zip_with({0}, slice({0}, {1}, size({0})), (a, b) -> xxhash64(a, b))"
    # An array used inside a lambda is worked out in an earlier step, so that it is built once per document.
    return (
        docs.selectExpr("doc_id", "coalesce(lang, '') AS lang", "coalesce(text, '') AS text")
        .selectExpr(
            "doc_id",
            "lang",
            r"array_remove(split(text, r'[\x20\x09-\x0D]+'), '') AS words",
            r"filter(split(text, r'\n'), l -> l RLIKE r'[^\x20\x09-\x0D]') AS lines",
            r"regexp_replace(text, r'[a-z\x20\x09-\x0D]+', '') AS no_lower",
        )
        .selectExpr(
            "doc_id",
            "lang",
            "CAST(size(words) AS BIGINT) AS n_words",
            "length(array_join(words, '')) AS word_chars",
            "CAST(size(lines) - size(array_distinct(lines)) AS BIGINT) AS n_dup_lines",
            "transform(words, w -> xxhash64(w)) AS hashes",
            "length(no_lower) AS n_no_lower",
            "regexp_replace(no_lower, '[A-Z]+', '') AS no_letters",
        )
        .selectExpr(
            "*",
            f"{pairs.format('hashes', 2)} AS hashes2",
            f"CASE lang {is_common} ELSE array() END AS known",
            "length(no_letters) AS n_no_letters",
            "regexp_replace(no_letters, '[0-9]+', '') AS no_digits",
        )
        .selectExpr(
            "*",
            f"{pairs.format('hashes2', 3)} AS hashes4",
            "length(no_digits) AS n_no_digits",
            "length(regexp_replace(no_digits, '[#*$%&|<>]+', '')) AS n_others",
            f"""concat(array(n_words - size(known)), transform(CASE lang {listed} ELSE array() END,
                c -> CAST(size(filter(known, h -> h = c)) AS BIGINT))) AS common""",
        )
        # Pairs of pairs of pairs: each entry stands for eight words; the last ones have run past the end.
        .selectExpr("*", f"slice({pairs.format('hashes4', 5)}, 1, greatest(0, CAST(n_words AS INT) - {WINDOW - 1})) AS windows")
        .selectExpr(
            "*",
            """CASE WHEN size(array_distinct(windows)) < size(windows)
                THEN sort_array(transform(windows, (h, i) -> struct(h, i))) END AS sorted""",
        )
        .selectExpr(
            "doc_id",
            "lang",
            "n_words",
            "CAST(word_chars AS BIGINT) AS word_chars",
            "CAST(n_no_digits - n_others AS BIGINT) AS n_symbols",
            "n_dup_lines",
            # Positions of windows that occur twice or more, in order; each adds the words not yet covered.
            f"""coalesce(aggregate(
                sort_array(transform(filter(sorted,
                    (x, k) -> x.h <=> get(sorted, k - 1).h OR x.h <=> get(sorted, k + 1).h), x -> x.i)),
                struct(0L AS n, -{WINDOW} AS last),
                (a, i) -> struct(a.n + least({WINDOW}, i - a.last) AS n, i AS last), a -> a.n), 0L) AS n_repeat_words""",
            """array(word_chars - n_no_lower, n_no_lower - n_no_letters, n_no_letters - n_no_digits,
                n_no_digits - n_others, n_others) AS chars""",
            "common",
        )
    )


def _distance(own: str, usual: str) -> str:
    """SQL for the Jensen-Shannon distance (0 to 1) of two histograms held as arrays of counts."""
    share = f"zip_with({own}, {usual}, (x, y) -> struct(try_divide(x, {own}_total) AS p, try_divide(y, {usual}_total) AS q))"
    part = "coalesce({0} * log2(try_divide(2 * {0}, s.p + s.q)), 0)"
    return f"sqrt(greatest(0, aggregate({share}, 0D, (a, s) -> a + {part.format('s.p')} + {part.format('s.q')}) / 2))"


def judge(
    docs: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    max_char_distance: float = 0.33,
    max_word_distance: float = 0.3,
    min_histogram_chars: int = 200,
    min_histogram_words: int = 100,
) -> DataFrame:
    """Judge every document: its figures, ``base_failed``, both distances and ``kept``.

    A document fails the base rules with fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` of its words in repeated windows.  Otherwise it is kept unless a histogram
    of sufficient size is farther from its language's than allowed.  A null or empty text fails.
    """
    path = f"{shared_work_dir(docs.sparkSession, 'quality')}/measures"
    measure(docs).write.parquet(path)
    measures = docs.sparkSession.read.parquet(path)
    usual = measures.groupBy("lang").agg(
        F.array(*[F.coalesce(F.sum(F.get("chars", F.lit(i))), F.lit(0)) for i in range(CHAR_BINS)]).alias("usual_chars"),
        F.array(*[F.coalesce(F.sum(F.get("common", F.lit(i))), F.lit(0)) for i in range(WORD_BINS)]).alias("usual_common"),
    )
    totals = [f"aggregate({c}, 0L, (a, x) -> a + x) AS {c}_total" for c in ("chars", "common", "usual_chars", "usual_common")]
    return (
        measures.join(usual, "lang")
        .selectExpr("*", *totals)
        .selectExpr(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words AS base_failed",
            f"CASE WHEN word_chars >= {min_histogram_chars} THEN {_distance('chars', 'usual_chars')} END AS char_distance",
            f"CASE WHEN n_words >= {min_histogram_words} THEN {_distance('common', 'usual_common')} END AS word_distance",
        )
        .selectExpr(
            "*",
            f"""NOT base_failed AND coalesce(char_distance, 0) <= {max_char_distance}
                AND coalesce(word_distance, 0) <= {max_word_distance} AS kept""",
        )
    )
