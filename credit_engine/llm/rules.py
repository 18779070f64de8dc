"""Line-first quality rules, in DataFrame functions only.

Every line is judged on its own: lines without sentence punctuation,
navigation lines and boilerplate lines are removed.  A document that loses too
much of its text, is too short or mostly repeats itself is rejected.  All work
happens inside a row, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

SPACE = r"[\x20\x09-\x0D]+"
#: A line that ends like this holds a sentence, a quotation or a lead-in.
SENTENCE_END = r"[.!?…:;。！？।॥؟۔؛።][\"'”’»)\]]*[\x20\x09-\x0D]*$"
#: What stands between links.  Quotation marks and a dot inside a word or number do not.
SEPARATOR = r"[|•]|(?<![\p{L}\p{N}])·|·(?![\p{L}\p{N}])|(?<=\s)[»›](?=\s)|(?<=\p{L})[»›](?=\p{L})"
#: Lines that are one link.
LINK = r"(?i)^\s*(home|menu|next|previous|back to top|skip to content|read more|share this)\s*$"
#: Longest label of a link, in characters.
LABEL = 30
#: Notices that a site puts on every page, with the words that usually stand around them.
BOILERPLATE = (
    r"(?i)((by (using|continuing|visiting|browsing|clicking|signing)( \w+){0,6},? )?((you|i|we|please|this|our|the|web|site|website|and|to|have|read) ){0,6}(agree to |accept |use |uses |see |read |view )?(all |our |the |these ){0,2}"
    r"(cookies|terms (of|and) (use|service|conditions)|privacy policy)(( and|,| or|&) (our |the )?(cookies|cookie policy|terms (of|and) (use|service|conditions)|privacy policy))*"
    r"( to (improve|enhance|personali[sz]e|give|offer|provide|ensure|analy[sz]e|make)( \w+){0,8})?"
    r"|(please )?enable javascript( (to|in|and)( \w+){1,8})?|((copyright|©|\(c\))[^.\n]{0,60}[.,]? )?all rights reserved"
    r"|(please )?(subscribe to our newsletter|sign up for our( \w+){0,3}|click here to( \w+){1,6})( (to|for|and)( \w+){1,8})?|lorem ipsum( dolor sit amet)?(,? consectetur adipiscing elit)?)"
)
#: A quick test for lines that may hold a notice.
NOTICE = r"(?i)(accept|use|uses) (all )?cookies|enable javascript|all rights reserved|terms (of|and) (use|service|conditions)|privacy policy|subscribe to our newsletter|sign up for our|click here to|lorem ipsum"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more.

    Sorting brings equal windows together; their starts, back in text order,
    each add the words that the window before has not covered.
    """
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
    )
    found = _let(
        F.sort_array(windows),
        lambda s: F.filter(s, lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))),
    )
    starts = F.sort_array(F.transform(found, lambda x: x["i"]))
    return F.aggregate(
        starts,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )


def _is_navigation(line: Column) -> Column:
    """Short labels between two separators or more make up most of the words."""
    unquoted = F.when(line.rlike("[«‹]"), F.translate(line, "«»‹›", "")).otherwise(line)

    def mostly_labels(parts: Column) -> Column:
        n_words = lambda xs: F.aggregate(xs, F.lit(0), lambda n, x: n + F.size(_words(x)))
        return (F.size(parts) > 2) & (2 * n_words(F.filter(parts, lambda x: F.length(F.trim(x)) <= LABEL)) > n_words(parts))

    return line.rlike(LINK) | (line.rlike("[|»›•·][^|»›•·]+[|»›•·]") & _let(F.split(unquoted, SEPARATOR), mostly_labels))


def _is_notice(line: Column) -> Column:
    """Notices make up most of the words."""
    return line.rlike(NOTICE) & (2 * F.size(_words(F.regexp_replace(line, BOILERPLATE, " "))) < F.size(_words(line)))


def _line_stays(line: Column, min_words: int) -> Column:
    """Blank lines stay; a long line may lack its end mark, as wrapped text does."""
    sentence = line.rlike(SENTENCE_END) | (F.size(_words(line)) >= min_words)
    return (F.trim(line) == "") | (sentence & ~_is_navigation(line) & ~_is_notice(line))


def clean_lines(docs: DataFrame, text: str = "text", min_words: int = 50, max_repeated_percent: int = 50, max_lost_percent: int = 50, unmarked_words: int = 8) -> DataFrame:
    """One row per document: ``doc`` (a struct of all input columns) and its ``rules``.

    ``rules`` holds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``lost_chars``, ``kept`` and
    ``cleaned``, the text without the removed lines.

    A null text counts as empty: it has no words, fails and is not kept.
    Equal rows get equal results; an empty table gives an empty result.
    """
    row = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"), F.coalesce(docs[f"`{text}`"], F.lit("")).alias("text"))
    of_words = _let(_words(F.col("text")), lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeated_words(w).alias("repeated")))
    of_lines = _let(
        F.split("text", "\n"),
        lambda lines: F.struct(
            _let(F.filter(lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeated"),
            F.array_join(F.filter(lines, lambda x: _line_stays(x, unmarked_words)), "\n").alias("cleaned"),
        ),
    )
    symbols = F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))
    measured = F.struct(F.length(F.regexp_replace("text", SPACE, "")).cast("long").alias("word_chars"), symbols.cast("long").alias("n_symbols"), of_words.alias("w"), of_lines.alias("l"))
    # A generated row is computed once, however often later steps and filters use its fields.
    parts = row.select("doc", F.explode(F.array(measured)).alias("m")).select("doc", "m.*")
    failed = (F.col("w.n") < min_words) | (100 * F.col("w.repeated") > max_repeated_percent * F.col("w.n"))
    lost = F.col("word_chars") - F.length(F.regexp_replace("l.cleaned", SPACE, ""))
    return parts.select(
        "doc",
        F.struct(
            F.col("w.n").alias("n_words"), "word_chars", "n_symbols", F.col("l.repeated").alias("n_dup_lines"), F.col("w.repeated").alias("n_repeat_words"),
            failed.alias("base_failed"), lost.alias("lost_chars"), (~failed & (100 * lost <= max_lost_percent * F.col("word_chars"))).alias("kept"), F.col("l.cleaned").alias("cleaned"),
        ).alias("rules"),
    )
